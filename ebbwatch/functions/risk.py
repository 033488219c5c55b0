"""Map churn probabilities to risk scores, risk tiers and recommended sales actions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, rint, try_element_at, when

from ebbwatch.settings import DEFAULTS, Settings

RISK_TIERS = ("High", "Medium", "Low")
VALUE_BANDS = ("High", "Mid", "Low")

# Recommended actions for each value band, in `RISK_TIERS` order.
ACTION_GRID = {
    "High": ("Urgent Save", "Protect", "Monitor"),
    "Mid": ("Retain", "Engage", "Maintain"),
    "Low": ("Evaluate", "Watch", "Automate"),
}
ACTION_ROWS = [
    (band, tier, action)
    for band, actions in ACTION_GRID.items()
    for tier, action in zip(RISK_TIERS, actions, strict=True)
]
ACTIONS = [action for _, _, action in ACTION_ROWS]


def risk_tier(probability: Column, settings: Settings = DEFAULTS) -> Column:
    """Bucket a probability into High, Medium or Low. Thresholds are inclusive lower bounds."""
    return (
        when(probability >= settings.high_risk, "High")
        .when(probability >= settings.medium_risk, "Medium")
        .otherwise("Low")
    )


def next_action(value_band: Column | str, tier: Column | str) -> Column:
    """Look up the action for a value band and risk tier. Returns null for an unknown combination."""
    map_entries = ", ".join(
        f"'{band}/{risk}', '{action}'" for band, risk, action in ACTION_ROWS
    )
    return try_element_at(expr(f"map({map_entries})"), concat_ws("/", value_band, tier))


def risk_score(probability: Column) -> Column:
    """Compute the persisted 0-100 score, rounding half to even to avoid bias."""
    return rint(probability * 100).try_cast("int")


def display_risk_score(probability: Column) -> Column:
    """Compute the 0-100 score for interactive reports, rounding half up as report users expect."""
    return F.round(probability * 100).cast("int")
