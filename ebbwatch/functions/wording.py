"""Format feature values, model explanations and customer profiles as readable text for sales reps."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    exp,
    format_string,
    lit,
    nullif,
    when,
)

from ebbwatch.functions.numbers import format_dollars, format_decimal

# Display formats for feature values: (feature name prefix, number style, text template).
VALUE_TEMPLATES = (
    ("recency_days", "whole", "%s days since last purchase"),
    ("ratio_recency", "tenths", "%sx typical buying cycle"),
    ("active_months", "whole", "active in %s of last 12 months"),
    ("spend_share", "points", "%s percentage points/share"),
    ("mix_shift", "points", "%s percentage points/share"),
    ("spend_logratio", "log_change", "spend %s versus comparison period"),
    ("freq_logratio", "log_change", "order frequency %s versus comparison period"),
    ("net_price_per_unit_ratio", "ratio_change", "unit price %s versus prior period"),
    ("order_to_invoice", "tenths", "%s average order-to-invoice days"),
    ("avg_order", "dollars", "annual average order value %s"),
    ("spend_0_30", "dollars", "%s"),
    ("spend_181", "dollars", "%s"),
    ("freq_0_30", "whole", "%s orders"),
    ("freq_181", "whole", "%s orders"),
    ("median_cycle", "whole", "%s-day typical buying cycle"),
    ("recency_delta", "whole", "%s-day category/account recency gap"),
)

# Reason labels keyed by feature name prefix. {scope} is Account or Category.
REASON_LABELS = {
    "recency_days": "{scope} recency",
    "ratio_recency_to_cycle": "{scope} overdue ratio",
    "active_months_12": "{scope} activity",
    "spend_logratio_3m": "{scope} spend trend",
    "freq_logratio_3m": "{scope} order trend",
    "net_price_per_unit_ratio": "{scope} price change",
    "order_to_invoice": "{scope} fulfilment timing",
    "spend_share_365": "{scope} annual spend share",
    "mix_shift": "{scope} mix shift",
    "recency_delta": "{scope} versus account recency",
    "avg_order_value_365_all": "Average order value",
}


def value_wording(feature_name: str) -> tuple[str, str]:
    """Return the number style and text template used to display a feature's value."""
    for prefix, style, template in VALUE_TEMPLATES:
        if feature_name.startswith(prefix):
            return style, template
    return "plain", "%s"


def to_display_value(style: Column, value: Column) -> Column:
    """Convert a value to display units: shares to percentage points and ratios to percent change."""
    return (
        when(style == "points", value * 100)
        .when(style == "log_change", (exp(value) - 1) * 100)
        .when(style == "ratio_change", (value - 1) * 100)
        .otherwise(value)
    )


def format_display_value(style: Column, display_value: Column) -> Column:
    """Format a display value in the given style, e.g. `1.5`, `$1,250` or `down 20%`."""
    direction = when(display_value < 0, "down ").otherwise("up ")
    return (
        when(style == "whole", format_decimal(display_value))
        .when(style.isin("tenths", "points"), format_decimal(display_value, 1))
        .when(style == "dollars", format_dollars(display_value))
        .when(
            style.endswith("_change"),
            concat(direction, format_decimal(F.abs(display_value)), lit("%")),
        )
        .otherwise(format_decimal(display_value, 3))
    )


def get_reason_label(feature_name: str) -> str:
    """Return the label used for a feature in reason text."""
    scope = "Account" if feature_name.endswith("_all") else "Category"
    for prefix, label in REASON_LABELS.items():
        if feature_name.startswith(prefix):
            return label.format(scope=scope)
    return feature_name.replace("_", " ").title()


def format_reason(
    label: Column, formatted_value: Column, contribution: Column
) -> Column:
    """One reason, like `Category recency: 45 days since last purchase (raises risk)`."""
    effect = when(contribution > 0, " (raises risk)").otherwise(" (lowers risk)")
    return concat(label, lit(": "), formatted_value, effect)


def format_account_profile(
    customer_group: Column,
    tenure_days: Column,
    credit_limit: Column,
    peak_months: Sequence[Column],
    top_categories: Column,
) -> Column:
    """Build a four-sentence account summary, with fallback text for missing values."""
    empty = lit("")
    return format_string(
        "%s customer for %s. Credit limit: %s. Peak buying months: %s. Top categories: %s.",
        coalesce(nullif(customer_group, empty), lit("Unknown group")),
        coalesce(
            concat(format_decimal(tenure_days / 365.25, 1), lit(" years")),
            lit("tenure unavailable"),
        ),
        coalesce(format_dollars(credit_limit), lit("unavailable")),
        coalesce(
            nullif(concat_ws(", ", *peak_months), empty),
            lit("No recent peak-month history"),
        ),
        coalesce(top_categories, lit("unavailable")),
    )
