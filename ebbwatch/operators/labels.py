"""Training and scoring eligibility rules, and outcome labels for panel rows.

This is the only module that reads purchases made after a row's snapshot date.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.grains import LOCATION_KEYS, SERIES_KEYS, SERIES_WEEK_KEYS
from ebbwatch.operators.purchases import repartition_by_location
from ebbwatch.operators.trailing import ACCOUNT_SUFFIX, purchase_days_until_sql
from ebbwatch.settings import DEFAULTS, Settings

ELIGIBILITY_COLUMNS = [
    "train_eligible",
    "train_ineligible_reason",
    "score_eligible",
    "score_ineligible_reason",
]
OUTCOME_COLUMNS = [
    "category_future_days",
    "account_future_days",
    "label",
    "label_status",
]


class EligibilityInputs(NamedTuple):
    """Names of the panel columns used by the eligibility rules."""

    recency: str
    gaps: str
    active_months: str


SERIES_INPUTS = EligibilityInputs(
    "recency_days", "n_gaps_running", "active_months_12_g"
)
ACCOUNT_INPUTS = EligibilityInputs(
    "recency_days_all", "n_gaps_running_all", "active_months_12_all"
)

# Rules are identified by their failure reason code. Training rules also map to a funnel stage name.
_TRAINING_ELIGIBILITY_RULES = {
    "LABEL_NOT_MATURE": "label_observable",
    "NO_PRIOR_PURCHASE": "has_last_purchase",
    "NO_OBSERVED_CYCLE": "observed_cycle",
    "INSUFFICIENT_GAPS": "min_gaps",
    "INSUFFICIENT_ACTIVE_MONTHS": "min_active_months",
}
_SCORING_ELIGIBILITY_RULES = (
    "NO_PRIOR_PURCHASE",
    "RECENCY_GE_90",
    "INSUFFICIENT_GAPS",
    "INSUFFICIENT_ACTIVE_MONTHS",
)


def with_eligibility(
    panel: DataFrame,
    panel_end: date,
    inputs: EligibilityInputs = SERIES_INPUTS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add training and scoring eligibility flags, and the reason codes of any failed rules."""
    predicates = _build_eligibility_predicates(panel_end, inputs, settings)
    columns = []
    for purpose, codes in (
        ("train", _TRAINING_ELIGIBILITY_RULES),
        ("score", _SCORING_ELIGIBILITY_RULES),
    ):
        failures = ", ".join(
            f"if({predicates[code]}, NULL, '{code}')" for code in codes
        )
        columns.append(
            f"if({' AND '.join(predicates[code] for code in codes)}, 1, 0) AS {purpose}_eligible"
        )
        columns.append(f"concat_ws('|', {failures}) AS {purpose}_ineligible_reason")
    return panel.selectExpr("*", *columns)


def build_purchase_calendars(
    purchase_days: DataFrame, panel_end: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per location, with a map of purchase calendars for its series and accounts.

    A calendar encodes one byte per day from its `start`: "x" for a purchase, otherwise a space. Once joined
    to a panel, it lets each row count its future purchase days without a range join. A panel that is
    already partitioned by location is not shuffled.
    """
    cutoff_date = panel_end + timedelta(days=settings.maturity_days)
    purchase_days = purchase_days.filter(
        f"business_unit IS NOT NULL AND purchase_dt <= DATE'{cutoff_date}'"
    )
    marks_sql = "array_join(transform(days, (day, i) -> lpad('x', coalesce(datediff(day, get(days, i - 1)), 1))), '')"
    return (
        repartition_by_location(purchase_days)
        .groupBy(*SERIES_KEYS)
        .agg(F.expr("sort_array(collect_set(purchase_dt)) AS days"))
        .selectExpr(
            *SERIES_KEYS,
            f"struct(get(days, 0) AS start, binary({marks_sql}) AS marks) AS calendar",
        )
        .groupBy(*LOCATION_KEYS)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(struct(business_unit, category), calendar))) AS calendars"
            )
        )
    )


def get_outcome_age_bounds(settings: Settings = DEFAULTS) -> tuple[int, int]:
    """Return the purchase ages, in days, that bound the outcome period.

    The outcome count is the cumulative count at the first age minus the cumulative count at the second.
    """
    return -settings.maturity_days, -settings.horizon_days


def future_days_sql(
    grains: Sequence[str], settings: Settings = DEFAULTS
) -> dict[str, str]:
    """Return SQL that counts a history's outcome-period purchase days for each grain ("category" or "account")."""
    age_bounds = get_outcome_age_bounds(settings)
    suffixes = {"category": "", "account": ACCOUNT_SUFFIX}
    return {
        f"{grain}_future_days": " - ".join(
            purchase_days_until_sql(age, suffixes[grain]) for age in age_bounds
        )
        for grain in grains
    }


def label_categories(
    panel: DataFrame, calendars: DataFrame | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label rows 1 if the account stayed active but stopped buying the category, or 0 if it retained the category.

    Rows of fully churned accounts get a null label, because they carry no category-level signal.
    `panel` must have the eligibility columns. `calendars` may be None if it also has the `*_future_days` columns.
    """
    status_sql = """CASE WHEN train_eligible = 0 THEN 'INELIGIBLE_OR_UNMATURE'
        WHEN account_future_days = 0 THEN 'WHOLE_ACCOUNT_NOT_RETAINED'
        WHEN category_future_days > 0 THEN 'CATEGORY_RETAINED'
        ELSE 'CATEGORY_LOSS_ACTIVE_ACCOUNT' END"""
    label_sql = "if(train_eligible = 1 AND account_future_days > 0, if(category_future_days > 0, 0, 1), NULL)"
    outcomes = _with_future_days(
        panel, calendars, {"category": "category", "account": "NULL"}, settings
    )
    return outcomes.selectExpr(
        "*", f"{label_sql} AS label", f"{status_sql} AS label_status"
    )


def label_accounts(
    panel: DataFrame, calendars: DataFrame | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label training-eligible rows 1 if the account made no purchases in the outcome period, otherwise 0."""
    outcomes = _with_future_days(panel, calendars, {"account": "NULL"}, settings)
    return outcomes.selectExpr(
        "*", "if(train_eligible = 1, if(account_future_days > 0, 0, 1), NULL) AS label"
    )


def build_eligibility_funnel(
    labelled_panel: DataFrame, panel_end: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count series rows that pass each successive training rule, have a label, or are currently eligible for scoring."""
    predicates = _build_eligibility_predicates(panel_end, SERIES_INPUTS, settings)
    conditions = {"category_panel_rows": "true"}
    cumulative_predicate = "true"
    for code, stage in _TRAINING_ELIGIBILITY_RULES.items():
        conditions[stage] = cumulative_predicate = (
            f"{cumulative_predicate} AND {predicates[code]}"
        )
    conditions["category_training_labels"] = "label IS NOT NULL"
    snapshot_counts = labelled_panel.groupBy("snapshot_dt").agg(
        *(
            F.expr(f"count_if({condition}) AS {stage}")
            for stage, condition in conditions.items()
        ),
        F.expr("count_if(score_eligible = 1) AS scorable"),
    )
    count_exprs = {stage: f"sum({stage})" for stage in conditions}
    count_exprs["latest_snapshot_rows"] = "max_by(category_panel_rows, snapshot_dt)"
    count_exprs["latest_score_eligible"] = "max_by(scorable, snapshot_dt)"
    stack_args = (
        f"{stage_no}, '{stage}', coalesce({expr}, 0)"
        for stage_no, (stage, expr) in enumerate(count_exprs.items(), 1)
    )
    return snapshot_counts.selectExpr(
        f"stack({len(count_exprs)}, {', '.join(stack_args)}) AS (stage_no, stage, row_count)"
    )


def select_rejects(panel: DataFrame) -> DataFrame:
    """Return the rows that are ineligible for scoring, with their reason codes and rule inputs."""
    return panel.filter("score_eligible = 0").selectExpr(
        *SERIES_WEEK_KEYS,
        "score_ineligible_reason",
        "customergroupname_current AS customer_group",
        *SERIES_INPUTS,
    )


def _build_eligibility_predicates(
    panel_end: date, inputs: EligibilityInputs, settings: Settings
) -> dict[str, str]:
    """Map each reason code to the SQL predicate a row must satisfy. Null inputs fail the rule."""
    return {
        "LABEL_NOT_MATURE": f"snapshot_dt <= DATE'{panel_end - timedelta(days=settings.maturity_days)}'",
        "NO_PRIOR_PURCHASE": f"{inputs.recency} IS NOT NULL",
        "RECENCY_GE_90": f"{inputs.recency} < {settings.recency_limit_days}",
        "NO_OBSERVED_CYCLE": f"{inputs.gaps} > 0",
        "INSUFFICIENT_GAPS": f"{inputs.gaps} >= {settings.min_gaps}",
        "INSUFFICIENT_ACTIVE_MONTHS": f"{inputs.active_months} >= {settings.min_active_months}",
    }


def _with_future_days(
    panel: DataFrame,
    calendars: DataFrame | None,
    category_sql_by_grain: dict[str, str],
    settings: Settings,
) -> DataFrame:
    """Add `<grain>_future_days` for each grain, using its category SQL expression to look up the calendar."""
    if calendars is None:
        return panel
    lookup_exprs = (
        f"calendars[struct(business_unit, string({category_sql}) AS category)] AS {grain}_calendar"
        for grain, category_sql in category_sql_by_grain.items()
    )
    count_exprs = (
        f"{_outcome_days_sql(f'{grain}_calendar', settings)} AS {grain}_future_days"
        for grain in category_sql_by_grain
    )
    # This single-row generator blocks predicate pushdown. With a plain projection, a filter on the label would be
    # pushed down and repeat the calendar lookup for each of its many references.
    inline_expr = f"inline(array(struct({', '.join(count_exprs)})))"
    return (
        panel.join(calendars, LOCATION_KEYS, "left")
        .selectExpr("*", *lookup_exprs)
        .selectExpr(*panel.columns, inline_expr)
    )


def _outcome_days_sql(calendar_col: str, settings: Settings) -> str:
    """Return SQL that counts a calendar's purchase days in the outcome period of the row's snapshot date."""
    start_pos = (
        f"datediff(snapshot_dt, {calendar_col}.start) + {settings.horizon_days + 2}"
    )
    period_sql = f"substring({calendar_col}.marks, greatest({start_pos}, 1), {settings.outcome_days - 1} + least({start_pos}, 1))"
    return f"bigint(coalesce(octet_length({period_sql}) - octet_length(replace(string({period_sql}), 'x')), 0))"
