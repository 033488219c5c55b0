"""Reports for managers and sales reps.

`scores` is one weekly snapshot of the score feed with the location's `customer_group`; `accounts` is its rollup.
Every sort uses the row key as the final tiebreaker, so results do not depend on input order or partitioning.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    row_number,
    when,
)

from ebbwatch.functions.numbers import sum_money
from ebbwatch.functions.risk import RISK_TIERS, display_risk_score
from ebbwatch.grains import ACCOUNT_KEYS, SERIES_KEYS, SERIES_WEEK_KEYS
from ebbwatch.operators.joins import prepare_for_skew_join
from ebbwatch.operators.ranking import (
    top_n_with_rank,
    with_rank,
    with_single_partition_rank,
)

_RISK_COLUMNS = [
    "risk_score",
    "risk_tier",
    "category_action",
    "spend_365",
    "category_revenue_at_risk",
]
_FILTER_COLUMNS = (
    "customer_group",
    "business_unit",
    "risk_tier",
    "category_action",
    "category",
    "customer",
)


@dataclass(frozen=True)
class ReportFilter:
    """Exact-match filters on five columns. An empty list leaves its column unfiltered."""

    customer_group: Sequence[str] = ()
    business_unit: Sequence[str] = ()
    risk_tier: Sequence[str] = ()
    category_action: Sequence[str] = ()
    category: Sequence[str] = ()

    def apply(self, scores: DataFrame) -> DataFrame:
        """Return the rows that match all filters."""
        for column, allowed_values in asdict(self).items():
            if allowed_values:
                scores = scores.filter(col(column).isin(list(allowed_values)))
        return scores


def filter_latest(df: DataFrame, date_col: str = "snapshot_dt") -> DataFrame:
    """Return the rows with the latest date in `date_col`."""
    return df.filter(col(date_col) == df.agg(F.max(date_col)).scalar())


def filter_by_key_prefix(
    df: DataFrame, keys: Sequence[str], values: Sequence[str | None]
) -> DataFrame:
    """Return the rows whose leading key columns equal `values`."""
    for name, value in zip(keys[: len(values)], values, strict=True):
        df = df.filter(col(name) == lit(value))
    return df


def compute_headline_kpis(scores: DataFrame) -> DataFrame:
    """Return one row with coverage, spend, revenue at risk and the number of urgent cases."""
    return scores.agg(
        expr("max(snapshot_dt) AS snapshot_dt"),
        expr("count(*) AS scored_categories"),
        count_distinct(*ACCOUNT_KEYS).alias("accounts"),
        *_exposure_aggs(),
        expr("count_if(risk_tier = 'High') AS high_risk"),
        expr("count_if(category_action = 'Urgent Save') AS urgent_save"),
    )


def count_by_tier_and_action(scores: DataFrame) -> DataFrame:
    """Count series by risk tier (High to Low) and by action (most frequent first)."""
    counts = (
        scores.selectExpr(
            "explode(map('risk_tier', risk_tier, 'action', category_action)) AS (dimension, member)"
        )
        .groupBy("dimension", "member")
        .agg(count("*").alias("row_count"))
    )
    severity = when(
        col("dimension") == "risk_tier",
        array_position(lit(list(RISK_TIERS)), col("member")),
    )
    window = Window.partitionBy("dimension").orderBy(
        severity, desc("row_count"), "member"
    )
    return counts.withColumn("sort_order", row_number().over(window))


def select_priority_accounts(accounts: DataFrame, n: int = 25) -> DataFrame:
    """Return the top `n` accounts by risk score, then by revenue at risk."""
    order_by = [desc("risk_score"), desc("revenue_at_risk"), *ACCOUNT_KEYS]
    return top_n_with_rank(accounts, order_by, n, "priority_rank").selectExpr(
        "priority_rank",
        *ACCOUNT_KEYS,
        "risk_score",
        "risk_tier",
        "value_band",
        "action",
        "spend_365_all",
        "revenue_at_risk",
        "category_count",
    )


def build_worklist(scores: DataFrame, report_filter: ReportFilter) -> DataFrame:
    """Return all series matching the filter, ranked by risk and then by spend."""
    filtered_df = _with_displayed_score(report_filter.apply(scores))
    return with_rank(
        filtered_df, [desc("p_14"), desc("spend_365"), *SERIES_KEYS], "list_rank"
    ).selectExpr(
        "list_rank",
        *SERIES_KEYS,
        "customer_ids",
        "customer_group",
        "servicingbranch",
        "salesrep",
        *_RISK_COLUMNS,
        "customer_risk_score",
        "customer_action",
    )


def compute_worklist_totals(
    scores: DataFrame, report_filter: ReportFilter
) -> DataFrame:
    """Return one row of totals for the series matching the filter."""
    return report_filter.apply(scores).agg(
        expr("count(*) AS row_count"),
        expr("count(DISTINCT customer) AS customers"),
        expr("count_if(risk_tier = 'High') AS high_risk"),
        *_exposure_aggs(),
    )


def build_portfolios(scores: DataFrame, charted: int = 12) -> DataFrame:
    """Rank each account's categories by risk, and the top `charted` by exposure. Requires recency and cycle columns."""
    account_window = Window.partitionBy(*ACCOUNT_KEYS)
    risk_window = account_window.orderBy(desc("p_14"), desc("spend_365"), "category")
    exposure_window = account_window.orderBy(
        desc("category_revenue_at_risk"), "category"
    )
    return (
        _with_displayed_score(scores)
        .withColumns(
            {
                "risk_rank": row_number().over(risk_window),
                "place": row_number().over(exposure_window),
            }
        )
        .selectExpr(
            *SERIES_KEYS,
            "risk_rank",
            f"if(place <= {charted}, place, NULL) AS exposure_rank",
            *_RISK_COLUMNS,
            "recency_days",
            "median_cycle_days",
        )
    )


def compute_category_exposure(scores: DataFrame) -> DataFrame:
    """Aggregate risk and revenue at risk by product category, rank the categories and append a grand total row."""
    categories_df = scores.groupBy("category").agg(
        expr("count(*) AS scored_rows"),
        expr("count_if(risk_tier = 'High') AS high_risk"),
        expr("sum(p_14) AS risk_sum"),
        *_exposure_aggs(),
    )
    total_df = categories_df.agg(
        expr("'' AS category"),
        *(
            expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in ("scored_rows", "high_risk", "risk_sum")
        ),
        sum_money("annual_spend").alias("annual_spend"),
        expr("coalesce(sum(revenue_at_risk), 0) AS revenue_at_risk"),
    )
    ranked_df = with_single_partition_rank(
        categories_df, [desc("revenue_at_risk"), "category"], "exposure_rank"
    )
    return ranked_df.unionByName(total_df, allowMissingColumns=True).selectExpr(
        "exposure_rank IS NULL AS is_total",
        "category",
        "scored_rows",
        "high_risk",
        "100 * try_divide(risk_sum, scored_rows) AS average_risk_score",
        "annual_spend",
        "revenue_at_risk",
        "exposure_rank",
        "(exposure_rank <= 15) IS TRUE AS in_top_15",
    )


def build_category_drilldown(
    scores: DataFrame, category: str | None = None, n: int = 100
) -> DataFrame:
    """Return the `n` riskiest series for one or all categories. Each task emits only its local top `n` per category."""
    if category is not None:
        scores = scores.filter(col("category") == category)
    window = Window.partitionBy("category").orderBy(
        desc("p_14"), desc("spend_365"), *ACCOUNT_KEYS
    )
    ranked_df = scores.withColumn("category_rank", row_number().over(window)).filter(
        col("category_rank") <= n
    )
    return _with_displayed_score(ranked_df).selectExpr(
        "category_rank", *SERIES_KEYS, "customer_group", *_RISK_COLUMNS
    )


def build_filter_options(scores: DataFrame) -> DataFrame:
    """Return the sorted distinct values for each filter, plus each customer's accounts."""
    option_exprs = [f"'{name}', '', {name}, ''" for name in _FILTER_COLUMNS] + [
        "'account', customer, business_unit, zipcode"
    ]
    columns = ["filter_name", "for_customer", "option_value", "option_zipcode"]
    options_df = (
        scores.selectExpr(
            f"stack({len(option_exprs)}, {', '.join(option_exprs)}) AS ({', '.join(columns)})"
        )
        .filter("option_value IS NOT NULL")
        .distinct()
    )
    # A window would put all customers in one partition, so derive the sort order from a global rank instead.
    ranked_df = with_rank(options_df, columns, "place")
    group_offsets = prepare_for_skew_join(
        ranked_df.groupBy(*columns[:2]).agg(F.min("place").alias("start")), columns[:2]
    )
    return ranked_df.join(group_offsets, columns[:2]).selectExpr(
        *columns, "place - start + 1 AS sort_order"
    )


def select_most_overdue(eligibility_df: DataFrame, n: int = 100) -> DataFrame:
    """Return the `n` score-eligible series in one snapshot that are most overdue relative to their purchase cycle."""
    order_by = [desc("ratio_recency_to_cycle"), desc("spend_365"), *SERIES_KEYS]
    return top_n_with_rank(
        eligibility_df.filter("score_eligible = 1"), order_by, n, "overdue_rank"
    ).selectExpr(
        "overdue_rank",
        *SERIES_KEYS,
        "last_purchase_dt",
        "recency_days",
        "median_cycle_days",
        "ratio_recency_to_cycle",
        "spend_365",
    )


def filter_dormant(eligibility_df: DataFrame) -> DataFrame:
    """Return panel rows with no spend in three months. These are never scored, so the input must include rejects."""
    return eligibility_df.filter("coalesce(spend_3m_g, 0) <= 0").selectExpr(
        *SERIES_WEEK_KEYS,
        "spend_3m_g",
        "spend_365",
        "last_purchase_dt",
        "recency_days",
        "score_ineligible_reason",
    )


def count_reject_reasons(rejects: DataFrame) -> DataFrame:
    """Count rejected series by combination of failed eligibility checks, most frequent first."""
    reason = expr("coalesce(score_ineligible_reason, 'UNSPECIFIED') AS reason")
    counts = rejects.groupBy(reason).agg(count("*").alias("row_count"))
    return with_single_partition_rank(
        counts, [desc("row_count"), "reason"], "reason_rank"
    )


def label_count_aggs() -> list[Column]:
    """Return aggregate expressions that count panel rows and resolved, positive and negative labels."""
    return [
        expr("count(*) AS panel_rows"),
        expr("count(label) AS labels_resolved"),
        expr("count_if(label = 1) AS labels_positive"),
        expr("count_if(label = 0) AS labels_negative"),
    ]


def compute_label_balance(labelled_df: DataFrame) -> DataFrame:
    """Return one row with the panel row count and the resolved, positive and negative label counts."""
    return labelled_df.agg(*label_count_aggs())


def summarize_score_distribution(scores: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row with the snapshot date, score counts by tier, score statistics and account counts by value band."""
    return combine_single_row_frames(
        scores.selectExpr(
            "max(snapshot_dt) AS snapshot_dt",
            "count(*) AS scored",
            *(
                f"count_if(risk_tier = '{tier}') AS tier_{tier.lower()}"
                for tier in RISK_TIERS
            ),
            "min(p_14) AS p_min",
            "avg(p_14) AS p_mean",
            "max(p_14) AS p_max",
        ),
        accounts.selectExpr(
            "count(*) AS accounts",
            *(
                f"count_if(value_band = '{band}') AS band_{band.lower()}"
                for band in ("High", "Mid", "Low")
            ),
        ),
    )


def combine_single_row_frames(first_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row using scalar subqueries."""
    subqueries = {
        f"part_{i}": df.selectExpr("struct(*)").scalar()
        for i, df in enumerate(other_dfs)
    }
    return first_df.withColumns(subqueries).selectExpr(
        *first_df.columns, *(f"{name}.*" for name in subqueries)
    )


def _exposure_aggs() -> list:
    return [
        sum_money("spend_365").alias("annual_spend"),
        expr("coalesce(sum(category_revenue_at_risk), 0) AS revenue_at_risk"),
    ]


def _with_displayed_score(scores: DataFrame) -> DataFrame:
    return scores.withColumn("risk_score", display_risk_score(col("p_14")))
