"""Customer location profiles (top categories and peak months) that provide context for sales calls."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count_if,
    date_format,
    date_sub,
    desc,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    trunc,
    when,
)

from ebbwatch.functions.wording import format_account_profile
from ebbwatch.grains import ACCOUNT_KEYS, LOCATION_KEYS

NUM_PEAK_MONTHS = 3
_TOP_CATEGORY_DAYS = 365
RECENT_PEAK_COLUMNS = [f"recent_peak_{rank}" for rank in range(1, NUM_PEAK_MONTHS + 1)]
PROFILE_INPUT_COLUMNS = [
    "customergroupname_current",
    "tenure_days_all",
    "creditmax_current",
]


def preaggregate_profile_spend(
    invoice_lines: DataFrame, panel_end: date, latest_purchase_date: date
) -> DataFrame:
    """Pre-aggregate invoice lines without changing the results of `find_peak_months` and `find_top_categories`.

    `latest_purchase_date` must be the latest date in the lines. Dates before both lookback windows are dropped, and
    the rest are summed under the start date of their month or period.
    """
    purchase_dt = col("purchase_dt")
    period_starts = [add_months(lit(panel_end), -months) for months in (0, 12, 24)]
    period_starts += [
        lit(latest_purchase_date - timedelta(days=days))
        for days in (0, _TOP_CATEGORY_DAYS)
    ]
    bucket_start = greatest(
        trunc(purchase_dt, "month"),
        *(when(purchase_dt >= start, start) for start in period_starts),
    ).alias("purchase_dt")
    recent_lines = invoice_lines.filter(purchase_dt >= least(*period_starts))
    return recent_lines.groupBy(*LOCATION_KEYS, "category", bucket_start).agg(
        F.sum("amount").alias("amount")
    )


def find_peak_months(invoice_lines: DataFrame, panel_end: date) -> DataFrame:
    """Return each location's top three months by spend in each of the two years before `panel_end`.

    Months are formatted like Jan-26, and ties are broken alphabetically by that label.
    """
    end_dt = lit(panel_end)
    purchase_dt = col("purchase_dt")
    monthly_spend = (
        invoice_lines.filter(
            (purchase_dt >= add_months(end_dt, -24)) & (purchase_dt < end_dt)
        )
        .groupBy(
            *LOCATION_KEYS,
            when(purchase_dt >= add_months(end_dt, -12), "recent")
            .otherwise("prior")
            .alias("period"),
            trunc(purchase_dt, "month").alias("month"),
        )
        .agg(F.sum("amount").alias("spend"))
    )
    # A period overlaps at most 13 calendar months, so the collected lists stay small.
    month_struct = struct(-col("spend"), date_format("month", "MMM-yy").alias("label"))
    periods = ("recent", "prior")
    ranked = monthly_spend.groupBy(*LOCATION_KEYS).agg(
        *(
            sort_array(collect_list(when(col("period") == period, month_struct))).alias(
                period
            )
            for period in periods
        )
    )
    peak_exprs = (
        f"get({period}, {i}).label AS {period}_peak_{i + 1}"
        for period in periods
        for i in range(NUM_PEAK_MONTHS)
    )
    return ranked.selectExpr(*LOCATION_KEYS, *peak_exprs)


def find_top_categories(invoice_lines: DataFrame) -> DataFrame:
    """Return each location's top three categories by spend, and those that make up 80% of its spend.

    The one-year lookback window ends on the latest purchase date across all locations.
    """
    latest_purchase_date = invoice_lines.agg(F.max("purchase_dt")).scalar()
    category_spend = (
        invoice_lines.filter(
            col("purchase_dt") >= date_sub(latest_purchase_date, _TOP_CATEGORY_DAYS)
        )
        .groupBy(*LOCATION_KEYS, "category")
        .agg(F.sum("amount").alias("spend"))
    )
    spend_window = Window.partitionBy(*LOCATION_KEYS).orderBy(desc("spend"), "category")
    preceding_spend = F.sum("spend").over(spend_window) - col("spend")
    total_spend = F.sum("spend").over(
        spend_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranked = (
        category_spend.withColumn("in_core", preceding_spend * 5 < total_spend * 4)
        .groupBy(*LOCATION_KEYS)
        .agg(
            expr(
                "sort_array(collect_list(struct(-spend, category))).category AS names"
            ),
            count_if("in_core").cast("int").alias("n_categories_80pct"),
        )
    )
    return ranked.selectExpr(
        *LOCATION_KEYS,
        "array_join(slice(names, 1, 3), ', ') AS top_3_categories",
        "array_join(slice(names, 1, n_categories_80pct), ', ') AS top_80pct_categories",
        "n_categories_80pct",
    )


def with_profile_text(
    df: DataFrame, peak_months: DataFrame, top_categories: DataFrame
) -> DataFrame:
    """Add the `who_they_are` profile text. `df` must include the account's customer group, tenure and credit limit."""
    profile_text = format_account_profile(
        *map(col, PROFILE_INPUT_COLUMNS),
        [col(name) for name in RECENT_PEAK_COLUMNS],
        col("top_3_categories"),
    )
    enriched = df.join(peak_months, LOCATION_KEYS, "left").join(
        top_categories, LOCATION_KEYS, "left"
    )
    return enriched.withColumn("who_they_are", profile_text).selectExpr(
        *df.columns, "who_they_are"
    )


def build_account_profiles(
    accounts: DataFrame,
    attrs: DataFrame,
    peak_months: DataFrame,
    top_categories: DataFrame,
) -> DataFrame:
    """Join each account's risk to its location's attributes and profile. Filter the result to look up one account."""
    return (
        accounts.join(attrs, LOCATION_KEYS, "left")
        .join(peak_months, LOCATION_KEYS, "left")
        .join(top_categories, LOCATION_KEYS, "left")
        .selectExpr(
            *ACCOUNT_KEYS,
            "risk_score",
            "risk_tier",
            "value_band",
            "action",
            "spend_365_all",
            "revenue_at_risk",
            "category_count",
            "customer_ids",
            "customer_group",
            "creditmax",
            "salesrep",
            "servicingbranch",
            *RECENT_PEAK_COLUMNS,
            "top_3_categories",
            "top_80pct_categories",
        )
    )
