"""Aggregate sales to daily and weekly purchases before any window functions are applied.

Regardless of its number of invoice lines, a customer has at most one output row per business unit, category
and day. Business units and categories are small fixed sets, so the size of every downstream window partition
is bounded by the date range.

The weekly tables hold both grains: a row with a null `category` represents the whole account.
Account rows are aggregated from invoice lines, not from series, because an invoice can span categories.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, median

from ebbwatch.functions.dates import count_business_days, first_snapshot_date
from ebbwatch.functions.numbers import UNITS_PER_DOLLAR
from ebbwatch.grains import ACCOUNT_KEYS, LOCATION_KEYS, SERIES_KEYS
from ebbwatch.session import set_default_conf, get_shuffle_partitions
from ebbwatch.settings import DEFAULTS, Settings

# Purchase age bands in days, with inclusive bounds.
AGE_BANDS = {
    "0_30": (0, 29),
    "31_90": (30, 89),
    "91_180": (90, 179),
    "181_365": (180, 364),
}

# Offsets, in days before the snapshot Monday, at which an age band boundary splits a week.
WEEK_CUTS = sorted({(max_age + 1) % 7 for _, max_age in AGE_BANDS.values()} - {0})

# The trailing year is 53 whole weeks.
YEAR_DAYS = 371

# Location keys come first, so that rows sorted for one window are nearly sorted for the next.
PARTITION_BY_ACCOUNT = "PARTITION BY customer, zipcode, business_unit"
PARTITION_BY_SERIES = f"{PARTITION_BY_ACCOUNT}, category"

_DAY_ORDER_WINDOW = f"OVER ({PARTITION_BY_SERIES} ORDER BY purchase_dt)"
_CUMULATIVE_WINDOW = (
    f"OVER ({PARTITION_BY_SERIES} ORDER BY purchase_dt ROWS UNBOUNDED PRECEDING)"
)
_LAG_LEAD_EXPRS = (
    f"datediff(purchase_dt, lag(purchase_dt) {_DAY_ORDER_WINDOW}) AS gap_days",
    f"lead(purchase_dt) {_DAY_ORDER_WINDOW} AS next_purchase_dt",
)
_CADENCE_EXPRS = (
    f"count(gap_days) {_CUMULATIVE_WINDOW} AS n_gaps_running",
    f"percentile(gap_days, 0.5) {_CUMULATIVE_WINDOW} AS median_gap",
    f"min(purchase_dt) {_CUMULATIVE_WINDOW} AS first_purchase_dt",
)

# Measures for which `build_purchase_ledger` computes running totals.
MEASURES = (
    """amount quantity invoice_count orders lead_days_sum lead_days_count active_weeks
    months_opened months_closed""".split()
)


def aggregate_daily_purchases(
    sales: DataFrame, keys: list[str] = SERIES_KEYS
) -> DataFrame:
    """Aggregate amount, quantity and distinct invoice count per key and purchase date."""
    return sales.groupBy(*keys, "purchase_dt").agg(
        F.sum("amount").cast("double").alias("amount"),
        F.sum("quantity").alias("quantity"),
        count_distinct("invoiceid").alias("invoice_count"),
    )


def with_gaps(purchase_days: DataFrame) -> DataFrame:
    """Add each purchase day's gap, the running gap count and median, and the series' first, next and final dates."""
    final_purchase_expr = (
        f"max(purchase_dt) OVER ({PARTITION_BY_SERIES}) AS final_purchase_dt"
    )
    return purchase_days.selectExpr("*", *_LAG_LEAD_EXPRS).selectExpr(
        "*", *_CADENCE_EXPRS, final_purchase_expr
    )


def with_median_gap(df: DataFrame, output_col: str) -> DataFrame:
    """Add the median gap of each row's `days`, a sorted array of distinct dates; null with fewer than two dates."""
    gaps_sql = "sort_array(transform(slice(days, 2, size(days)), (day, i) -> datediff(day, days[i])))"
    middle_sum_sql = (
        "get(gaps, int((size(gaps) - 1) / 2)) + get(gaps, int(size(gaps) / 2))"
    )
    return df.selectExpr("*", f"{gaps_sql} AS gaps").selectExpr(
        "* EXCEPT (gaps)", f"({middle_sum_sql}) / 2 AS {output_col}"
    )


def expand_to_both_grains(df: DataFrame) -> DataFrame:
    """Emit each row twice: once at series grain, and once with a null category at account grain."""
    return df.selectExpr(
        "* EXCEPT (category)", "explode(array(category, NULL)) AS category"
    )


def aggregate_weekly_purchases(
    sales: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate sales to one row per series (or account) and `week`, the first snapshot Monday that includes them.

    `amount` is in fixed-point money units. `orders` counts distinct (day, invoice) pairs. Bit n of `day_mask`
    is set if there was a purchase n days before the Monday, and a column ending in `_aged_n` holds
    the part of its measure that is at least n days old on that Monday.

    Invoice lines are shuffled once, before being expanded to both grains and widened. Partitioning by account
    and week limits skew from large accounts.
    """
    unit_type = "DECIMAL(38, 0)" if settings.wide_money else "BIGINT"
    invoice_lines = sales.withColumns(
        {
            "week": first_snapshot_date("purchase_dt"),
            "age": F.expr("(7 - weekday(purchase_dt)) % 7"),
            "units": F.expr(f"CAST(amount * {UNITS_PER_DOLLAR} AS {unit_type})"),
            "lead_days": count_business_days("salesorder_dt", "purchase_dt"),
        }
    )
    invoice_lines = invoice_lines.select(
        *SERIES_KEYS, "week", "invoiceid", "age", "units", "quantity", "lead_days"
    )
    invoice_lines = invoice_lines.repartition(
        get_shuffle_partitions(sales.sparkSession), *ACCOUNT_KEYS, "week"
    )
    agg_exprs = {
        "amount": "sum(units)",
        **{
            f"amount_aged_{min_age}": f"sum(if(age >= {min_age}, units, 0))"
            for min_age in WEEK_CUTS
        },
        "quantity": "sum(quantity)",
        "lead_days_sum": "sum(coalesce(lead_days, 0))",
        "lead_days_count": "count(lead_days)",
    }
    invoices = (
        expand_to_both_grains(invoice_lines)
        .groupBy(*SERIES_KEYS, "week", "invoiceid")
        .agg(
            *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()),
            F.expr("bit_or(shiftleft(1, age)) AS day_mask"),
        )
    )
    return invoices.groupBy(*SERIES_KEYS, "week").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in agg_exprs),
        F.expr("count(invoiceid) AS invoice_count"),
        F.expr("sum(bit_count(day_mask)) AS orders"),
        *(
            F.expr(
                f"sum(bit_count(shiftright(day_mask, {min_age}))) AS orders_aged_{min_age}"
            )
            for min_age in WEEK_CUTS
        ),
        F.expr("bit_or(day_mask) AS day_mask"),
    )


def purchase_days(weekly: DataFrame) -> DataFrame:
    """Explode each weekly row into one row per purchase date (`purchase_dt`).

    `ends_week` flags the week's last purchase date. Count the weekly measures only on that row.
    """
    purchase_days = weekly.selectExpr("*", "explode(sequence(6, 0)) AS age").filter(
        "getbit(day_mask, age) = 1"
    )
    return purchase_days.selectExpr(
        "* EXCEPT (age)",
        "date_sub(week, age) AS purchase_dt",
        "day_mask % shiftleft(1, age) = 0 AS ends_week",
    )


def repartition_by_location(df: DataFrame) -> DataFrame:
    """Repartition by location, so one shuffle serves every join, aggregate and window from weekly rows to the panel.

    The partition count is explicit, because adaptive query execution cannot anticipate the downstream row growth.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *LOCATION_KEYS)


def join_by_location(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join panels on keys that include the location keys, co-partitioning both sides by location.

    A side that is already partitioned by location is not shuffled. When a side is shuffled, the similar rows of a
    series stay adjacent and compress far better than if they were hash-partitioned by the full join key.
    """
    set_default_conf(
        left.sparkSession, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    )
    return repartition_by_location(left).join(
        repartition_by_location(right), list(keys), how
    )


def compute_category_cycles(gaps: DataFrame) -> DataFrame:
    """Compute each category's median purchase gap from the `gap_days` of all its series.

    Gaps are whole days, so the exact median only stores one counter per distinct length rather than every gap.
    """
    return gaps.groupBy("category").agg(median("gap_days").alias("category_cycle_days"))


def build_purchase_ledger(weekly: DataFrame) -> DataFrame:
    """Return the cumulative state of each series and account after every week with a purchase.

    Each row holds the week's measures, their running totals (`total_*`) and the purchase cadence to date.
    It is valid until the first snapshot that includes `next_purchase_dt`.

    To make distinct month counts additive, each month is treated as an interval from its first to its last invoiced
    week. The intervals that overlap the trailing year are those opened to date minus those closed as of a year ago.
    """
    flagged_days = (
        purchase_days(weekly)
        .selectExpr(
            "*",
            "if(ends_week AND invoice_count > 0, trunc(week, 'month'), NULL) AS month",
        )
        .selectExpr(
            "*",
            *_LAG_LEAD_EXPRS,
            "if(month IS NULL, 0, 1) AS active_weeks",
            f"if(month IS NULL OR month = lag(month) IGNORE NULLS {_DAY_ORDER_WINDOW}, 0, 1) AS months_opened",
            f"if(month IS NULL OR month = lead(month) IGNORE NULLS {_DAY_ORDER_WINDOW}, 0, 1) AS months_closed",
        )
        .drop("month")
    )
    running_total_exprs = (
        f"sum(if(ends_week, {measure}, 0)) {_CUMULATIVE_WINDOW} AS total_{measure}"
        for measure in MEASURES
    )
    return flagged_days.selectExpr("*", *_CADENCE_EXPRS, *running_total_exprs).filter(
        "ends_week"
    )
