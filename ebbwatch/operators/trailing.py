"""Point-in-time purchase cadence and trailing totals for each series and account, as of a snapshot Monday.

Each trailing total is the difference between two cumulative totals, so its cost is independent of the period
length. `build_weekly_snapshots` looks these up in a series' history, a single row with arrays of its purchase weeks.
Snapshot dates are exploded last, so the expanded rows are never sorted, joined to their account or windowed.
`build_single_snapshot` computes the same columns for one Monday by aggregating weekly purchases.

Both return series-level and account-level rows, with the totals of each row's account in columns suffixed `_all`.
No total includes purchases made after its snapshot date.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ebbwatch.functions.dates import get_week_start_date
from ebbwatch.functions.numbers import UNITS_PER_DOLLAR
from ebbwatch.grains import SERIES_KEYS, SERIES_SORT_KEYS
from ebbwatch.operators.purchases import (
    AGE_BANDS,
    PARTITION_BY_ACCOUNT,
    MEASURES,
    WEEK_CUTS,
    YEAR_DAYS,
    purchase_days,
    with_median_gap,
)
from ebbwatch.session import set_default_conf

ACCOUNT_SUFFIX = "_all"

# Whole-week periods, as inclusive ranges of purchase age in days.
_QUARTERS = {"3m": (0, 90), "prev3m": (91, 181)}
_PERIODS = {
    **_QUARTERS,
    "6m": (0, 181),
    "prev6m": (182, 363),
    "365": (0, YEAR_DAYS - 1),
}

# Maps each trailing total to (measure to sum, minimum age, maximum age).
_TRAILING_TOTALS = {
    f"{prefix}_{period}": (measure, min_age, max_age)
    for prefix, measure, periods in (
        ("spend", "amount", _PERIODS | AGE_BANDS),
        ("freq", "invoice_count", _PERIODS),
        ("freq", "orders", AGE_BANDS),
        ("quantity", "quantity", _QUARTERS),
        ("lead_days", "lead_days_sum", _QUARTERS),
        ("timed_lines", "lead_days_count", _QUARTERS),
        ("active_weeks", "active_weeks", {"365": _PERIODS["365"]}),
    )
    for period, (min_age, max_age) in periods.items()
}

# Cumulative totals required by the trailing totals. `amount_until_91` is all spend up to 91 days before the snapshot.
_CUMULATIVE_LOOKBACKS = sorted(
    {
        (measure, age)
        for measure, min_age, max_age in _TRAILING_TOTALS.values()
        for age in (min_age, max_age + 1)
    }
)

# Account-level columns added to every row.
ACCOUNT_TOTALS = {
    name: spec
    for name, spec in _TRAILING_TOTALS.items()
    if spec[1:] in _PERIODS.values()
}
_CADENCE_COLUMNS = """first_purchase_dt last_purchase_dt n_gaps_running observed_cycle_days active_months_12
    spend_volatility_6m""".split()

# Totals for the week ending on the snapshot date.
_CURRENT_WEEK_TOTALS = {
    name: (name, 0, 6)
    for name in "amount quantity invoice_count lead_days_sum lead_days_count".split()
}
SERIES_TOTALS = _CURRENT_WEEK_TOTALS | _TRAILING_TOTALS

_MIDWEEK_TOTAL_EXPRS = {
    f"total_{name}_aged_{day_offset}": f"total_{name} - {name} + {name}_aged_{day_offset}"
    for name in ("amount", "orders")
    for day_offset in WEEK_CUTS
}
_ACTIVE_MONTH_MEASURES = ["months_opened", "months_closed"]
# Ledger columns collected into history arrays. Spark prunes unused groups, and eligibility checks need only the first.
_LIST_COLUMN_GROUPS = {
    "rhythm": [
        "purchase_dt",
        "day_mask",
        "n_gaps_running",
        *(f"total_{name}" for name in _ACTIVE_MONTH_MEASURES),
    ],
    "cycle": ["median_gap"],
    "sums": [
        "amount",
        *(f"total_{name}" for name in MEASURES if name not in _ACTIVE_MONTH_MEASURES),
        *_MIDWEEK_TOTAL_EXPRS,
    ],
}
_ATTRIBUTE_COLUMNS = ["creditmax", "salesrep"]
# Location attributes retained in each history.
CURRENT_ATTRIBUTES = [
    "customer_group",
    *(f"{name} AS {name}_current" for name in _ATTRIBUTE_COLUMNS),
]

_ACCOUNT_WINDOW_FRAME = "ORDER BY category NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
VOLATILITY_WEEKS = 26


def histories(ledger: DataFrame) -> DataFrame:
    """Collect the ledger into one row per series or account, with arrays holding one entry per purchase week.

    `entry_nos` holds the index of the latest entry for every week from the first purchase week to the last.
    """
    collect_exprs = (
        f"sort_array(collect_list(struct(week, {', '.join(names)}))) AS {group}"
        for group, names in _LIST_COLUMN_GROUPS.items()
    )
    static_columns = {name: name for name in ("customer_group", "first_purchase_dt")}
    static_columns |= {f"{name}_current": name for name in _ATTRIBUTE_COLUMNS}
    weeks_to_next_entry = (
        "coalesce(int(datediff(get(rhythm, no + 1).week, entry.week) / 7), 1)"
    )
    return (
        ledger.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in _MIDWEEK_TOTAL_EXPRS.items())
        )
        .groupBy(*SERIES_SORT_KEYS)
        .agg(
            *(
                expr(f"first({source}) AS {name}")
                for name, source in static_columns.items()
            ),
            *map(expr, collect_exprs),
        )
        .selectExpr(
            *SERIES_KEYS,
            *static_columns,
            "rhythm.week AS week",
            *(
                f"{group}.{name} AS {name}"
                for group, names in _LIST_COLUMN_GROUPS.items()
                for name in names
            ),
            f"flatten(transform(rhythm, (entry, no) -> array_repeat(no, {weeks_to_next_entry}))) AS entry_nos",
        )
    )


def with_snapshot_range(
    df: DataFrame, first_monday: date | None, end_date: date
) -> DataFrame:
    """Add each row's first and last snapshot dates, `from_dt` and `to_dt`, and drop rows with an empty range.

    The range starts on the Monday on or before the first purchase, or on `first_monday` if that is later.
    """
    start_expr = "trunc(first_purchase_dt, 'week')"
    if first_monday:
        start_expr = f"greatest({start_expr}, DATE'{first_monday}')"
    spans = df.selectExpr(
        "*",
        f"{start_expr} AS from_dt",
        f"DATE'{get_week_start_date(end_date)}' AS to_dt",
    )
    return spans.filter("from_dt <= to_dt")


def build_weekly_snapshots(spans: DataFrame, **extra_columns: str) -> DataFrame:
    """Explode each history into one row per Monday in its snapshot range, including the current-week totals.

    `extra_columns` are SQL expressions over the history, such as those returned by `purchase_days_until_sql`.
    """
    # Whole-stage codegen would fuse the panel expressions into one method, too large for HotSpot to JIT-compile.
    set_default_conf(spans.sparkSession, "spark.sql.codegen.hugeMethodLimit", "8000")
    passthrough_columns = [
        *SERIES_KEYS,
        "customer_group",
        *(f"{name}_current" for name in _ATTRIBUTE_COLUMNS),
    ]
    columns = extra_columns | {
        "snapshot_dt": "from_dt + 7 * weeks_on",
        "top_category_spend": "get(top_spends, weeks - weeks_on)",
        "distinct_mgrl1_365": "coalesce(get(breadths, weeks - weeks_on), 0)",
    }
    lookup_exprs = [f"{sql} AS {name}" for name, sql in columns.items()]
    output_exprs = list(columns)
    for suffix, totals in (("", SERIES_TOTALS), (ACCOUNT_SUFFIX, ACCOUNT_TOTALS)):
        lookup_exprs += [
            f"{sql} AS {name}{suffix}"
            for name, sql in _history_lookup_exprs(totals, suffix).items()
        ]
        output_exprs += [
            *(name + suffix for name in _CADENCE_COLUMNS),
            *_trailing_total_exprs(totals, suffix),
        ]
    exploded_df = _with_account_history(spans).selectExpr(
        "*", "explode(sequence(0, weeks)) AS weeks_on"
    )
    return mask_unknown_attributes(
        exploded_df.selectExpr(*passthrough_columns, *lookup_exprs).selectExpr(
            *passthrough_columns, *output_exprs
        )
    )


def build_single_snapshot(
    weekly_purchases: DataFrame, snapshot_date: date
) -> DataFrame:
    """Return the same rows as `build_weekly_snapshots` for a single Monday, without the current-week totals."""
    date_literal = f"DATE'{snapshot_date}'"
    # Inactive weeks have no rows, so pool their zero spend with the mean and variance of the active weeks.
    num_weeks = f"least({VOLATILITY_WEEKS}, datediff({date_literal}, trunc(first_purchase_dt, 'week')) / 7 + 1)"
    sum_of_squares = f"busy * busy_variance + busy * (1 - busy / {num_weeks}) * busy_mean * busy_mean"
    snapshot_df = with_median_gap(
        _aggregate_as_of(weekly_purchases, snapshot_date), "observed_cycle_days"
    ).selectExpr(
        *SERIES_KEYS,
        "customer_group",
        "first_purchase_dt",
        f"{date_literal} AS snapshot_dt",
        "observed_cycle_days",
        *_trailing_total_exprs(_TRAILING_TOTALS),
        *(f"{name} AS {name}_current" for name in _ATTRIBUTE_COLUMNS),
        "array_max(days) AS last_purchase_dt",
        "nullif(size(days), 0) - 1L AS n_gaps_running",
        "size(active_months) AS active_months_12",
        f"sqrt(try_divide({sum_of_squares}, {num_weeks} - 1)) AS spend_volatility_6m",
    )
    account_window = f"OVER ({PARTITION_BY_ACCOUNT} {_ACCOUNT_WINDOW_FRAME})"
    account_columns = [*_CADENCE_COLUMNS, *ACCOUNT_TOTALS]
    snapshot_df = snapshot_df.selectExpr(
        "*",
        *(
            f"first({name}) {account_window} AS {name}{ACCOUNT_SUFFIX}"
            for name in account_columns
        ),
        f"max(if(category IS NULL, NULL, spend_365)) {account_window} AS top_category_spend",
        f"int(count(if(spend_365 > 0, category, NULL)) {account_window}) AS distinct_mgrl1_365",
    )
    return mask_unknown_attributes(snapshot_df)


def purchase_days_until_sql(age_days: int, suffix: str = "") -> str:
    """Return SQL for a history's cumulative count of purchase days up to `age_days` before the snapshot date."""
    weeks_ago, day_offset = divmod(age_days, 7)
    entry_index = _entry(weeks_ago, suffix)
    day_count = f"coalesce(get(n_gaps_running{suffix}, {entry_index}) + 1, 0)"
    days_after_cutoff = (
        f"bit_count(get(day_mask{suffix}, {entry_index}) & {2**day_offset - 1})"
    )
    return (
        f"({day_count} - if({_bought(weeks_ago, suffix)}, {days_after_cutoff}, 0))"
        if day_offset
        else day_count
    )


def _with_account_history(spans: DataFrame) -> DataFrame:
    """Add the account's history to each row, from the account-level row that sorts first among those with its `to_dt`.

    `top_spends` holds the account's highest trailing-year category spend, and `breadths` its number of categories
    with positive trailing-year spend. Both arrays, like `volatilities`, are indexed by weeks before `to_dt`.
    """
    account_window = f"OVER ({PARTITION_BY_ACCOUNT}, to_dt {_ACCOUNT_WINDOW_FRAME})"
    yearly_spend = (
        f"({_until('amount', 0)} - {_until('amount', YEAR_DAYS)}) / {UNITS_PER_DOLLAR}D"
    )
    category_spends = f"if(category IS NULL, NULL, transform(sequence(weeks, 0, -1), weeks_on -> {yearly_spend})) AS own_spends"
    spend = f"if(no <=> get(entry_nos, place - 1), 0D, get(amount, no) / {UNITS_PER_DOLLAR}D)"
    weekly_spends = f"concat(transform(entry_nos, (no, place) -> {spend}), array_repeat(0D, {VOLATILITY_WEEKS}))"
    volatilities = f"transform(sequence(weeks, 0, -1), weeks_on -> {_volatility()})"
    # Bind the weekly spends through a single-element array so Spark does not recompute them for every snapshot date.
    volatilities = (
        f"get(transform(array({weekly_spends}), weekly_spends -> {volatilities}), 0)"
    )

    def reduce_categories_sql(element_type: str, merge_expr: str) -> str:
        merge_lambda = (
            f"(merged, more) -> zip_with(merged, more, (so_far, spend) -> {merge_expr})"
        )
        return f"first(if(category IS NULL, aggregate(spends, CAST(array() AS ARRAY<{element_type}>), {merge_lambda}), NULL))"

    account_columns = [
        "first_purchase_dt",
        "week",
        "entry_nos",
        *(name for names in _LIST_COLUMN_GROUPS.values() for name in names),
    ]
    return (
        spans.selectExpr(
            "*", "int(datediff(to_dt, from_dt) / 7) AS weeks", _start_index_sql("")
        )
        .selectExpr("*", category_spends)
        .selectExpr(
            "* EXCEPT (own_spends)",
            f"collect_list(own_spends) {account_window} AS spends",
        )
        .selectExpr(
            "* EXCEPT (spends)",
            *(
                f"first({name}) {account_window} AS {name}{ACCOUNT_SUFFIX}"
                for name in account_columns
            ),
            f"first(if(category IS NULL, {volatilities}, NULL)) {account_window} AS volatilities{ACCOUNT_SUFFIX}",
            f"{reduce_categories_sql('DOUBLE', 'greatest(so_far, spend)')} {account_window} AS top_spends",
            f"{reduce_categories_sql('INT', 'coalesce(so_far, 0) + if(spend > 0, 1, 0)')} {account_window} AS breadths",
        )
        .selectExpr(
            "*", _start_index_sql(ACCOUNT_SUFFIX), f"{volatilities} AS volatilities"
        )
    )


def _start_index_sql(suffix: str) -> str:
    """Return SQL for the index of the first snapshot date in `entry_nos`."""
    return f"int(datediff(from_dt, get(week{suffix}, 0)) / 7) AS from_no{suffix}"


def _entry(weeks_ago: int, suffix: str) -> str:
    """Return SQL for the index of the latest entry as of `weeks_ago` weeks before the snapshot, or null if none."""
    return f"get(entry_nos{suffix}, least(from_no{suffix} + weeks_on - ({weeks_ago}), size(entry_nos{suffix}) - 1))"


def _bought(weeks_ago: int, suffix: str) -> str:
    """Return SQL for whether the history has an entry exactly `weeks_ago` weeks before the snapshot date."""
    return f"datediff(get(week{suffix}, {_entry(weeks_ago, suffix)}), from_dt) = 7 * (weeks_on - ({weeks_ago}))"


def _until(measure: str, age_days: int, suffix: str = "") -> str:
    """Return SQL for the cumulative total of a measure up to `age_days` before the snapshot date."""
    weeks_ago, day_offset = divmod(age_days, 7)
    totals_array = f"total_{measure}{suffix}"
    if day_offset:
        totals_array = f"if({_bought(weeks_ago, suffix)}, total_{measure}_aged_{day_offset}{suffix}, {totals_array})"
    return f"coalesce(get({totals_array}, {_entry(weeks_ago, suffix)}), 0)"


def _history_lookup_exprs(totals: dict[str, tuple], suffix: str) -> dict[str, str]:
    """Return the SQL history lookups for a snapshot's cadence, volatility and `totals`, keyed by column name."""
    latest_index = _entry(0, suffix)
    active_months = f"{_until('months_opened', 0, suffix)} - {_until('months_closed', YEAR_DAYS, suffix)}"
    return {
        "first_purchase_dt": f"first_purchase_dt{suffix}",
        "last_purchase_dt": f"get(purchase_dt{suffix}, {latest_index})",
        "n_gaps_running": f"get(n_gaps_running{suffix}, {latest_index})",
        "observed_cycle_days": f"get(median_gap{suffix}, {latest_index})",
        "active_months_12": f"int({active_months})",
        "spend_volatility_6m": f"get(volatilities{suffix}, weeks - weeks_on)",
    } | {
        f"{measure}_until_{age}": _until(measure, age, suffix)
        for measure, min_age, max_age in totals.values()
        for age in (min_age, max_age + 1)
    }


def _trailing_total_exprs(totals: dict[str, tuple], suffix: str = "") -> list[str]:
    """Return SQL expressions that compute each trailing total as the difference of two cumulative totals."""
    return [
        f"({measure}_until_{min_age}{suffix} - {measure}_until_{max_age + 1}{suffix})"
        + (f" / {UNITS_PER_DOLLAR}D" if measure == "amount" else "")
        + f" AS {name}{suffix}"
        for name, (measure, min_age, max_age) in totals.items()
    ]


def _volatility() -> str:
    """Return SQL for the standard deviation of recent `weekly_spends`, using the same Welford steps as `stddev_samp`.

    Leading inactive weeks leave the mean and sum of squares at zero, so they only contribute to the count.
    """
    first_active_week = f"get(week, coalesce({_entry(VOLATILITY_WEEKS, '')}, -1) + 1)"
    slice_start = f"coalesce(int(datediff({first_active_week}, get(week, 0)) / 7), from_no + weeks_on + 1)"
    slice_length = f"greatest(from_no + weeks_on + 1 - {slice_start}, 0)"
    num_weeks = f"least({VOLATILITY_WEEKS}, from_no + weeks_on + if(first_purchase_dt < get(week, 0), 2, 1))"
    mean_delta = "(spend - seen.mean) / (seen.n + 1)"
    sum_of_squares = (
        f"seen.squares + (spend - seen.mean) * (spend - seen.mean - {mean_delta})"
    )
    return f"""aggregate(
        slice(weekly_spends, {slice_start} + 1, {slice_length}),
        named_struct('n', double({num_weeks} - {slice_length}), 'mean', 0D, 'squares', 0D),
        (seen, spend) -> named_struct('n', seen.n + 1, 'mean', seen.mean + {mean_delta}, 'squares', {sum_of_squares}),
        seen -> if(seen.n > 1, sqrt(seen.squares / (seen.n - 1)), NULL))"""


def mask_unknown_attributes(df: DataFrame) -> DataFrame:
    """Set credit limit and sales rep to null before the account's first purchase, when they are not yet known."""
    names = (f"{name}_current" for name in _ATTRIBUTE_COLUMNS)
    return df.withColumns(
        {
            name: expr(f"nvl2(last_purchase_dt{ACCOUNT_SUFFIX}, {name}, NULL)")
            for name in names
        }
    )


def _aggregate_as_of(weekly_purchases: DataFrame, snapshot_date: date) -> DataFrame:
    """Aggregate the inputs for one snapshot, with one row per series or account that has started by that week."""
    date_literal = f"DATE'{snapshot_date}'"
    cumulative_aggs = []
    for measure, age in _CUMULATIVE_LOOKBACKS:
        weeks_ago, day_offset = divmod(age, 7)
        cutoff_week_value = f"if(weeks_ago = {weeks_ago}, {measure}{f'_aged_{day_offset}' if day_offset else ''}, 0)"
        cumulative_aggs.append(
            f"sum(if(weeks_ago > {weeks_ago}, {measure}, {cutoff_week_value})) AS {measure}_until_{age}"
        )
    is_active_week = (
        f"active_weeks = 1 AND weeks_ago BETWEEN 0 AND {YEAR_DAYS // 7 - 1}"
    )
    recent_spend = f"if(weeks_ago BETWEEN 0 AND {VOLATILITY_WEEKS - 1}, amount / {UNITS_PER_DOLLAR}D, NULL)"
    cadence_aggs = (
        "min(purchase_dt) AS first_purchase_dt",
        f"sort_array(collect_list(if(purchase_dt <= {date_literal}, purchase_dt, NULL))) AS days",
        f"collect_set(if({is_active_week}, trunc(week, 'month'), NULL)) AS active_months",
        f"count({recent_spend}) AS busy",
        f"coalesce(avg({recent_spend}), 0) AS busy_mean",
        f"coalesce(var_pop({recent_spend}), 0) AS busy_variance",
    )
    return (
        purchase_days(weekly_purchases.filter(f"week <= {date_literal} + 7"))
        .selectExpr(
            "*",
            f"if(ends_week, datediff({date_literal}, week) DIV 7, NULL) AS weeks_ago",
            "if(invoice_count > 0, 1, 0) AS active_weeks",
        )
        .groupBy(
            "customer",
            "zipcode",
            "business_unit",
            "category",
            "customer_group",
            "creditmax",
            "salesrep",
        )
        .agg(*map(expr, [*cumulative_aggs, *cadence_aggs]))
        .filter(f"trunc(first_purchase_dt, 'week') <= {date_literal}")
    )
