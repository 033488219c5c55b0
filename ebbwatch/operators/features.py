"""Derive features for the category model and the account model from trailing totals.

In the panels, columns ending in `_all` are account-level, and those ending in `_g` or without a
suffix are series-level. Missing values are null, never NaN.
"""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ebbwatch.grains import ACCOUNT_WEEK_KEYS, SERIES_WEEK_KEYS
from ebbwatch.operators.trailing import ACCOUNT_SUFFIX
from ebbwatch.settings import DEFAULTS, Settings

# The 44 input features of the category model. Their order breaks ties between reason codes.
CATEGORY_FEATURES = """
    recency_days ratio_recency_to_cycle log_ratio median_cycle_days n_gaps_running active_months_12_g
    order_to_invoice_days_3m_g net_price_per_unit_3m_g net_price_per_unit_ratio_3m_g
    freq_0_30_g freq_181_365_g spend_0_30_g spend_181_365_g
    freq_ratio_recent_vs_prior_g freq_ratio_mid_vs_older_g spend_ratio_recent_vs_prior_g
    freq_share_0_30_in_90_g spend_logratio_3m_g spend_logratio_6m_g freq_logratio_3m_g freq_logratio_6m_g
    recency_days_all ratio_recency_to_cycle_all median_cycle_days_all n_gaps_running_all
    active_months_12_all creditmax_current customergroupname_current
    order_to_invoice_days_3m_all net_price_per_unit_3m_all net_price_per_unit_ratio_3m_all
    tenure_days_all distinct_mgrl1_365_all avg_order_value_365_all spend_volatility_6m_all
    max_mgrl1_share_365_all spend_logratio_3m_all freq_logratio_3m_all
    spend_share_365 spend_share_3m mix_shift_share_3m recency_delta mgrl1 snapshot_month_idx
""".split()

# The 29 input features of the account model.
ACCOUNT_FEATURES = """
    recency_days_all ratio_recency_to_cycle_all log_ratio_all median_cycle_days_all n_gaps_running_all
    active_months_12_all freq_0_30_all freq_181_365_all spend_0_30_all spend_181_365_all
    freq_ratio_recent_vs_prior_all freq_ratio_mid_vs_older_all spend_ratio_recent_vs_prior_all
    freq_share_0_30_in_90_all creditmax_current customergroupname_current business_unit
    order_to_invoice_days_3m_all net_price_per_unit_3m_all net_price_per_unit_ratio_3m_all
    tenure_days_all distinct_mgrl1_365_all avg_order_value_365_all spend_volatility_6m_all
    spend_logratio_3m_all spend_logratio_6m_all freq_logratio_3m_all freq_logratio_6m_all
    snapshot_month_idx
""".split()

CATEGORICAL_FEATURES = frozenset(
    {"customergroupname_current", "mgrl1", "business_unit"}
)
NUMERIC_CATEGORY_FEATURES = [
    name for name in CATEGORY_FEATURES if name not in CATEGORICAL_FEATURES
]

CATEGORY_PANEL_COLUMNS = [
    *SERIES_WEEK_KEYS,
    *CATEGORY_FEATURES,
    "spend_365",
    "spend_365_all",
]
ACCOUNT_PANEL_COLUMNS = [
    *ACCOUNT_WEEK_KEYS,
    *(name for name in ACCOUNT_FEATURES if name not in ACCOUNT_WEEK_KEYS),
    "spend_365_all",
    "spend_3m_all",
    "spend_prev3m_all",
    "freq_365_all",
]

OVERDUE_CAP = 3.0

# Formulas shared by both grains. The derived formulas depend on the base formulas.
_BASE_FORMULAS = {
    "recency_days": "datediff(snapshot_dt, last_purchase_dt)",
    "ratio_recency_to_cycle": "datediff(snapshot_dt, last_purchase_dt) / median_cycle_days",
    "tenure_days": "datediff(snapshot_dt, first_purchase_dt)",
    "snapshot_month_idx": "(year(snapshot_dt) - 2000) * 12 + month(snapshot_dt) - 1",
    "customergroupname_current": "customer_group",
    "spend_logratio_3m": "ln((spend_3m + 1) / (spend_prev3m + 1))",
    "spend_logratio_6m": "ln((spend_6m + 1) / (spend_prev6m + 1))",
    "freq_logratio_3m": "ln((freq_3m + 1) / (freq_prev3m + 1))",
    "freq_logratio_6m": "ln((freq_6m + 1) / (freq_prev6m + 1))",
    "net_price_per_unit_3m": "try_divide(spend_3m, quantity_3m)",
    "net_price_per_unit_prev3m": "try_divide(spend_prev3m, quantity_prev3m)",
    "order_to_invoice_days_3m": "try_divide(lead_days_3m, timed_lines_3m)",
    "order_to_invoice_days_prev3m": "try_divide(lead_days_prev3m, timed_lines_prev3m)",
    "avg_order_value_90": "try_divide(spend_3m, freq_3m)",
    "avg_order_value_365": "try_divide(spend_365, freq_365)",
    "freq_ratio_recent_vs_prior": "(freq_0_30 + 1) / (freq_31_90 + 1)",
    "freq_ratio_mid_vs_older": "(freq_31_90 + 1) / (freq_91_180 + 1)",
    "spend_ratio_recent_vs_prior": "(spend_0_30 + 1) / (spend_31_90 + 1)",
    "freq_share_0_30_in_90": "try_divide(freq_0_30, freq_0_30 + freq_31_90)",
}
_CAPPED_RATIO_SQL = f"if(ratio_recency_to_cycle > {OVERDUE_CAP}D, {OVERDUE_CAP}D, ratio_recency_to_cycle)"
_PRICE_RATIO_SQL = "try_divide(net_price_per_unit_3m, net_price_per_unit_prev3m)"
_DERIVED_FORMULAS = {
    "ratio_capped": _CAPPED_RATIO_SQL,
    "log_ratio": f"ln(1 + {_CAPPED_RATIO_SQL})",
    "net_price_per_unit_ratio_3m": _PRICE_RATIO_SQL,
    "net_price_per_unit_logratio_3m": f"ln({_PRICE_RATIO_SQL})",
    "order_to_invoice_days_delta_3m": "order_to_invoice_days_3m - order_to_invoice_days_prev3m",
}

# Account-level columns included in each series row for the same Monday.
_ACCOUNT_CONTEXT_COLUMNS = """
    recency_days ratio_recency_to_cycle median_cycle_days n_gaps_running active_months_12
    order_to_invoice_days_3m net_price_per_unit_3m net_price_per_unit_ratio_3m tenure_days
    avg_order_value_365 spend_volatility_6m spend_logratio_3m freq_logratio_3m
    spend_365 spend_3m spend_prev3m freq_365
""".split()

# Share-of-account features, as (series total, account total) column pairs.
_SHARE_FEATURES = {
    "spend_share_365": ("spend_365", "spend_365_all"),
    "spend_share_3m": ("spend_3m_g", "spend_3m_all"),
    "spend_share_prev3m": ("spend_prev3m_g", "spend_prev3m_all"),
    "freq_share_365": ("freq_365", "freq_365_all"),
    "max_mgrl1_share_365_all": ("top_category_spend", "spend_365_all"),
}

# Series features computed last, from the share features and account context.
_FINAL_FORMULAS = {
    "mix_shift_share_3m": "spend_share_3m - spend_share_prev3m",
    "recency_delta": "recency_days - recency_days_all",
    "mgrl1": "category",
}

# Columns left unsuffixed at both grains, followed by those left unsuffixed at the series grain.
_UNSUFFIXED_COLUMNS = {
    *SERIES_WEEK_KEYS,
    *"""snapshot_month_idx customer_group customergroupname_current creditmax_current salesrep_current
    first_purchase_dt last_purchase_dt amount quantity invoice_count lead_days_sum lead_days_count
    category_future_days account_future_days""".split(),
}
_UNSUFFIXED_SERIES_COLUMNS = {
    *_UNSUFFIXED_COLUMNS,
    *"""recency_days n_gaps_running observed_cycle_days median_cycle_days ratio_recency_to_cycle
    ratio_capped log_ratio spend_365 freq_365 fallback_cycle_days top_category_spend""".split(),
}


def build_account_features(totals_df: DataFrame) -> DataFrame:
    """Build all account-level features. An account's cycle is null until a gap between purchases is observed."""
    base_columns = _non_account_columns(totals_df, "category", "top_category_spend")
    features_df = _with_derived_features(
        totals_df.filter("category IS NULL").selectExpr(
            *base_columns, "observed_cycle_days AS median_cycle_days"
        )
    )
    return features_df.selectExpr(
        *_alias_with_suffix(features_df.columns, ACCOUNT_SUFFIX, _UNSUFFIXED_COLUMNS)
    )


def build_category_features(
    totals_df: DataFrame,
    category_cycles_df: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build all series-level features, including account context and share-of-account features.

    A series with only one purchase falls back to its category's cycle from `category_cycles_df`. Such rows are
    excluded from training and scoring, so callers that drop them can omit the argument and avoid its cost.
    """
    series_df = totals_df.filter("category IS NOT NULL")
    cycle_sql = "observed_cycle_days"
    if category_cycles_df is not None:
        series_df = with_fallback_cycle(series_df, category_cycles_df, settings)
        cycle_sql = f"coalesce({cycle_sql}, fallback_cycle_days)"
    cycle_exprs = (
        f"{cycle_sql} AS median_cycle_days",
        "observed_cycle_days_all AS median_cycle_days_all",
    )
    features_df = _with_derived_features(
        series_df.selectExpr("*", *cycle_exprs),
        *_ACCOUNT_CONTEXT_COLUMNS,
        "net_price_per_unit_prev3m",
    )
    suffixed_df = features_df.selectExpr(
        *_alias_with_suffix(
            _non_account_columns(features_df, "salesrep_current", "distinct_mgrl1_365"),
            "_g",
            _UNSUFFIXED_SERIES_COLUMNS,
        ),
        *(name + ACCOUNT_SUFFIX for name in _ACCOUNT_CONTEXT_COLUMNS),
        "distinct_mgrl1_365 AS distinct_mgrl1_365_all",
    )
    share_exprs = (
        f"coalesce(try_divide({numerator}, {denominator}), 0) AS {name}"
        for name, (numerator, denominator) in _SHARE_FEATURES.items()
    )
    final_exprs = (f"{formula} AS {name}" for name, formula in _FINAL_FORMULAS.items())
    return suffixed_df.selectExpr(
        "* EXCEPT (top_category_spend)", *share_exprs
    ).selectExpr("*", *final_exprs)


def resolve_column_dependencies(columns: Iterable[str]) -> set[str]:
    """Recursively resolve columns of `build_category_features` to the names they reference, down to the totals."""
    formulas = (
        _BASE_FORMULAS
        | _DERIVED_FORMULAS
        | _FINAL_FORMULAS
        | {name: " / ".join(pair) for name, pair in _SHARE_FEATURES.items()}
    )
    formulas |= {
        "median_cycle_days": "observed_cycle_days",
        "distinct_mgrl1_365_all": "distinct_mgrl1_365",
    }
    dependencies = set()
    for name in (column.removesuffix("_g") for column in columns):
        base_name = name if name in formulas else name.removesuffix(ACCOUNT_SUFFIX)
        sources = (
            resolve_column_dependencies(re.findall(r"\w+", formulas[base_name]))
            if base_name in formulas
            else [base_name]
        )
        dependencies |= {source + name.removeprefix(base_name) for source in sources}
    return dependencies


def with_fallback_cycle(
    df: DataFrame, cycles_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add `fallback_cycle_days` from cycles keyed by category, or by category and Monday."""
    fallback_sql = f"coalesce(category_cycle_days, {settings.default_cycle_days}D) AS fallback_cycle_days"
    joined_df = df.join(
        cycles_df, cycles_df.drop("category_cycle_days").columns, "left"
    )
    return joined_df.selectExpr("* EXCEPT (category_cycle_days)", fallback_sql)


def recompute_fallback_features(panel_df: DataFrame) -> DataFrame:
    """Recompute a panel's cycle-based features, using `fallback_cycle_days` for rows with no observed cycle."""
    return (
        panel_df.withColumn(
            "median_cycle_days",
            expr("if(n_gaps_running > 0, median_cycle_days, fallback_cycle_days)"),
        )
        .withColumn(
            "ratio_recency_to_cycle", expr(_BASE_FORMULAS["ratio_recency_to_cycle"])
        )
        .withColumn("log_ratio", expr(_DERIVED_FORMULAS["log_ratio"]))
    )


def _with_derived_features(df: DataFrame, *account_features: str) -> DataFrame:
    """Add the base and derived features, plus account-level versions of those named in `account_features`."""
    for step_formulas in (_BASE_FORMULAS, _DERIVED_FORMULAS):
        available_columns = set(df.columns)
        formulas = step_formulas | {
            name
            + ACCOUNT_SUFFIX: _to_account_formula(
                step_formulas[name], available_columns
            )
            for name in account_features
            if name in step_formulas
        }
        df = df.selectExpr(
            "*", *(f"{formula} AS {name}" for name, formula in formulas.items())
        )
    return df


def _to_account_formula(formula: str, columns: set[str]) -> str:
    return re.sub(
        r"\w+",
        lambda match: (
            match[0] + ACCOUNT_SUFFIX
            if match[0] + ACCOUNT_SUFFIX in columns
            else match[0]
        ),
        formula,
    )


def _non_account_columns(df: DataFrame, *excluded_columns: str) -> list[str]:
    return [
        name
        for name in df.columns
        if not name.endswith(ACCOUNT_SUFFIX) and name not in excluded_columns
    ]


def _alias_with_suffix(
    columns: list[str], suffix: str, unsuffixed_columns: set[str]
) -> list[str]:
    return [
        name if name in unsuffixed_columns else f"{name} AS {name}{suffix}"
        for name in columns
    ]
