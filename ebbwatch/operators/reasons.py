"""Convert the model's SHAP contributions into ranked, human-readable reasons for each score."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    expr,
    lit,
    posexplode_outer,
    replace,
    sort_array,
    transform,
)

from ebbwatch.functions.numbers import denoised
from ebbwatch.functions.wording import (
    format_display_value,
    get_reason_label,
    format_reason,
    to_display_value,
    value_wording,
)
from ebbwatch.grains import SERIES_KEYS, SERIES_WEEK_KEYS
from ebbwatch.operators.features import CATEGORICAL_FEATURES, NUMERIC_CATEGORY_FEATURES
from ebbwatch.operators.reports import filter_by_key_prefix

BIAS_FEATURE = "__BIAS__"
REASON_COLUMNS = [
    "reason_rank",
    "feature_name",
    "feature_value",
    "shap_value",
    "direction",
    "reason_text",
]

NUM_TOP_REASONS = 3
BOLD_SIGNALS, GREY_SIGNALS = 2, 3

# Fallback text shown in the call list when there are no signals.
NO_BOLD_SIGNAL_TEXT = "No strong risk-up SHAP driver in the leading features."
NO_GREY_SIGNAL_TEXT = "No additional SHAP context available."


def explode_contributions(
    explained_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return one row per series and feature, plus a bias row. A series' contributions sum to its margin."""
    exploded_df = explained_df.selectExpr(
        *SERIES_KEYS, "posexplode(array_append(contributions, bias)) AS (i, shap_value)"
    )
    return exploded_df.selectExpr(
        *SERIES_KEYS,
        f"{_to_sql_array([*features, BIAS_FEATURE])}[i] AS feature_name",
        "shap_value",
    )


def format_feature_values(
    df: DataFrame, features: Sequence[str] = NUMERIC_CATEGORY_FEATURES
) -> DataFrame:
    """Return one row per series and numeric feature, with the raw value and its display text."""
    values_df = df.selectExpr(
        *SERIES_KEYS, f"posexplode({_numbers(features)}) AS (i, feature_value)"
    )
    return _with_value_text(values_df, features).select(
        *SERIES_KEYS, "feature_name", "feature_value", "value_text"
    )


def rank_reasons(
    explained_df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = SERIES_WEEK_KEYS,
) -> DataFrame:
    """Rank each score's numeric features by descending absolute SHAP value and add the reason text.

    `features` names the entries of `contributions`, and its order breaks ties. Categorical features are
    excluded because they are not actionable. Reasons are sorted within each row, so no shuffle is needed.
    """
    # A non-outer explode would add a filter for empty rankings, which would evaluate the model a second time.
    exploded_df = _with_ranking(explained_df, features).select(
        *keys, posexplode_outer("ranking").alias("place", "entry")
    )
    reason_text = format_reason(
        _feature_label_array(features)[col("i")], col("value_text"), col("shap_value")
    )
    formatted_df = _with_value_text(
        exploded_df.selectExpr(*keys, "place", "entry.*"), features
    ).withColumn("reason_text", reason_text)
    return formatted_df.selectExpr(
        *keys,
        "place + 1 AS reason_rank",
        "feature_name",
        "feature_value",
        "shap_value",
        "if(shap_value > 0, 'risk_up', 'risk_down') AS direction",
        "reason_text",
    )


def select_top_reasons(
    explained_df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = SERIES_WEEK_KEYS,
    n: int = NUM_TOP_REASONS,
) -> DataFrame:
    """Return each score's top `n` reasons (see `rank_reasons`) as `reason_1`, `reason_2`, etc., plus a one-line summary."""
    styles, templates = (
        expr(_to_sql_array(values))
        for values in zip(*map(value_wording, features), strict=True)
    )

    def format_entry(entry: Column) -> Column:
        value_text = _format_value_text(
            templates[entry.i], styles[entry.i], entry.number
        )
        return format_reason(
            _feature_label_array(features)[entry.i], value_text, entry.shap_value
        )

    top_entries = F.slice("ranking", 1, n)
    top_entries = transform(
        top_entries,
        lambda entry: entry.withField(
            "number", to_display_value(styles[entry.i], entry.feature_value)
        ),
    )
    top_entries = transform(
        top_entries, lambda entry: entry.withField("number", denoised(entry.number))
    )
    formatted_df = _with_ranking(explained_df, features).withColumn(
        "texts", transform(top_entries, format_entry)
    )
    return formatted_df.selectExpr(
        *keys,
        *(f"get(texts, {i}) AS reason_{i + 1}" for i in range(n)),
        "array_join(texts, ' | ') AS reason_summary",
    )


def build_signals(reasons: DataFrame) -> DataFrame:
    """Return each series' top risk-increasing reasons (bold) and its strongest remaining reasons (grey)."""
    signals_df = (
        reasons.filter(
            f"direction = 'risk_up' OR reason_rank <= {BOLD_SIGNALS + GREY_SIGNALS}"
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            expr(
                "sort_array(collect_list(struct(reason_rank, direction, reason_text))) AS ranked"
            )
        )
        .selectExpr(
            "*",
            f"slice(filter(ranked, r -> r.direction = 'risk_up'), 1, {BOLD_SIGNALS}) AS bold",
        )
        .selectExpr(
            "*", f"slice(array_except(ranked, bold), 1, {GREY_SIGNALS}) AS grey"
        )
    )
    return signals_df.selectExpr(
        *SERIES_KEYS,
        *(
            rf"if(size({signal_type}) > 0, array_join({signal_type}.reason_text, '\n'), '{fallback}') AS {signal_type}_signals"
            for signal_type, fallback in (
                ("bold", NO_BOLD_SIGNAL_TEXT),
                ("grey", NO_GREY_SIGNAL_TEXT),
            )
        ),
    )


def get_series_reasons(
    reasons: DataFrame, series_key: Sequence[str], n: int = 12
) -> DataFrame:
    """Return the top `n` reasons for one series, keyed by customer, business unit, category and postal code."""
    return (
        filter_by_key_prefix(reasons, SERIES_KEYS, series_key)
        .filter(col("reason_rank") <= n)
        .select(*SERIES_KEYS, *REASON_COLUMNS)
    )


def _with_ranking(explained_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add `ranking`: each numeric feature's index `i`, value and SHAP value, by descending absolute SHAP value."""
    entries = arrays_zip(
        expr("transform(shap, value -> -abs(value)) AS strength"),
        expr(f"sequence(0, {len(features) - 1}) AS i"),
        expr(f"{_numbers(features)} AS feature_value"),
        expr("shap AS shap_value"),
    )
    categorical_indices = [
        i for i, name in enumerate(features) if name in CATEGORICAL_FEATURES
    ]
    ranking = sort_array(
        F.filter(entries, lambda entry: ~entry.i.isin(categorical_indices))
    )
    return explained_df.withColumn(
        "shap", transform("contributions", denoised)
    ).withColumn("ranking", ranking)


def _feature_label_array(features: Sequence[str]) -> Column:
    return expr(_to_sql_array([get_reason_label(name) for name in features]))


def _with_value_text(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add `feature_name` and `value_text` to rows that have a feature index `i` and a `feature_value`."""
    styles, templates = zip(*map(value_wording, features), strict=True)
    style = col("style")
    display_value = col("number")
    return (
        df.selectExpr(
            "*",
            f"{_to_sql_array(features)}[i] AS feature_name",
            f"{_to_sql_array(styles)}[i] AS style",
            f"{_to_sql_array(templates)}[i] AS sentence",
        )
        .withColumn("number", to_display_value(style, col("feature_value")))
        .withColumn("number", denoised(display_value))
        .withColumn(
            "value_text", _format_value_text(col("sentence"), style, display_value)
        )
    )


def _format_value_text(
    template: Column, style: Column, display_value: Column
) -> Column:
    return coalesce(
        replace(template, lit("%s"), format_display_value(style, display_value)),
        lit("missing"),
    )


def _numbers(features: Sequence[str]) -> str:
    values = ("NULL" if name in CATEGORICAL_FEATURES else name for name in features)
    return f"array({', '.join(f'CAST({value} AS DOUBLE)' for value in values)})"


def _to_sql_array(values: Sequence[str]) -> str:
    return f"array({', '.join(map(repr, values))})"
