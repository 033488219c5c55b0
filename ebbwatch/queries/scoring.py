"""Queries for the deployed model's weekly predictions and their explanations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from ebbwatch.functions.risk import risk_tier
from ebbwatch.grains import SERIES_KEYS, SERIES_WEEK_KEYS
from ebbwatch.model.scoring import explain, score
from ebbwatch.operators import reasons
from ebbwatch.plans.scoring import backfill_scores
from ebbwatch.queries import upstream
from ebbwatch.queries.extract import AS_OF, Extract
from ebbwatch.sources.scratch import materialize


def weekly_scoring(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Run the scoring job and return each score with its account risk, actions and top three reasons."""
    extract = Extract(spark, folder, as_of)
    return upstream.score_this_week(extract.scratch_run(), extract, extract.this_week)[
        "score_view"
    ]


def encode_features(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return the deployed model's encoded numeric inputs for each scorable series."""
    extract = Extract(spark, folder, as_of)
    return extract.model.encoder.input_rows(extract.scorable, SERIES_KEYS)


def model_scores(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return the log-odds, churn probability and risk tier of each scorable series."""
    extract = Extract(spark, folder, as_of)
    scored_df = score(extract.scorable, extract.model)
    return scored_df.select(
        *SERIES_WEEK_KEYS, "margin", "p_14", risk_tier(col("p_14")).alias("risk_tier")
    )


def score_backfill(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Backfill scores for every past week with the deployed model, for a complete and comparable risk history."""
    extract = Extract(spark, folder, as_of)
    return backfill_scores(
        extract.scratch_run(), extract.panels.categories(), extract.model
    )


def feature_contributions(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each score's exact Shapley value per feature, and the bias term, in log-odds."""
    extract = Extract(spark, folder, as_of)
    return reasons.explode_contributions(
        explain(extract.scorable, extract.model), extract.model.encoder.names
    )


def feature_value_texts(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the numeric features of each scorable series, formatted as human-readable text."""
    return reasons.format_feature_values(Extract(spark, folder, as_of).scorable)


def ranked_reasons(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return each score's 42 numeric features, ranked by contribution and formatted as reasons."""
    extract = Extract(spark, folder, as_of)
    return reasons.rank_reasons(
        explain(extract.scorable, extract.model),
        extract.model.encoder.names,
        SERIES_KEYS,
    )


def top_reasons(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return each score's top three reasons, as separate columns and as a one-line summary."""
    extract = Extract(spark, folder, as_of)
    return reasons.select_top_reasons(
        explain(extract.scorable, extract.model),
        extract.model.encoder.names,
        SERIES_KEYS,
    )


def signal_summary(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return each score's top two risk signals and three lines of context."""
    return reasons.build_signals(ranked_reasons(spark, folder, as_of))


def series_reasons(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    series: tuple[str, str, str, str] | None = None,
) -> DataFrame:
    """Return the top twelve reasons for one series, defaulting to the highest-risk series."""
    extract = Extract(spark, folder, as_of)
    features_df = extract.scorable
    if series is None:
        features_df = materialize(
            score(features_df, extract.model).selectExpr(
                *SERIES_KEYS, *extract.model.encoder.names, "p_14"
            )
        )
        series = features_df.orderBy(desc("p_14"), *SERIES_KEYS).select(
            *SERIES_KEYS
        ).first() or (None,) * len(SERIES_KEYS)
    ranked_df = reasons.rank_reasons(
        explain(features_df, extract.model), extract.model.encoder.names, SERIES_KEYS
    )
    return reasons.get_series_reasons(ranked_df, series)
