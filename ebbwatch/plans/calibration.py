"""Calibrate a model once so that later scoring runs with it can also output calibrated probabilities."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ebbwatch.errors import DataQualityError
from ebbwatch.grains import SERIES_WEEK_KEYS
from ebbwatch.model.bundle import Model
from ebbwatch.model.calibration import Calibration, compute_brier_scores
from ebbwatch.model.scoring import score
from ebbwatch.operators.splits import (
    Split,
    compute_splits,
    select_training_population,
    with_split,
)
from ebbwatch.plans.labels import read_labelled
from ebbwatch.plans.run import Run
from ebbwatch.sources.scratch import materialize
from ebbwatch.sources.store import Store

STAGE = "score_calibration"
CALIBRATIONS = "calibrations"
REPORT = "calibration_report"


def run_calibration(run: Run, model: Model) -> DataFrame:
    """Calibrate the model on the stored labelled panel."""
    return calibrate(run, read_labelled(run.store), model)


def calibrate(
    run: Run,
    labelled_df: DataFrame,
    model: Model,
    splits: dict[str, Split] | None = None,
) -> DataFrame:
    """Fit on the validation split only, store the curve and Brier scores, and return the validation and test rows.

    The curve is upserted by model fingerprint and is never applied to a different model.
    If the full panel's `splits` are provided, `labelled_df` may omit snapshots before the validation split.
    """
    population = select_training_population(labelled_df, run.settings)
    splits = splits or compute_splits(population, run.settings)
    if "valid" not in splits:
        raise DataQualityError("A calibration needs labelled rows in the valid split")
    holdout_df = with_split(
        population.filter(col("snapshot_dt") >= splits["valid"].first), splits
    )
    scored_df = materialize(
        score(holdout_df, model).select(*SERIES_WEEK_KEYS, "split", "label", "p_14")
    )

    calibration = Calibration.fit(scored_df.filter("split = 'valid'"))
    knots = calibration.to_table(run.spark).withColumn("model", lit(model.fingerprint))
    run.store.table(CALIBRATIONS).upsert(knots, ["model"])
    calibrated_df = calibration.apply(scored_df)
    report = (
        run.store.table(REPORT)
        .replace(compute_brier_scores(calibrated_df, "split"))
        .collect()
    )
    run.log_finished(
        STAGE,
        {row.split: row.row_count for row in report},
        model=model.fingerprint,
        knots=len(calibration.knots),
        brier={
            row.split: {"raw": row.brier_raw, "calibrated": row.brier_calibrated}
            for row in report
        },
    )
    return calibrated_df


def with_stored_calibration(
    store: Store, scored_df: DataFrame, model: Model
) -> DataFrame:
    """Add `p_calibrated` to the scores if the store has a calibration matching the model's fingerprint."""
    if (knots := store.read_optional(CALIBRATIONS)) is None:
        return scored_df
    calibration = Calibration.from_table(
        knots.filter(col("model") == model.fingerprint)
    )
    return calibration.apply(scored_df) if calibration else scored_df
