"""Freeze the drift baseline for a store's first model. Later models get their own baseline at rollover."""

from pyspark.sql import DataFrame

from ebbwatch.errors import DataQualityError
from ebbwatch.grains import SERIES_WEEK_KEYS
from ebbwatch.model.bundle import Model
from ebbwatch.model.scoring import score
from ebbwatch.operators import drift
from ebbwatch.operators.splits import (
    SPLIT_NAMES,
    compute_splits,
    select_training_population,
)
from ebbwatch.plans.deployments import BASELINE_TABLE
from ebbwatch.plans.run import Run
from ebbwatch.plans.training import get_evaluation_store, load_saved_splits
from ebbwatch.sources.scratch import materialize
from ebbwatch.sources.store import Table


def freeze_baseline(
    run: Run,
    monitored_df: DataFrame,
    score_history: Table,
    labelled_df: DataFrame,
    model_path: str | None,
) -> DataFrame | None:
    """Build and store the drift baseline from `monitored_df`, the stored monitored columns of the labelled panel.

    The reference scores are all test-split scores in `score_history`. Returns None if the history is still being
    backfilled and has not reached the end of that split. If it has, but holds no test-split scores, falls back to
    the splits and test predictions saved with the model, or else scores the test split of `labelled_df`.
    An empty reference is never stored.
    """
    splits = compute_splits(
        select_training_population(monitored_df, run.settings), run.settings
    )
    if missing_splits := [name for name in SPLIT_NAMES if name not in splits]:
        raise DataQualityError(
            f"A drift baseline needs labelled rows in the {missing_splits[0]} split"
        )
    if not any(day >= splits["test"].last for day in score_history.days()):
        return None

    test_filter = drift.is_test_row(splits)
    scores = materialize(
        score_history.read()
        .join(monitored_df.filter(test_filter), SERIES_WEEK_KEYS, "left_semi")
        .select("p_14")
    )
    if scores.isEmpty():
        if model_path is None:
            raise DataQualityError(
                "A drift baseline needs scores of the test split, or a model to make them"
            )
        evaluation_store = get_evaluation_store(run, model_path)
        if evaluation_store.table("metadata").exists():
            splits, scores = load_saved_splits(evaluation_store), evaluation_store.read(
                "test_predictions"
            )
        else:
            scores = materialize(
                score(
                    labelled_df.filter(test_filter), Model.load(run.spark, model_path)
                ).select("p_14")
            )
    return run.store.table(BASELINE_TABLE).create(
        drift.build_baseline(monitored_df, scores, splits, run.settings)
    )
