"""Model training. This job is triggered manually, except in the first week of a new deployment."""

import json
import uuid
from dataclasses import asdict, astuple, dataclass

from pyspark.sql import DataFrame

from ebbwatch.grains import ACCOUNT_WEEK_KEYS, SERIES_WEEK_KEYS
from ebbwatch.model.bundle import Model
from ebbwatch.model.scoring import score
from ebbwatch.model.training import train
from ebbwatch.operators.features import ACCOUNT_FEATURES, CATEGORY_FEATURES
from ebbwatch.operators.metrics import (
    compute_classification_metrics,
    evaluate_promotion_checks,
)
from ebbwatch.operators.splits import (
    SPLIT_NAMES,
    Split,
    compute_splits,
    require_trainable,
    select_training_population,
    with_split,
)
from ebbwatch.plans.labels import POINT_IN_TIME_PANEL, read_labelled
from ebbwatch.plans.run import Run
from ebbwatch.quality.report import require_columns
from ebbwatch.session import run_concurrently
from ebbwatch.sources.scratch import literal_frame, materialize
from ebbwatch.sources.store import Store

MODELS = "models"

# Column suffix and Spark type of each split field in the metadata table.
_SPLIT_METADATA_FIELDS = (
    ("first_dt", "date"),
    ("last_dt", "date"),
    ("rows", "bigint"),
    ("positives", "bigint"),
)


@dataclass(frozen=True)
class TrainingTarget:
    """A prediction target: its run log stage name, input panel, key columns and feature columns."""

    stage: str
    panel: str
    keys: list[str]
    features: list[str]


CATEGORY_LOSS = TrainingTarget(
    "model_training", "category_panel", SERIES_WEEK_KEYS, CATEGORY_FEATURES
)
POINT_IN_TIME_CATEGORY_LOSS = TrainingTarget(
    "point_in_time_training", POINT_IN_TIME_PANEL, SERIES_WEEK_KEYS, CATEGORY_FEATURES
)
ACCOUNT_CHURN = TrainingTarget(
    "account_model_training", "account_panel", ACCOUNT_WEEK_KEYS, ACCOUNT_FEATURES
)


@dataclass(frozen=True)
class TrainingResult:
    """A trained model's folder, best boosting iteration, and predictions for the train, validation and test splits."""

    folder: str
    best_iteration: int
    predictions: DataFrame


def run_training(run: Run, target: TrainingTarget = CATEGORY_LOSS) -> TrainingResult:
    """Train on the stored labelled panel."""
    return train_and_save(run, read_labelled(run.store, target.panel), target)


def train_and_save(
    run: Run, labelled: DataFrame, target: TrainingTarget = CATEGORY_LOSS
) -> TrainingResult:
    """Train on a time-based split and save the model bundle and its evaluation to a new folder.

    Promotion checks are advisory: the model is saved even if it fails them.
    """
    population = materialize_population(run, labelled, target)
    splits = compute_splits(population, run.settings)
    require_trainable(splits)
    folder = (
        f"{run.store.path}/{MODELS}/{run.run_id(target.stage)}_{uuid.uuid4().hex[:8]}"
    )
    result = save_bundle(run, population, splits, target, folder)
    run.log_finished(
        target.stage,
        {name: split.rows for name, split in splits.items()},
        model=folder,
        best_iteration=result.best_iteration,
        promotion=get_evaluation_store(run, folder)
        .read("promotion_checks")
        .first()
        .asDict(),
    )
    return result


def materialize_population(
    run: Run, labelled: DataFrame, target: TrainingTarget
) -> DataFrame:
    """Materialize the keys, features and labels of the rows eligible for training and evaluation."""
    columns = list(dict.fromkeys([*target.keys, *target.features, "label"]))
    require_columns("The labelled panel", labelled, columns)
    return materialize(
        select_training_population(labelled, run.settings).selectExpr(*columns)
    )


def save_bundle(
    run: Run,
    population: DataFrame,
    splits: dict[str, Split],
    target: TrainingTarget,
    folder: str,
) -> TrainingResult:
    """Train and evaluate on the three splits of the materialized population, saving the results to a new folder."""
    spark, settings = run.spark, run.settings
    is_train, is_valid, is_test = (splits[name].holds() for name in SPLIT_NAMES)
    train_df = population.filter(is_train)
    valid_df = population.filter(is_valid)
    model, validation_curve = train(
        train_df, valid_df, target.features, target.keys, settings.boosting
    )
    split_df = with_split(population.filter(is_train | is_valid | is_test), splits)
    scored = score(split_df, model).select(*target.keys, "split", "label", "p_14")
    predictions, _ = run_concurrently(
        spark, lambda: materialize(scored), lambda: model.save(spark, folder)
    )

    evaluation_store = get_evaluation_store(run, folder)
    outputs = evaluation_store.replace_all(
        {
            "metrics": compute_classification_metrics(
                predictions, "split", target.keys, settings
            ),
            "test_predictions": predictions.filter("split = 'test'"),
            "validation_curve": validation_curve.to_table(spark),
            "metadata": _build_model_metadata(run, model, splits),
        }
    )
    evaluation_store.table("promotion_checks").replace(
        evaluate_promotion_checks(outputs["metrics"], settings)
    )
    return TrainingResult(folder, model.best_iteration, predictions)


def get_evaluation_store(run: Run, model_folder: str) -> Store:
    """Return the store holding a trained model's metrics, checks, test predictions and metadata."""
    return Store(run.spark, f"{model_folder}/evaluation", run.store.file_format)


def load_saved_splits(evaluation_store: Store) -> dict[str, Split]:
    """Load the splits that a model was trained and evaluated on."""
    metadata = evaluation_store.read("metadata").first()
    return {
        name: Split(
            *(metadata[f"{name}_{column}"] for column, _ in _SPLIT_METADATA_FIELDS)
        )
        for name in SPLIT_NAMES
    }


def _build_model_metadata(
    run: Run, model: Model, splits: dict[str, Split]
) -> DataFrame:
    metadata = {
        "trained_at timestamp_ntz": run.started_at,
        "best_iteration bigint": model.best_iteration,
        "features int": len(model.encoder.features),
        "inputs int": len(model.encoder.inputs),
        "boosting string": json.dumps(asdict(run.settings.boosting)),
    }
    for name, split in splits.items():
        metadata |= {
            f"{name}_{column} {dtype}": value
            for (column, dtype), value in zip(_SPLIT_METADATA_FIELDS, astuple(split))
        }
    return literal_frame(run.spark, [list(metadata.values())], ", ".join(metadata))
