"""Orchestrate the pipeline stages in order, from the warehouse sources to the published reports."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ebbwatch.errors import MissingInputError
from ebbwatch.operators.run_state import MASTER_DATASET
from ebbwatch.plans import (
    features,
    labels,
    load,
    monitoring,
    outputs,
    publish,
    scoring,
    snapshot,
    training,
    upkeep,
)
from ebbwatch.plans.deployments import get_active_deployment
from ebbwatch.plans.run import REGISTRY, RUN_LOG, Run, count_table_rows
from ebbwatch.session import releasing_shuffles
from ebbwatch.sources.readers import read_source
from ebbwatch.sources.schemas import ALL_SOURCES
from ebbwatch.sources.scratch import literal_frame, scratch_scope


@dataclass(frozen=True)
class Inputs:
    """Source path, model bundle path and options for a weekly cycle.

    If `model` is None, the cycle uses the store's most recently trained model, training one if none exists. A model
    deployed by a rollover takes precedence over both. `earlier_state` resumes from any registry, run log and score
    log in the source directory. `changes` applies the change sets delivered with the sources to produce the week's
    extract. `incremental` updates an earlier week's panels instead of rebuilding them.
    """

    sources: str
    model: str | None
    earlier_state: bool = True
    changes: bool = False
    incremental: bool = False


@dataclass(frozen=True)
class Stage:
    """A pipeline stage: its name, its run log name, and callables to execute it and read its main output."""

    name: str
    log_name: str
    execute: Callable[[Run, Inputs], object]
    output: Callable[[Run], DataFrame]


def get_trained_model_path(run: Run) -> str:
    """Return the path of the most recently trained category model in the run's store."""
    if model_path := run.last_report(TRAINING_STAGE.log_name).get("model"):
        return model_path
    raise MissingInputError(f"No model has been trained in {run.store.path}")


def get_deployed_model_path(run: Run, initial_model_path: str | None) -> str:
    """Return the path of the model that scores the run's snapshot date."""
    return (
        get_active_deployment(run.store, run.monday).model_folder
        or initial_model_path
        or get_trained_model_path(run)
    )


def _build_or_update_panels(run: Run, inputs: Inputs) -> None:
    if inputs.incremental and features.get_previous_build(run):
        upkeep.update_panels(run)
    else:
        features.run_features(run)


def _run_monitoring_stage(run: Run, inputs: Inputs) -> None:
    score_log = (
        read_source(run.spark, inputs.sources, "score_log", optional=True)
        if inputs.earlier_state
        else None
    )
    monitoring.run_monitoring(
        run, score_log, get_deployed_model_path(run, inputs.model)
    )


STAGES = (
    Stage(
        "weekly_snapshot",
        snapshot.STAGE,
        lambda run, inputs: snapshot.run_snapshot(run, inputs.sources, inputs.changes),
        lambda run: snapshot.read_snapshot(run.store, MASTER_DATASET, run.monday),
    ),
    Stage(
        "certified_load",
        load.STAGE,
        lambda run, _: load.run_load(run, run.monday),
        lambda run: run.store.read("certified_lines"),
    ),
    Stage(
        "category_panel",
        features.STAGE,
        _build_or_update_panels,
        lambda run: run.store.read("category_panel"),
    ),
    Stage(
        "category_labels",
        labels.STAGE,
        lambda run, _: labels.run_labels(run),
        lambda run: run.store.read("labelled_categories"),
    ),
    Stage(
        "weekly_scoring",
        scoring.STAGE,
        lambda run, inputs: scoring.run_scoring(
            run, get_deployed_model_path(run, inputs.model)
        ),
        lambda run: run.store.read("score_view"),
    ),
    Stage(
        "monitoring_run",
        monitoring.STAGE,
        _run_monitoring_stage,
        lambda run: run.store.read("drift_summary"),
    ),
    Stage(
        "call_list",
        outputs.STAGE,
        lambda run, _: outputs.run_outputs(run),
        lambda run: outputs.get_export_store(run).read("call_list"),
    ),
    Stage(
        "serving_publish",
        publish.STAGE,
        lambda run, _: publish.run_publish(run),
        lambda run: publish.get_required_objects(run.store),
    ),
)
TRAINING_STAGE = Stage(
    "model_training",
    training.CATEGORY_LOSS.stage,
    lambda run, _: training.run_training(run),
    lambda run: training.get_evaluation_store(run, get_trained_model_path(run)).read(
        "test_predictions"
    ),
)
PRE_SCORING_STAGES = STAGES[:4]
FIRST_WEEK_STAGES = (*PRE_SCORING_STAGES, TRAINING_STAGE, *STAGES[4:])


def run_cycle(run: Run, inputs: Inputs, stage_name: str | None = None) -> DataFrame:
    """Run the week's pending stages, or only `stage_name` if given, and return each stage's output row count.

    After an interruption or failure, calling this again resumes from the first unfinished stage.
    """
    has_model = (
        inputs.model
        or get_active_deployment(run.store, run.monday).bundle
        or _last_finished_before_run_date(run, TRAINING_STAGE)
    )
    weekly_stages = STAGES if has_model else FIRST_WEEK_STAGES
    stages = [stage for stage in weekly_stages if stage_name in (None, stage.name)]
    if not stages:
        raise ValueError(f"There is no stage {stage_name!r}")
    _execute_stages(
        run,
        inputs,
        lambda: stages if stage_name else get_pending_stages(run, weekly_stages),
    )
    counts = count_table_rows({stage.name: stage.output(run) for stage in stages})
    rows = [
        (weekly_stages.index(stage) + 1, stage.name, run.monday, counts[stage.name])
        for stage in stages
    ]
    return literal_frame(
        run.spark,
        rows,
        "stage_no int, stage string, snapshot_dt date, row_count bigint",
    )


def prepare_week(run: Run, inputs: Inputs) -> None:
    """Run the week's pending stages through labelling, so that a new model can be trained on the labelled panel."""
    _execute_stages(run, inputs, lambda: get_pending_stages(run, PRE_SCORING_STAGES))


def run_weeks(weekly_runs: Iterable[tuple[Run, Inputs]]) -> None:
    """Run several weekly cycles against one store, oldest first. On restart, already published weeks are skipped."""
    for run, inputs in weekly_runs:
        if run.last_report(publish.STAGE).get("finished", "") < str(run.monday):
            run_cycle(run, inputs)


def get_pending_stages(run: Run, stages: Sequence[Stage] = STAGES) -> Sequence[Stage]:
    """Return the stages starting at the first that is unfinished this week or finished before its upstream stage."""
    finished_entry_ids = run.finished_stages()
    previous_entry_id = None
    for index, stage in enumerate(stages):
        entry_id = finished_entry_ids.get(stage.log_name)
        if entry_id is None or (
            previous_entry_id is not None and entry_id < previous_entry_id
        ):
            return stages[index:]
        previous_entry_id = entry_id
    return ()


def run_snapshot_and_certify(run: Run, source_path: str) -> DataFrame:
    """Snapshot the sources, run the certified load on the snapshots, and return row counts for the ten stored tables."""
    run.adopt(source_path, REGISTRY, RUN_LOG)
    master_df = snapshot.run_snapshot(run, source_path)
    loaded_tables = load.run_load(run, run.monday)
    tables = {
        name: snapshot.read_snapshot(run.store, name, run.monday)
        for name in ALL_SOURCES
    }
    tables |= {
        "weekly_snapshot": master_df,
        "certified_load": loaded_tables.pop("certified_lines"),
    } | loaded_tables
    rows = [
        (name, run.monday, count) for name, count in count_table_rows(tables).items()
    ]
    return literal_frame(
        run.spark, rows, "table_name string, snapshot_week date, row_count bigint"
    )


def _execute_stages(
    run: Run, inputs: Inputs, get_stages: Callable[[], Sequence[Stage]]
) -> None:
    """Import prior run state if enabled, then call `get_stages` and execute the stages it returns."""
    if inputs.earlier_state:
        run.adopt(inputs.sources, REGISTRY, RUN_LOG)
    for stage in get_stages():
        try:
            with releasing_shuffles(run.spark), scratch_scope():
                stage.execute(run, inputs)
        except Exception as error:
            run.log_failed(stage.log_name, error)
            raise


def _last_finished_before_run_date(run: Run, stage: Stage) -> bool:
    run_date = str(run.monday)
    return run.last_report(stage.log_name).get("finished", run_date) < run_date
