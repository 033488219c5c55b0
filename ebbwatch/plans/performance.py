"""Evaluate past scores after their labels have matured, once per scored Monday."""

from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from ebbwatch.functions.dates import week_start
from ebbwatch.grains import SERIES_WEEK_KEYS
from ebbwatch.operators.metrics import METRICS, compute_classification_metrics
from ebbwatch.plans.run import Run
from ebbwatch.settings import Settings
from ebbwatch.sources.scratch import literal_frame, materialize

STAGE = "performance_catch_up"
WAITING = "BLOCKED_WAITING_FOR_LABELS"
TOO_FEW = "BLOCKED_INSUFFICIENT_MATURE_ROWS"
EVALUATED = "EVALUATED"

# Computes classification metrics for the given Mondays.
Evaluator = Callable[[list[date]], DataFrame]


@dataclass(frozen=True)
class EvaluationResult:
    """The outcome of one attempt to evaluate a Monday's scores."""

    status: str
    snapshot_dt: date | None = None
    row_count: int | None = None
    metrics: dict[str, float | None] = field(
        default_factory=lambda: dict.fromkeys(METRICS)
    )


def make_evaluator(
    labelled: DataFrame, history: DataFrame, settings: Settings
) -> Evaluator:
    """Return a function that evaluates historical scores against the panel's labels."""

    def evaluate(mondays: list[date]) -> DataFrame:
        labels = labelled.filter(
            col("snapshot_dt").isin(mondays) & isnotnull("label")
        ).select(*SERIES_WEEK_KEYS, "label")
        matured = materialize(
            labels.join(history.select(*SERIES_WEEK_KEYS, "p_14"), SERIES_WEEK_KEYS)
        )
        return compute_classification_metrics(matured, "snapshot_dt", settings=settings)

    return evaluate


def run_catch_up(run: Run) -> list[EvaluationResult]:
    """Evaluate every pending Monday in the stored history against the stored labels."""
    history = run.store.table("scoring_history")
    evaluator = make_evaluator(
        run.store.read("labelled_categories"), history.read(), run.settings
    )
    return evaluate_pending(run, history.days(), evaluator)


def evaluate_matured(
    run: Run, mondays: Collection[date], evaluator: Evaluator, once_a_week: bool = False
) -> EvaluationResult:
    """Evaluate the latest scored Monday that has matured labels and has not been evaluated yet.

    If it has too few labelled rows, the Monday stays pending with no fallback to an older one. With
    `once_a_week`, a rerun in the same week re-evaluates the same Monday instead of moving on to an older one.
    """
    pending = _get_pending_mondays(
        run,
        mondays,
        week_start("evaluated_on") != run.monday if once_a_week else "true",
    )
    matured = [day for day in pending if get_maturity_date(run, day) <= run.as_of]
    return (
        _evaluate_mondays(run, matured[-1:], evaluator)[0]
        if matured
        else EvaluationResult(WAITING)
    )


def evaluate_pending(
    run: Run, mondays: Collection[date], evaluator: Evaluator
) -> list[EvaluationResult]:
    """Evaluate all pending Mondays with matured labels, and return a result for every pending Monday."""
    pending = _get_pending_mondays(run, mondays)
    matured = [day for day in pending if get_maturity_date(run, day) <= run.as_of]
    results = _evaluate_mondays(run, matured, evaluator) if matured else []
    results += [EvaluationResult(WAITING, day) for day in pending[len(matured) :]]
    counts = {
        status: sum(result.status == status for result in results)
        for status in (EVALUATED, TOO_FEW, WAITING)
    }
    run.log_finished(
        STAGE,
        counts,
        as_of_dt=run.as_of,
        next_maturity_dt=get_next_maturity_date(run, mondays),
    )
    return results


def get_maturity_date(run: Run, monday: date) -> date:
    """Return the date on which a Monday's labels mature."""
    return monday + timedelta(days=run.settings.maturity_days)


def get_next_maturity_date(run: Run, mondays: Collection[date]) -> date | None:
    """Return the earliest label maturity date after the run's as-of date, or None if there is none."""
    return min(
        (
            day
            for monday in mondays
            if (day := get_maturity_date(run, monday)) > run.as_of
        ),
        default=None,
    )


def _get_pending_mondays(
    run: Run, mondays: Collection[date], completed_filter: Column | str = "true"
) -> list[date]:
    evaluations = run.store.read_optional("performance_history")
    completed = (
        []
        if evaluations is None
        else evaluations.filter(completed_filter).select("snapshot_dt").collect()
    )
    return sorted(set(mondays) - {row.snapshot_dt for row in completed})


def _evaluate_mondays(
    run: Run, mondays: list[date], evaluator: Evaluator
) -> list[EvaluationResult]:
    """Grade the Mondays together, and store those that have enough labelled rows."""
    metrics_df = evaluator(mondays).withColumn("evaluated_on", lit(run.as_of))
    results = {day: EvaluationResult(TOO_FEW, day, 0) for day in mondays}
    evaluated_rows = []
    for row in metrics_df.collect():
        day, row_count = row.snapshot_dt, row.row_count
        if row_count < run.settings.min_matured_rows:
            results[day] = EvaluationResult(TOO_FEW, day, row_count)
        else:
            results[day] = EvaluationResult(
                EVALUATED, day, row_count, {name: row[name] for name in METRICS}
            )
            evaluated_rows.append(row)
    if evaluated_rows:
        evaluated_df = literal_frame(run.spark, evaluated_rows, metrics_df.schema)
        run.store.table("performance_history").upsert(evaluated_df, ["snapshot_dt"])
    return list(results.values())
