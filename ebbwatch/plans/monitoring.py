"""Stage 6: update the scoring history, measure drift, and evaluate scores whose labels have matured."""

from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ebbwatch.functions.dates import is_monday
from ebbwatch.operators import drift
from ebbwatch.operators.history import (
    HISTORY_COLUMNS,
    to_history_schema,
    is_valid_score,
    merge_scores,
    list_scored_mondays,
    filter_new_scores,
)
from ebbwatch.plans import performance
from ebbwatch.plans.baseline import freeze_baseline
from ebbwatch.plans.deployments import BASELINE_TABLE, list_deployments
from ebbwatch.plans.labels import read_labelled
from ebbwatch.plans.run import Run, count_table_rows
from ebbwatch.quality.checks import monitoring_checks
from ebbwatch.quality.report import require_checks_pass
from ebbwatch.session import run_concurrently
from ebbwatch.sources.scratch import literal_frame, materialize
from ebbwatch.sources.store import Store, Table

STAGE = "monitoring"
NOT_AVAILABLE = "NOT_AVAILABLE"
RUN_ID = "monitoring_run_id"


def run_monitoring(
    run: Run, score_log: DataFrame | None = None, model_folder: str | None = None
) -> DataFrame | None:
    """Run monitoring on the stored labelled panel and this week's stored scores."""
    return monitor_scores(
        run,
        read_labelled(run.store),
        run.store.read("category_scores"),
        score_log,
        model_folder,
    )


def monitor_scores(
    run: Run,
    labelled: DataFrame,
    scores: DataFrame,
    score_log: DataFrame | None = None,
    model_folder: str | None = None,
    drift_panel: DataFrame | None = None,
) -> DataFrame | None:
    """Merge the scores and any new score log rows into the history, then monitor the affected Mondays.

    Every table is upserted by Monday, so a rerun replaces only its own rows, and processing Mondays
    incrementally gives the same result as a single batch. Returns the drift summary for all Mondays, or None
    while `freeze_baseline` is still waiting for older scores. `drift_panel` is an optional, cheaper source
    for the `drift.PANEL_COLUMNS` of `labelled`.
    """
    store = run.store
    incoming = to_history_schema(scores)
    if score_log is not None:
        incoming = incoming.union(score_log.select(*HISTORY_COLUMNS))
    history, baseline = store.table("scoring_history"), store.read_optional(
        BASELINE_TABLE
    )
    drift_panel = (labelled if drift_panel is None else drift_panel).selectExpr(
        *drift.PANEL_COLUMNS
    )
    if baseline is None:
        drift_panel, _ = run_concurrently(
            run.spark,
            partial(
                _materialize_monitoring_rows, drift_panel, incoming, history.days()
            ),
            partial(upsert_scores, store, incoming),
        )
        baseline = freeze_baseline(run, drift_panel, history, labelled, model_folder)
    else:
        upsert_scores(store, incoming)

    evaluator = performance.make_evaluator(drift_panel, history.read(), run.settings)
    drift_status, evaluation = run_concurrently(
        run.spark,
        lambda: (
            None
            if baseline is None
            else _update_drift_tables(run, drift_panel, history)
        ),
        lambda: performance.evaluate_matured(
            run, history.days(), evaluator, once_a_week=True
        ),
    )
    tables = {
        name: store.read_optional(name)
        for name in ("scoring_history", "drift_metrics", "drift_summary")
    }
    run.log_finished(
        STAGE,
        count_table_rows({name: df for name, df in tables.items() if df is not None}),
        monitoring_run_id=run.run_id("MON"),
        drift_status=drift_status or NOT_AVAILABLE,
        performance_status=evaluation.status,
        next_maturity_dt=performance.get_next_maturity_date(run, history.days()),
    )
    return tables["drift_summary"]


def upsert_scores(store: Store, scores: DataFrame) -> DataFrame:
    """Merge logged scores into the stored history and return the updated history.

    Only the Monday partitions that change are rewritten. Invalid rows go to a quarantine table.
    """
    store.table("invalid_scores").upsert(scores.filter(~is_valid_score()), ["rowseq"])
    table = store.table("scoring_history")
    existing = None
    if table.exists():
        scores = materialize(
            filter_new_scores(scores, _filter_to_scored_mondays(scores, table.read()))
        )
        existing = _filter_to_scored_mondays(scores, table.read())
    return table.replace_days(merge_scores(scores, existing), "snapshot_dt")


def _materialize_monitoring_rows(
    panel: DataFrame, incoming: DataFrame, earlier: list[date]
) -> DataFrame:
    """Materialize the panel rows that can join to a score, plus other labelled rows without their series keys."""
    incoming_days = (
        incoming.select("snapshot_dt")
        .distinct()
        .filter(is_monday("snapshot_dt"))
        .collect()
    )
    return materialize(
        drift.select_monitored_rows(
            panel, sorted({*earlier, *(day for (day,) in incoming_days)})
        )
    )


def _filter_to_scored_mondays(scores: DataFrame, history: DataFrame) -> DataFrame:
    return history.filter(col("snapshot_dt").isin(list_scored_mondays(scores)))


def _update_drift_tables(
    run: Run, drift_panel: DataFrame, history: Table
) -> str | None:
    """Update the drift tables and return the overall status of the latest Monday.

    Each Monday is compared with the baseline of the model deployed for that date. The processed history
    versions are checkpointed last, so an interrupted run leaves its Mondays pending.
    """
    store, settings = run.store, run.settings
    versions = history.day_versions()
    checkpoint = store.table("monitored_mondays")
    processed_versions = (
        dict(checkpoint.read().collect()) if checkpoint.exists() else {}
    )
    pending = [
        day
        for day, version in versions.items()
        if day == run.monday or processed_versions.get(day) != version
    ]
    deployments = list_deployments(store)
    rollover_dates = [deployment.first for deployment in deployments[1:]]
    deployments = [
        deployment
        for deployment in deployments
        if any(map(deployment.covers, [run.monday, *pending]))
    ]

    def upsert(name: str, df: DataFrame) -> DataFrame:
        return store.table(name).upsert(df, ["snapshot_dt"])

    def apply_per_deployment(
        transform: Callable[[DataFrame, DataFrame], DataFrame], df: DataFrame
    ) -> DataFrame:
        return reduce(
            DataFrame.union,
            (
                transform(deployment.own(df), deployment.baseline.read())
                for deployment in deployments
            ),
        )

    audit_cols = {RUN_ID: lit(run.run_id("MON"))}
    observations = drift.build_observations(drift_panel, history.read(), pending)
    current = upsert(
        "drift_distributions",
        apply_per_deployment(drift.distributions, observations).withColumns(audit_cols),
    )
    current = current.filter(col("snapshot_dt").isin(pending))
    psi = upsert(
        "drift_metrics",
        apply_per_deployment(
            partial(drift.stability, settings=settings), current
        ).withColumns(audit_cols),
    )

    run_ids, summary = psi.select(
        "snapshot_dt", RUN_ID
    ).distinct(), drift.summarize_drift(psi, settings, rollover_dates)
    summary = apply_per_deployment(_with_baseline_id, summary).join(
        run_ids, "snapshot_dt"
    )
    summary = upsert("drift_summary", summary)
    status, *_ = run_concurrently(
        run.spark,
        lambda: summary.selectExpr("max_by(overall_status, snapshot_dt)").first()[0],
        lambda: upsert(
            "retraining_decisions", drift.select_retrain_decisions(summary, RUN_ID)
        ),
        lambda: require_checks_pass(monitoring_checks(psi, summary, settings)),
    )
    checkpoint.replace(
        literal_frame(
            run.spark, versions.items(), "snapshot_dt date, history_version int"
        )
    )
    return status


def _with_baseline_id(summary: DataFrame, baseline: DataFrame) -> DataFrame:
    baseline_id = baseline.agg(F.max("baseline_id")).scalar().alias("baseline_id")
    return summary.select("snapshot_dt", baseline_id, *summary.columns[1:])
