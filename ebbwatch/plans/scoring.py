"""Stage 5: score the latest Monday, roll the risk up to accounts and explain every score."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ebbwatch.errors import DataQualityError
from ebbwatch.functions.risk import risk_tier
from ebbwatch.grains import SERIES_KEYS, SERIES_WEEK_KEYS
from ebbwatch.model.bundle import Model
from ebbwatch.model.scoring import explain, score
from ebbwatch.operators import labels, reasons, reports, rollup
from ebbwatch.plans.calibration import with_stored_calibration
from ebbwatch.plans.labels import read_labelled
from ebbwatch.plans.run import Run
from ebbwatch.quality.checks import Population, score_checks
from ebbwatch.quality.report import require_checks_pass, check_unique
from ebbwatch.session import run_concurrently
from ebbwatch.sources.scratch import materialize

STAGE = "weekly_scoring"

VIEW_COLUMNS = [
    *SERIES_WEEK_KEYS,
    "customergroupname_current AS customer_group",
    *"""p_14 risk_tier value_band category_action weighted_risk customer_risk_score customer_action
    spend_365 spend_365_all revenue_at_risk reason_1 reason_2 reason_3 reason_summary scoring_run_id""".split(),
]


def run_scoring(run: Run, model_folder: str) -> dict[str, DataFrame]:
    """Score the stored labelled panel for the run's Monday using the model bundle in `model_folder`."""
    return score_panel(run, read_labelled(run.store), model_folder)


def score_panel(
    run: Run, labelled: DataFrame, model_folder: str
) -> dict[str, DataFrame]:
    """Write scores, roll-up, reasons and rejects for the run's Monday under one run ID, and return them by name.

    If the store has a calibration for this model, `category_scores` also includes `p_calibrated`.
    """
    spark = run.spark
    store = run.store
    run_id = run.run_id("SCORE")
    model, panel = run_concurrently(
        spark,
        lambda: Model.load(spark, model_folder),
        lambda: store.table("latest_panel").replace(
            labelled.filter(col("snapshot_dt") == run.monday)
        ),
    )
    audit_cols = {"scoring_run_id": lit(run_id)}
    scored = with_stored_calibration(
        store, explain(panel.filter("score_eligible = 1"), model), model
    )
    scored = reasons.select_top_reasons(scored, model.encoder.names, scored.columns)
    explained, (panel_count, eligible_count), _ = run_concurrently(
        spark,
        lambda: materialize(scored.withColumns(audit_cols)),
        lambda: panel.selectExpr("count(*)", "count_if(score_eligible = 1)").first(),
        lambda: require_checks_pass(check_unique("latest_panel", panel, SERIES_KEYS)),
    )
    if not eligible_count:
        raise DataQualityError(f"No series is eligible for scoring on {run.monday}")

    keys = [*SERIES_WEEK_KEYS, "scoring_run_id"]
    feature_names = model.encoder.names
    ranked_reasons, (scores, accounts), rejects = run_concurrently(
        spark,
        lambda: store.table("reason_long").replace(
            reasons.rank_reasons(explained, feature_names, keys)
        ),
        lambda: _write_risk_tables(run, explained),
        lambda: store.table("reject_log").replace(
            labels.select_rejects(panel).withColumns(audit_cols)
        ),
    )
    view = scores.selectExpr(*VIEW_COLUMNS)
    view, reject_count = run_concurrently(
        spark, partial(store.table("score_view").replace, view), rejects.count
    )
    outputs = dict(
        category_scores=scores,
        score_view=view,
        customer_rollup=accounts,
        reason_long=ranked_reasons,
        reject_log=rejects,
    )

    distribution, _ = run_concurrently(
        spark,
        lambda: reports.summarize_score_distribution(view, accounts).first(),
        lambda: require_checks_pass(
            score_checks(
                outputs,
                Population(panel_count, eligible_count, reject_count),
                run.settings,
            )
        ),
    )
    run.log_finished(
        STAGE,
        {"scored": eligible_count, "rejected": reject_count},
        scoring_run_id=run_id,
        model=model_folder,
        best_iteration=model.best_iteration,
        summary=distribution.asDict(),
    )
    return outputs


def backfill_scores(
    run: Run, labelled: DataFrame, model: Model, mondays: Sequence[date] | None = None
) -> DataFrame:
    """Score the eligible rows for the given past Mondays (all by default) and return the full backfill table.

    Only the partitions of the scored Mondays are overwritten.
    """
    eligible = labelled.filter("score_eligible = 1")
    if mondays is not None:
        eligible = eligible.filter(col("snapshot_dt").isin(list(mondays)))
    tier = risk_tier(col("p_14"), run.settings).alias("risk_tier")
    scores = score(eligible, model).select(*SERIES_WEEK_KEYS, "p_14", tier)
    return run.store.table("backfilled_scores").replace_days(
        scores, "snapshot_dt", mondays or ()
    )


def _write_risk_tables(run: Run, explained: DataFrame) -> tuple[DataFrame, DataFrame]:
    accounts = run.store.table("customer_rollup").replace(
        rollup.compute_account_risk(explained, run.settings)
    )
    scores = rollup.with_account_risk(
        explained.drop("contributions"), accounts, run.settings
    )
    return run.store.table("category_scores").replace(scores), accounts
