"""Stage 7: write the week's call list, the flat score feed and the audit tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import sum_money
from ebbwatch.functions.risk import ACTION_ROWS
from ebbwatch.grains import LOCATION_KEYS
from ebbwatch.operators import calls, reports, rollup
from ebbwatch.plans import monitoring
from ebbwatch.plans.run import RUN_LOG, Run, count_table_rows
from ebbwatch.quality.checks import call_list_checks
from ebbwatch.quality.report import require_checks_pass
from ebbwatch.session import run_concurrently
from ebbwatch.sources.scratch import literal_frame
from ebbwatch.sources.store import Store

STAGE = "business_output"


def get_export_store(run: Run) -> Store:
    """Return the store for the business exports of the run's Monday. A rerun overwrites only that Monday."""
    return Store(
        run.spark, f"{run.store.path}/exports/{run.monday}", run.store.file_format
    )


def run_outputs(run: Run, include_audit: bool = True) -> dict[str, DataFrame]:
    """Export the sorted call list, its glossary and optionally the audit tables, and return them by name.

    A failed check raises only after all outputs are written, so they can be inspected for debugging.
    """
    spark = run.spark
    store = run.store
    export_store = get_export_store(run)
    scores, reasons, rejects, attrs, peak_months, top_categories = map(
        store.read,
        (
            "category_scores",
            "reason_long",
            "reject_log",
            "location_attrs",
            "peak_months",
            "top_categories",
        ),
    )
    reference_tables = {
        "column_glossary": literal_frame(
            spark, calls.GLOSSARY, "column string, heading string, meaning string"
        ),
        "action_list": literal_frame(
            spark, ACTION_ROWS, "value_band string, risk_tier string, action string"
        ),
    }
    call_list, score_feed, outputs = run_concurrently(
        spark,
        lambda: export_store.table("call_list").replace(
            calls.call_list(scores, reasons, attrs, peak_months, top_categories)
        ),
        lambda: write_score_feed(store, rollup.with_location(scores, attrs)),
        lambda: export_store.replace_all(reference_tables),
    )
    checks = export_store.table("checks").replace(call_list_checks(call_list, rejects))
    outputs |= {"call_list": call_list, "checks": checks}
    if include_audit:
        outputs |= export_store.replace_all(_build_audit_tables(run, call_list, checks))
    require_checks_pass(checks)
    run.log_finished(
        STAGE, count_table_rows({"calls": call_list, "score_feed": score_feed})
    )
    return outputs


def write_score_feed(store: Store, scores: DataFrame) -> DataFrame:
    """Overwrite the flat score feed consumed by downstream systems and return it."""
    return store.table("score_feed").replace(scores.selectExpr(*rollup.FEED_COLUMNS))


def _build_audit_tables(
    run: Run, call_list: DataFrame, checks: DataFrame
) -> dict[str, DataFrame]:
    store = run.store
    id_audit = calls.customer_id_audit(
        call_list.withColumnRenamed("sales_rep", "salesrep")
    )
    return {
        "owner_review": id_audit.select(
            *LOCATION_KEYS, "customer_ids", "salesrep", "account_owner"
        ),
        "customer_ids": id_audit.drop("salesrep", "account_owner"),
        "row_flags": calls.row_flags(call_list),
        "dormant": reports.filter_dormant(store.read("latest_panel")),
        "rejects": store.read("reject_log"),
        "location_attrs": store.read("location_attrs"),
        "health": _build_health_summary(run, call_list, checks),
    }


def _build_health_summary(
    run: Run, call_list: DataFrame, checks: DataFrame
) -> DataFrame:
    """Build a single-row run summary. Monitoring statuses are NOT_AVAILABLE if this Monday was not monitored."""
    store = run.store
    monitoring_log = store.read(RUN_LOG).filter(
        f"stage = '{monitoring.STAGE}' AND get_json_object(payload, '$.finished') = '{run.monday}'"
    )
    status_exprs = (
        f"coalesce(get_json_object(max_by(payload, entry_id), '$.{name}'), '{monitoring.NOT_AVAILABLE}') AS {name}"
        for name in ("drift_status", "performance_status")
    )
    return reports.combine_single_row_frames(
        call_list.selectExpr(
            f"DATE'{run.monday}' AS snapshot_dt",
            "max(scoring_run_id) AS scoring_run_id",
            "count(*) AS call_list_rows",
        ),
        store.read("category_scores").selectExpr("count(*) AS scored_rows"),
        store.read("customer_rollup").selectExpr("count(*) AS account_rows"),
        store.read("reject_log").selectExpr("count(*) AS rejected_rows"),
        call_list.agg(
            sum_money("annual_spend").alias("annual_spend"),
            F.sum("rev_at_risk").alias("rev_at_risk"),
        ),
        monitoring_log.selectExpr(*status_exprs),
        checks.selectExpr(
            "int(count_if(NOT passed)) AS failed_checks",
            "if(every(passed), 'PASS', 'FAIL') AS output_validation",
        ),
    )
