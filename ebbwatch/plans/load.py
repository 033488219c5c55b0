"""Stage 2: certify the invoice lines of a successful snapshot."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.operators import certify
from ebbwatch.operators.funnel import load_funnel
from ebbwatch.operators.run_state import get_latest_good_week, require_good_weeks
from ebbwatch.plans.run import REGISTRY, Run, count_table_rows
from ebbwatch.plans.snapshot import read_snapshot
from ebbwatch.quality.checks import load_checks
from ebbwatch.quality.report import require_checks_pass
from ebbwatch.session import run_concurrently
from ebbwatch.sources.schemas import INVOICES, LOAD_SOURCES
from ebbwatch.sources.scratch import materialize

STAGE = "load_data"


def run_load(run: Run, week: date | None = None) -> dict[str, DataFrame]:
    """Certify the snapshot of a week registered as successful, defaulting to the latest such week."""
    registry = run.store.read(REGISTRY)
    week = week or get_latest_good_week(registry)
    require_good_weeks(registry, week)
    return certify_sources(
        run, {name: read_snapshot(run.store, name, week) for name in LOAD_SOURCES}, week
    )


def certify_sources(
    run: Run, sources: Mapping[str, DataFrame], week: date
) -> dict[str, DataFrame]:
    """Write certified lines, location attributes, postal anomalies and the load funnel, and return them by name."""
    store, settings = run.store, run.settings
    lookups = certify.Lookups.of(sources, settings)
    # Materialize the dimension joins and postal validation once, since three output tables depend on them.
    enriched = certify.with_postal_validation(
        certify.join_dimensions(sources[INVOICES], lookups)
    )
    enriched, attrs = run_concurrently(
        run.spark,
        partial(
            materialize,
            enriched.drop(
                "productname", "itemid", "primaryvendorgroup", "bulevel2", "bulevel3"
            ),
        ),
        lambda: store.table("location_attrs").replace(
            certify.location_attrs(sources, lookups, settings)
        ),
    )
    lines = certify.conform_lines(enriched, settings)
    sales = certify.filter_valid_sales(lines, settings)
    certified, funnel, anomalies = run_concurrently(
        run.spark,
        lambda: store.table("certified_lines").replace(
            certify.certified_lines(sales, attrs)
        ),
        lambda: store.table("load_funnel").replace(
            load_funnel(enriched, attrs, settings)
        ),
        lambda: store.table("postal_anomalies").replace_day(
            certify.find_postal_anomalies(lines, run.as_of),
            "processing_date",
            run.as_of,
        ),
    )

    outputs = dict(
        certified_lines=certified,
        location_attrs=attrs,
        postal_anomalies=anomalies,
        load_funnel=funnel,
    )
    check_results, row_counts, last_purchase_dt = run_concurrently(
        run.spark,
        lambda: store.table("load_checks").replace(
            load_checks(certified, attrs, funnel, settings)
        ),
        lambda: count_table_rows(outputs),
        lambda: certified.agg(F.max("purchase_dt")).first()[0],
    )
    # An extract with no sales is reported but does not fail the stage.
    require_checks_pass(check_results.filter("check_name != 'nonempty'"))
    run.log_finished(
        STAGE, row_counts, snapshot_week=week, last_purchase_dt=last_purchase_dt
    )
    return outputs
