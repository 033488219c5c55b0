"""Stage 8: atomically publish a run's outputs under the names that reports query.

No data is copied. A publication is a small catalog table that pins each name to a version of a stored
table, so readers see a consistent run even while the next one is being written.
"""

from pyspark.sql import DataFrame

from ebbwatch.errors import MissingInputError
from ebbwatch.operators.reports import filter_latest, combine_single_row_frames
from ebbwatch.operators.run_state import get_stage_status
from ebbwatch.plans.run import RUN_LOG, Run
from ebbwatch.quality.checks import publication_checks
from ebbwatch.quality.report import require_checks_pass
from ebbwatch.sources.scratch import literal_frame
from ebbwatch.sources.store import PUBLICATION, Store

STAGE = "publication"

STAGE_OUTPUTS = """score_view category_scores customer_rollup reason_long reject_log score_feed scoring_history
    drift_metrics drift_summary retraining_decisions location_attrs peak_months top_categories""".split()
OPTIONAL_OUTPUTS = ("performance_history",)
LATEST_VIEWS = ("score_view", "customer_rollup", "drift_metrics", "drift_summary")

# Maps internal table names to their published names, where the two differ.
_PUBLIC_NAMES = {
    "location_attrs": "customer_attrs",
    "score_view": "category_scores",
    "category_scores": "score_features",
}
# Pinned alongside the other objects for the dashboard, but not part of the public contract.
_OPTIONAL_OBJECTS = ("score_features", *OPTIONAL_OUTPUTS)

_CatalogEntry = tuple[str, str, str, int]
_CATALOG_SCHEMA = (
    "object_name string, kind string, table_name string, table_version int"
)


def run_publish(run: Run, run_log: DataFrame | None = None) -> DataFrame:
    """Validate the stored outputs, publish them atomically, and return the published catalog.

    Stage statuses come from `run_log`, which defaults to the stored log excluding this Monday's publication entries.
    """
    store = run.store
    if missing := [name for name in STAGE_OUTPUTS if not store.table(name).exists()]:
        raise MissingInputError(f"Cannot publish without {', '.join(missing)}")
    if run_log is None:
        is_current_publication = f"stage = '{STAGE}' AND get_json_object(payload, '$.finished') <=> '{run.monday}'"
        run_log = store.read(RUN_LOG).filter(f"NOT ({is_current_publication})")
    statuses = store.table("stage_status").replace(get_stage_status(run_log))
    store.table("dashboard_metadata").replace(
        _build_publication_metadata(store, statuses)
    )

    names = [*STAGE_OUTPUTS, "stage_status", "dashboard_metadata", *OPTIONAL_OUTPUTS]
    versions = {name: store.table(name).version() for name in names}
    catalog = [
        (_PUBLIC_NAMES.get(name, name), "table", name, version)
        for name, version in versions.items()
        if version
    ]
    catalog += [
        (f"latest_{_PUBLIC_NAMES.get(name, name)}", "view", name, versions[name])
        for name in LATEST_VIEWS
    ]
    require_checks_pass(publication_checks(_load_catalog_objects(store, catalog)))

    catalog_df = store.table(PUBLICATION).replace(
        literal_frame(run.spark, catalog, _CATALOG_SCHEMA)
    )
    run.log_finished(STAGE, {"objects": len(catalog)})
    return catalog_df


def get_required_objects(store: Store) -> DataFrame:
    """Return the published catalog entries that are required in every publication."""
    catalog = store.read(PUBLICATION)
    return catalog.filter(~catalog.object_name.isin(*_OPTIONAL_OBJECTS))


def open_publication(store: Store) -> dict[str, DataFrame]:
    """Return the tables and views of the latest complete publication by name."""
    return _load_catalog_objects(store, store.read(PUBLICATION).collect())


def register_views(store: Store) -> list[str]:
    """Register the latest complete publication as temp views for `spark.sql` and return the view names."""
    objects = open_publication(store)
    for name, df in objects.items():
        df.createOrReplaceTempView(name)
    return sorted(objects)


def _load_catalog_objects(
    store: Store, catalog: list[_CatalogEntry]
) -> dict[str, DataFrame]:
    tables = {
        table: store.table(table).read(version)
        for _, kind, table, version in catalog
        if kind == "table"
    }
    return {
        name: tables[table] if kind == "table" else filter_latest(tables[table])
        for name, kind, table, _ in catalog
    }


def _build_publication_metadata(store: Store, statuses: DataFrame) -> DataFrame:
    return combine_single_row_frames(
        store.read("score_view").selectExpr(
            "max(snapshot_dt) AS snapshot_dt", "count(*) AS score_rows"
        ),
        store.read("customer_rollup").selectExpr("count(*) AS rollup_rows"),
        store.read("reject_log").selectExpr("count(*) AS reject_rows"),
        statuses.selectExpr(
            "to_json(map_from_entries(sort_array(collect_list(struct(stage, status))))) AS stage_statuses"
        ),
    )
