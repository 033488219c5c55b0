"""Reading the state that runs leave behind: the snapshot registry and the run log."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by

from ebbwatch.errors import MissingInputError

MASTER_DATASET = "master_weekly"
IS_GOOD_SNAPSHOT = f"dataset_name = '{MASTER_DATASET}' AND status = 'SUCCESS'"


def get_latest_good_week(registry: DataFrame) -> date:
    """The latest week that is safe to load."""
    week = registry.filter(IS_GOOD_SNAPSHOT).agg(F.max("snapshot_week")).first()[0]
    if week is None:
        raise MissingInputError("The registry lists no successful snapshot")
    return week


def require_good_weeks(registry: DataFrame, *weeks: date) -> None:
    """Raise unless all these weeks are safe to load."""
    good = {
        row.snapshot_week
        for row in registry.filter(IS_GOOD_SNAPSHOT)
        .select("snapshot_week")
        .distinct()
        .collect()
    }
    if unsafe := [str(week) for week in weeks if week not in good]:
        raise MissingInputError(
            f"The registry lists no successful snapshot of {', '.join(unsafe)}"
        )


def with_latest_good_flag(registry: DataFrame) -> DataFrame:
    """Add `is_latest_good`, which is true on the row of the latest week that is safe to load."""
    week = registry.filter(IS_GOOD_SNAPSHOT).agg(F.max("snapshot_week")).scalar()
    is_latest = expr(IS_GOOD_SNAPSHOT) & (col("snapshot_week") == week)
    return registry.withColumn("is_latest_good", coalesce(is_latest, lit(False)))


def get_stage_status(run_log: DataFrame) -> DataFrame:
    """Status, date and row counts from each stage's newest report that is a whole JSON object."""
    # The JSON parsers ignore whatever follows the first value. Nothing can follow it both inside an
    # array and inside an object, so a payload that parses in both places is exactly one value.
    is_object = """json_object_keys(payload) IS NOT NULL
        AND json_array_length(concat('[', payload, ']')) = 1
        AND size(json_object_keys(concat('{"payload":', payload, '}'))) = 1"""
    # They also accept single quotes, NaN and raw line breaks in strings, none of which is a JSON token.
    tokens = r'\A(?:"(?:[^"\\\x00-\x1f]++|\\.)*+"|true|false|null|[-+.\deE{}\[\]:, \t\r\n]++)*+\z'
    newest = (
        run_log.filter(expr(is_object) & col("payload").rlike(tokens))
        .groupBy("stage")
        .agg(
            F.max("entry_id").alias("entry_id"),
            max_by("payload", "entry_id").alias("payload"),
        )
    )
    dates = (
        f"nullif(fields['{name}'], '')"
        for name in ("snapshot_dt", "panel_end_dt", "snapshot_week")
    )
    # `fields` holds a string without its quotes, so a variant is asked whether `rows` was one.
    exact_rows = "to_json(from_json(payload, 'map<string, variant>')['rows'])"
    rows_json = f"""CASE WHEN NOT map_contains_key(fields, 'rows') THEN '{{}}'
        WHEN startswith({exact_rows}, '"') THEN {exact_rows} ELSE coalesce(fields['rows'], 'null') END"""
    return newest.selectExpr(
        "*", "from_json(payload, 'map<string, string>') AS fields"
    ).selectExpr(
        "stage",
        "entry_id",
        "coalesce(fields['status'], 'COMPLETE') AS status",
        f"coalesce({', '.join(dates)}) AS snapshot",
        f"{rows_json} AS rows_json",
        "payload AS details_json",
    )
