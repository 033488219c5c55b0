"""Parse invoice extracts delivered as CSV files with varying headers.

Spark's CSV source applies one header to all files, but deliveries reorder, omit and add columns. Each
file is therefore split into records and fields with Spark expressions and mapped using its own header.
Records are repartitioned before parsing so that one very large file does not cause a straggler task.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    concat,
    get,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    translate,
    when,
)
from pyspark.sql.types import StringType, StructField, TimestampNTZType

from ebbwatch.functions.text import trim_whitespace
from ebbwatch.session import get_shuffle_partitions
from ebbwatch.sources.readers import parse_number
from ebbwatch.sources.schemas import INVOICES, SCHEMAS

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long fields.
# A quote is special only at the start of a field, so a stray quote cannot consume subsequent records.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf'([^"\r\n]*+|{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)'
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?\z"


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under a path or glob as one row with `file_name` and `csv_text` columns."""
    files_df = spark.read.text(path, wholetext=True)
    return files_df.selectExpr("_metadata.file_name", "value AS csv_text")


def parse_invoice_records(deliveries_df: DataFrame) -> DataFrame:
    """Parse each record in `csv_text` into a typed invoice line, keeping its `file_name`.

    Strings are preserved as is. Empty or missing fields and unparseable dates or numbers become null.
    Quantities are parsed as doubles here because a delivery may contain any numeric value.
    """
    schema = SCHEMAS[INVOICES]
    text = regexp_replace("csv_text", "\\A\ufeff", "")
    files_df = deliveries_df.select(
        "file_name",
        array_remove(regexp_extract_all(text, lit(_RECORD_PATTERN)), "").alias(
            "records"
        ),
    )
    header = transform(
        _fields(get("records", 0)), lambda name: translate(lower(name), " _", "")
    )
    positions = transform(
        lit(schema.names), lambda name: array_position("header", name) - 1
    )
    # Use an outer explode: a plain one adds an emptiness filter that would split each file two more times.
    records_df = (
        files_df.withColumn("header", header)
        .withColumn("positions", positions.cast("array<int>"))
        .select(
            "file_name",
            "positions",
            posexplode_outer("records").alias("record_no", "record"),
        )
        .filter("record_no > 0")
        .repartition(
            get_shuffle_partitions(deliveries_df.sparkSession), "file_name", "record_no"
        )
        .withColumn(
            "fields",
            transform(_fields(col("record")), lambda field: when(field != "", field)),
        )
    )
    raw_lines_df = records_df.selectExpr(
        "file_name",
        *(
            f"get(fields, get(positions, {i})) AS {name}"
            for i, name in enumerate(schema.names)
        ),
    )
    non_string_fields = [
        field for field in schema if not isinstance(field.dataType, StringType)
    ]
    return raw_lines_df.withColumns(
        {field.name: _parse_field(field) for field in non_string_fields}
    )


def _fields(record: Column) -> Column:
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})")
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = substring(field, 2, length(field) - 2)
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def _parse_field(field: StructField) -> Column:
    if isinstance(field.dataType, TimestampNTZType):
        return regexp_extract(
            trim_whitespace(field.name), _TIMESTAMP_PATTERN, 0
        ).try_cast(field.dataType)
    return parse_number(field.name)
