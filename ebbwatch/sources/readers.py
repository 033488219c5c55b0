"""Read Parquet or CSV source tables and conform them to their declared schemas."""

import re
from collections import defaultdict
from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, regexp_extract, regexp_replace
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from ebbwatch.errors import MissingInputError
from ebbwatch.functions.numbers import finite_or_null
from ebbwatch.functions.text import trim_whitespace
from ebbwatch.session import run_concurrently
from ebbwatch.sources.folders import Folder
from ebbwatch.sources.schemas import SCHEMAS
from ebbwatch.sources.scratch import literal_frame, materialize

# Source columns whose names still differ from the declared schema after normalization.
COLUMN_RENAMES = {"region": "salesregion"}

_ROWS_PER_FILE = 2**33
_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def canonical_name(name: str) -> str:
    """Normalize a column name for matching, e.g. `Product Key` becomes `productkey`."""
    normalized = re.sub(r"[\s_;,{}()=\ufeff]", "", name).lower()
    return COLUMN_RENAMES.get(normalized, normalized)


def parse_number(text: Column | str) -> Column:
    """Parse a finite decimal with optional sign, exponent and surrounding whitespace; return null otherwise."""
    return finite_or_null(
        regexp_extract(trim_whitespace(text), _NUMBER_PATTERN, 0).try_cast("double")
    )


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename, reorder and cast the columns of a batch or streaming DataFrame to match the schema.

    Values that fail to cast become null, extra columns are dropped, and missing columns raise
    `MissingInputError`. Source columns with the same canonical name are coalesced in column order.
    """
    fields_by_name = defaultdict(list)
    for field in df.schema:
        fields_by_name[canonical_name(field.name)].append(field)
    if missing_columns := [
        name for name in schema.names if canonical_name(name) not in fields_by_name
    ]:
        raise MissingInputError(
            f"The table lacks the columns {', '.join(missing_columns)}"
        )
    return df.select(
        *(
            _conform_column(fields_by_name[canonical_name(field.name)], field)
            for field in schema
        )
    )


def read_raw_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `name.parquet`, falling back to `name.csv`, with its original columns. Either may be a file or a folder."""
    source_dir = Folder(spark, folder)
    if source_dir.has(f"{name}.parquet"):
        return spark.read.parquet(f"{source_dir.path}/{name}.parquet", mergeSchema=True)
    if source_dir.has(f"{name}.csv"):
        return spark.read.csv(
            f"{source_dir.path}/{name}.csv",
            header=True,
            multiLine=True,
            escape='"',
            enforceSchema=False,
        )
    raise MissingInputError(
        f"{source_dir.path} holds neither {name}.parquet nor {name}.csv"
    )


def read_source(
    spark: SparkSession, folder: str, name: str, optional: bool = False
) -> DataFrame:
    """Read a source table with its declared schema. A missing table raises an error, or is empty if `optional`.

    If the extract lacks a declared `rowseq`, it is generated from file path order and row position within each file.
    Multiline CSV files are not splittable, so they are parsed once and staged as Parquet.
    """
    schema = SCHEMAS[name]
    try:
        df = read_raw_source(spark, folder, name)
    except MissingInputError:
        if not optional:
            raise
        return literal_frame(spark, [], schema)
    if "rowseq" in schema.names and "rowseq" not in map(canonical_name, df.columns):
        df = _add_file_order_rowseq(df)
    df = conform_schema(df, schema)
    return df if Folder(spark, folder).has(f"{name}.parquet") else materialize(df)


def read_sources(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read required source tables concurrently and return them keyed by name."""
    names = list(names)
    dfs = run_concurrently(
        spark, *(partial(read_source, spark, folder, name) for name in names)
    )
    return dict(zip(names, dfs, strict=True))


def _add_file_order_rowseq(df: DataFrame) -> DataFrame:
    # Only Parquet exposes a row index. A CSV file is read sequentially by one task, so increasing IDs follow row order.
    has_row_index = "row_index" in df.select("_metadata.*").columns
    row_index_expr = (
        "_metadata.row_index"
        if has_row_index
        else f"monotonically_increasing_id() % {_ROWS_PER_FILE}"
    )
    indexed_df = df.selectExpr(
        "*", "_metadata.file_path AS _file", f"{row_index_expr} AS rowseq"
    )
    files_df = (
        indexed_df.select("_file")
        .distinct()
        .selectExpr("_file", "row_number() OVER (ORDER BY _file) - 1 AS _file_no")
    )
    return indexed_df.join(files_df, "_file").withColumn(
        "rowseq", expr(f"_file_no * {_ROWS_PER_FILE} + rowseq")
    )


def _conform_column(
    source_fields: list[StructField], target: StructField
) -> Column | str:
    if [field.simpleString() for field in source_fields] == [
        target.simpleString()
    ] and target.dataType != DoubleType():
        return target.name
    return coalesce(
        *(_cast_column(field, target.dataType) for field in source_fields)
    ).alias(target.name)


def _cast_column(source_field: StructField, target_type: DataType) -> Column:
    value = col(f"`{source_field.name}`")
    if isinstance(source_field.dataType, StringType) and not isinstance(
        target_type, StringType
    ):
        value = trim_whitespace(value)
        if isinstance(target_type, IntegralType):
            value = regexp_replace(value, r"\.0*\z", "")
        elif isinstance(target_type, DoubleType):
            value = parse_number(value)
    value = value.try_cast(target_type)
    return finite_or_null(value) if isinstance(target_type, DoubleType) else value
