"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbwatch.session import run_concurrently, get_shuffle_partitions
from ebbwatch.sources.folders import TemporaryFolder
from ebbwatch.sources.formats import DELTA_ENCODING_OPTIONS, make_reader, writer

_SCOPE: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="ebbwatch-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted when the enclosing `scratch_scope` or the application exits."""
    folder = TemporaryFolder(spark, get_checkpoint_root(spark))
    _SCOPE.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit. DataFrames backed by them cannot be read afterwards."""
    folders: list[TemporaryFolder] = []
    token = _SCOPE.set(folders)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for folder in folders:
            folder.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch folder as Parquet and read it back.

    This truncates the lineage, freezes nondeterministic results, enables column pruning downstream,
    and gives the optimizer accurate size statistics for choosing join strategies.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    writer(rows, "parquet").save(path)
    return make_reader(spark, "parquet", rows.schema).load(path)


def materialize_by(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize the DataFrame bucketed by `keys` to avoid downstream shuffles on those keys."""
    return materialize_buckets(
        rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys), keys
    )


def materialize_buckets(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like `materialize_by`, for data already hash-partitioned by `keys`, even if Spark no longer tracks that.

    Bucketing requires a catalog table. The table is dropped immediately, but its files remain to back the DataFrame.
    """
    spark = rows.sparkSession
    table_name = f"ebbwatch_{uuid.uuid4().hex}"
    num_buckets = get_shuffle_partitions(spark)
    bucketed_writer = (
        writer(rows, "parquet")
        .options(**DELTA_ENCODING_OPTIONS)
        .bucketBy(num_buckets, *keys)
    )
    bucketed_writer.saveAsTable(table_name, path=f"{create_scratch_folder(spark)}/rows")
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared checkpoint directory.

    Unlike Parquet, a checkpoint preserves partitions and their row order and is read one row at a time, so it suits
    sorted data and very large rows. Its files are removed by Spark's ContextCleaner, not by `scratch_scope`.
    """
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows, using Arrow so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)
