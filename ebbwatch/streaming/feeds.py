"""Read source tables as streaming DataFrames."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ebbwatch.errors import MissingInputError
from ebbwatch.sources.folders import Folder
from ebbwatch.sources.readers import conform_schema, read_raw_source
from ebbwatch.sources.schemas import SCHEMAS
from ebbwatch.sources.scratch import create_scratch_folder

# Cap the micro-batch size so that reprocessing one after a restart stays cheap, regardless of the backlog.
MAX_FILES_PER_BATCH = 1000


def file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder. `schema` must match the schema of the files."""
    reader = spark.readStream.option(
        "maxFilesPerTrigger", min(max(files_per_batch, 1), MAX_FILES_PER_BATCH)
    )
    return reader.schema(schema).parquet(path)


def read_landing_stream(
    spark: SparkSession,
    path: str,
    name: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a landing folder with the declared schema of table `name`.

    The files are read with their source column names and types and then conformed, exactly as in a batch read.
    """
    if all(
        file_name.startswith(("_", ".")) for file_name in Folder(spark, path).names()
    ):
        raise MissingInputError(f"No file has landed in {path}")
    source_schema = spark.read.parquet(path, mergeSchema=True).schema
    return conform_schema(
        file_stream(spark, path, source_schema, files_per_batch), SCHEMAS[name]
    )


def replay_as_stream(
    spark: SparkSession, folder: str, name: str, batches: int
) -> DataFrame:
    """Replay a stored table in several micro-batches to backfill a streaming table.

    A Parquet folder with at least `batches` files is streamed in place. Any other source is first staged,
    with its data unchanged, as multiple Parquet files.
    """
    df = read_raw_source(spark, folder, name)
    path = f"{folder}/{name}.parquet"
    files = df.inputFiles()
    if len(files) < batches or f"/{name}.parquet/" not in files[0]:
        path = f"{create_scratch_folder(spark)}/{name}"
        target_file_count = batches * spark.sparkContext.defaultParallelism
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / target_file_count)
        ).parquet(path)
        files = spark.read.schema(df.schema).parquet(path).inputFiles()
    return read_landing_stream(spark, path, name, math.ceil(len(files) / batches))
