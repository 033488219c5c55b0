"""Test helpers for inspecting shuffles in Spark physical plans."""

import re

from pyspark.sql import DataFrame, SparkSession


def session_without_broadcasts(spark: SparkSession) -> SparkSession:
    """Return a new session with automatic broadcast joins disabled, so small tables are joined like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_keys(df: DataFrame) -> list[list[str]]:
    """Return the key columns of each hash shuffle in the plan. The DataFrame must not have been executed yet."""
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\), [A-Z]", physical_plan(df)
    )
    return [re.findall(r"(\w+)#", keys) for keys in shuffles]
