"""Tables that a job writes between its steps, and reading the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from envmart.workspace import new_workspace, table_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    This cuts lineage, survives lost executors, and tells the planner the real size.
    """
    path = table_path(new_workspace(df.sparkSession, "llm"), name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
