"""Reading the feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Parquet table ``name`` stored as ``<root>/<name>.parquet``; a known ``schema`` saves looking into its files."""
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(f"{root.rstrip('/')}/{name}.parquet")
