"""Shared dimension handling for the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from envmart.sources.tables import read_table


def read(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Feed table ``name`` of the folder ``root``."""
    return read_table(spark, root, name, schema)


def iso_dimension(metros: DataFrame) -> DataFrame:
    """Metro to ISO 3166-2 code, one row per metro name.

    The region table lists both the current Gangwon name and the old one, so
    both map to the same code. Callers may pass their own table instead.
    """
    return metros.groupBy("metro").agg(F.min("iso_code").alias("iso_code")).where(F.col("metro").isNotNull())


def vocabulary(metros: DataFrame, spelling_col: str, as_name: str) -> DataFrame:
    """A provider spelling -> official metro map, one row per spelling, broadcast when small."""
    v = (
        metros.where(F.col(spelling_col).isNotNull())
        .groupBy(F.col(spelling_col).alias(as_name))
        .agg(F.min("metro").alias("metro"))
    )
    return v


def map_metro(df: DataFrame, metros: DataFrame, raw_col: str, spelling_col: str) -> DataFrame:
    """Add ``metro``: the official name whose ``spelling_col`` equals ``raw_col`` exactly, else NULL."""
    v = vocabulary(metros, spelling_col, "__raw")
    return df.join(v, df[raw_col] == v["__raw"], "left").drop("__raw")


def iso_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    """The metro -> ISO 3166-2 dimension built from the region table under ``root``."""
    return iso_dimension(read(spark, root, "metros"))
