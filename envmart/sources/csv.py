"""CSV landing files: header CSV with inferred or declared columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Options that read back exactly what ``sinks.landing`` writes: an empty field is NULL, a quoted
#: one is empty text. Spark names both by the text it reads them as, so NULL needs one of its own.
CSV_READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
    "multiLine": "true",
}


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """UTF-8 header CSV; columns bound by name to ``schema``, or inferred without one."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).option("enforceSchema", "false").csv(path)


def read_csv_positional(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Skip the header and bind fields by position to declared types.

    A line that does not fit the schema fails the load (``FAILFAST``).
    """
    return (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("enforceSchema", "true")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
