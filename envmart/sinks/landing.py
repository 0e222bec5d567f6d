"""Landing files: one folder of header CSV files per batch, compressed since they repeat names and times in every line.

``NULL`` is written as an empty field, empty text as a quoted one, and text untrimmed, so a
read with ``sources.csv.CSV_READ_OPTIONS`` gives back the same rows. Writing a
batch again replaces that batch's folder only (dynamic partition overwrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from envmart.sinks.tables import unsorted_writes

CSV_WRITE_OPTIONS = {
    "header": "true",
    "compression": "gzip",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "quoteAll": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}


def write_landing(df: DataFrame, root: str, batch_col: str = "batch_id") -> None:
    """Write ``df`` as CSV under ``root/<batch_col>=<value>/``, replacing only those batches.

    Rows are rebalanced by batch, so a batch lands in few files and one much larger than
    the rest is split over several writers by its size.
    """
    with unsorted_writes(df.sparkSession):
        (
            df.hint("rebalance", batch_col)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .options(**CSV_WRITE_OPTIONS)
            .partitionBy(batch_col)
            .csv(root)
        )
