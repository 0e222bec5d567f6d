"""A response is one batch, whenever its rows were fetched. The rows are made up for the test."""

import datetime as dt

from envmart.operators.merge import first_batch_rows, with_batch_time


def at(hour):
    return dt.datetime(2024, 1, 5, hour, tzinfo=dt.timezone.utc)


ROWS = [
    # Response 1 was fetched in two steps, the second after response 2.
    (1, at(1), "mon", 10.0), (1, at(9), "tue", 11.0), (2, at(5), "mon", 20.0), (2, at(5), "mon", 21.0), (1, at(9), "wed", 12.0),
]
SCHEMA = "response_id long, fetched_at timestamp, key string, value double"


def test_split_response_counts_when_complete(spark):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    kept = first_batch_rows(with_batch_time(rows, "response_id"), ["key"], ["batch_at", "response_id"])
    assert sorted(r["value"] for r in kept.collect()) == [11.0, 12.0, 20.0, 21.0]
