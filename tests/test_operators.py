"""DataFrame operators against hand-built rows and brute-force versions."""

import datetime as dt
import random

from pyspark.sql import functions as F

from envmart.operators import first_batch_rows, latest_by, mean_by, new_rows, trailing_days
from envmart.sources import expand_pages, json_items, xml_items
from envmart.sources.envelopes import xml_parses


def test_mean_skips_nulls_and_all_null_group_is_null(spark):
    df = spark.createDataFrame([("a", 10.0), ("a", None), ("a", 20.0), ("b", None)], "k string, v double")
    got = {r["k"]: r["avg_v"] for r in mean_by(df, ["k"], ["v"]).collect()}
    assert got == {"a": 15.0, "b": None}


def test_trailing_days_is_strict_and_keeps_future_rows(spark):
    rows = [(dt.datetime(2024, 1, 23, 23, 0),), (dt.datetime(2024, 1, 24, 0, 0),), (dt.datetime(2024, 2, 1, 0, 0),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    kept = sorted(r[0] for r in trailing_days(df, "t", "2024-01-30", 7).collect())
    assert kept == [dt.datetime(2024, 1, 24, 0, 0), dt.datetime(2024, 2, 1, 0, 0)]


def test_new_rows_plain_equality(spark):
    hist = spark.createDataFrame([(1,), (None,)], "k int")
    batch = spark.createDataFrame([(1, "a"), (None, "b"), (2, "c"), (2, "d")], "k int, v string")
    got = sorted((r["v"], r["k"]) for r in new_rows(batch, hist, ["k"]).collect())
    assert got == [("b", None), ("c", 2), ("d", 2)]


def _sequential(rows):
    """Brute force: apply batches one by one in order into an insert-only history."""
    history = []
    seen = set()
    for b in sorted({(r[0], r[1]) for r in rows}):
        batch = [r for r in rows if (r[0], r[1]) == b]
        new = [r for r in batch if r[2] is None or r[3] is None or (r[2], r[3]) not in seen]
        history += new
        seen |= {(r[2], r[3]) for r in new if r[2] is not None and r[3] is not None}
    return sorted(history, key=repr)


def test_first_batch_rows_equals_sequential_merges(spark):
    rng = random.Random(7)
    rows = []
    for batch in range(12):
        fetched = dt.datetime(2024, 1, 1) + dt.timedelta(hours=batch // 2)  # two batches share a fetch time
        for _ in range(rng.randint(0, 8)):
            k1 = rng.choice([None, 1, 2, 3])
            k2 = rng.choice([None, "x", "y"])
            rows.append((fetched, 100 - batch, k1, k2, rng.random()))
    rows.append(rows[0])  # a repeated row inside one batch
    df = spark.createDataFrame(rows, "fetched_at timestamp_ntz, response_id long, k1 int, k2 string, v double")
    got = sorted((tuple(r) for r in first_batch_rows(df, ["k1", "k2"], ["fetched_at", "response_id"]).collect()), key=repr)
    assert got == _sequential(rows)


def test_expand_pages_uses_ceiling_division(spark):
    df = spark.createDataFrame([(1, 0, 500), (2, 500, 500), (3, 501, 500)], "rid long, total_count int, num_of_rows int")
    got = sorted((r["rid"], r["page_no"]) for r in expand_pages(df).collect())
    assert got == [(2, 1), (3, 1), (3, 2)]


def test_json_items_accepts_list_object_and_empty(spark):
    # Made-up provider envelopes for the test.
    bodies = [
        (1, '{"response":{"body":{"items":{"item":[{"a":"1"},{"a":null}]}}}}'),
        (2, '{"response":{"body":{"items":{"item":{"a":"solo"}}}}}'),
        (3, '{"response":{"body":{"items":""}}}'),
        (4, '{"errCd":"E01"}'),
    ]
    df = spark.createDataFrame(bodies, "id long, body string")
    got = sorted(((r["id"], r["a"]) for r in json_items(df, "$.response.body.items.item", ["a"]).collect()), key=repr)
    assert got == [(1, "1"), (1, None), (2, "solo")]


def test_xml_items_missing_and_empty_children(spark):
    # Made-up bill answers for the test: one pretty-printed, one malformed.
    good = (
        '<?xml version="1.0"?>\n<response><body><items>\n'
        "<item><elect>10</elect><heat/><waterCool>3</waterCool><waterHot>0</waterHot></item>\n"
        "<item><elect>7</elect><heat>0</heat></item>\n"
        "</items></body></response>"
    )
    df = spark.createDataFrame([(1, good), (2, "<response><item>")], "id long, body string")
    assert [r[0] for r in df.orderBy("id").select(xml_parses(F.col("body"))).collect()] == [True, False]
    items = xml_items(df.where("id = 1"), ["elect", "heat", "waterCool", "waterHot"]).orderBy("elect").collect()
    assert [(r["elect"], r["heat"], r["waterCool"], r["waterHot"]) for r in items] == [
        ("10", None, "3", "0"),
        ("7", "0", None, None),
    ]


def test_default_iso_dimension_matches_region_table(spark, data_root):
    from envmart.dimensions import default_iso_dimension
    from envmart.plans.common import iso_dimension

    table = iso_dimension(spark.read.parquet(f"{data_root}/metros.parquet"))
    assert sorted(map(tuple, default_iso_dimension(spark).collect())) == sorted(map(tuple, table.collect()))


def test_latest_reading_of_each_station(spark):
    early, late = "2024-01-01 01:00:00", "2024-01-01 02:00:00"
    rows = [("a", early, 1.0), ("a", late, 5.0), ("a", late, 4.0), ("b", early, None), (None, late, 9.0)]
    df = spark.createDataFrame(rows, "station string, at string, pm10 double").selectExpr(
        "station", "cast(at as timestamp_ntz) as datetime", "pm10"
    )
    got = {tuple(r) for r in latest_by(df, "station", ["pm10"]).selectExpr("station", "string(latest)", "rows_at_latest", "pm10").collect()}
    assert got == {("a", late, 2, 4.0), ("b", early, 1, None)}
