"""Jobs that run again, or on nothing, and items that an empty element precedes."""

import pytest

from envmart.plans.air import jobs as air
from envmart.plans.solar import jobs as solar
from envmart.sources.envelopes import xml_items
from envmart.workspace import new_workspace, table_path


def test_each_solar_run_appends_its_own_rows_once(spark, data_root):
    payloads, metros = (spark.read.parquet(f"{data_root}/{t}.parquet") for t in ("solar_responses", "metros"))
    rows = solar.decode(payloads, metros)
    ids = sorted(r[0] for r in rows.select("request_id").distinct().collect())[:2]
    folder = new_workspace(spark, "test_solar_runs")
    raw = table_path(folder, "raw")
    for request in ids:
        solar.land_and_load(spark, rows.where(rows.request_id == request), table_path(folder, "landing"), raw)
    assert spark.read.parquet(raw).count() == rows.where(rows.request_id.isin(ids)).count()


def test_an_empty_first_air_run_leaves_an_empty_history(spark, data_root):
    nothing = air.cleaned(spark, data_root).where("false")
    path = air.load_batches(spark, nothing, new_workspace(spark, "test_empty_air"))
    assert air.AIR_FEED.read_history(spark, path).count() == 0


@pytest.mark.parametrize("empty", ["<item/>", "<item />", '<item a="b"/>'])
def test_an_empty_item_does_not_swallow_the_next(spark, empty):
    body = f"<response>{empty}<item><elect>7</elect></item></response>"
    rows = xml_items(spark.createDataFrame([(1, body)], "id int, body string"), ["elect"]).collect()
    assert sorted((r.elect or "") for r in rows) == ["", "7"]
