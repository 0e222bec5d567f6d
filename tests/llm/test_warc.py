"""Archives whose records name each other in either direction. Pages are made up for the test."""

import gzip

from envmart.llm import warc


def record(kind, name, concurrent=(), block=""):
    headers = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", *(f"WARC-Concurrent-To: <{c}>" for c in concurrent),
               "WARC-Target-URI: http://m.example/", f"Content-Length: {len(block)}"]
    return gzip.compress(("\r\n".join(headers) + "\r\n\r\n" + block + "\r\n\r\n").encode())


def test_either_record_may_name_the_other(spark, tmp_path):
    answer = "HTTP/1.1 200 OK\r\n\r\nmo ri"
    (tmp_path / "a.warc.gz").write_bytes(b"".join([
        record("warcinfo", "i"), record("response", "r1", ["q1", "m1"], answer), record("request", "q1"), record("metadata", "m1", block="via: x"),
        record("request", "q2", ["r2"]), record("response", "r2", block=answer), record("response", "r3", block=answer), record("request", "q9", ["r9"]),
    ]))
    found = {r.record_id: r for r in warc.captures(warc.read_records(spark, str(tmp_path))).collect()}
    assert {k: r.request and r.request.record_id for k, r in found.items()} == {"<r1>": "<q1>", "<r2>": "<q2>", "<r3>": None}
    assert found["<r1>"].metadata.fields == {"via": "x"} and all(r.payload == "mo ri" for r in found.values())


def test_empty_tables_and_very_long_pages(spark, tmp_path):
    pages = "page_id long, url string, html string"
    for k, rows in enumerate([[], [(1, "u", "\r\n\r\nWARC/1.1 mo " * 300_000), (2, None, None)]]):
        warc.write_archives(spark.createDataFrame(rows, pages), str(tmp_path / str(k)))
        found = warc.captures(warc.read_records(spark, str(tmp_path / str(k)))).collect()
        assert {r.payload for r in found} == {html or "" for _, _, html in rows}
