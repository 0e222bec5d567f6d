"""Fetching requests through an injected transport (no network)."""

from envmart.sources.fetch import expect, fetch


def test_fetch_retries_counts_attempts_and_returns_error_rows(spark):
    calls = {}

    def transport(req):
        # A made-up service for the test: code 1 fails once, code 2 always sends HTML, code 3 raises.
        key = req["code"]
        calls[key] = calls.get(key, 0) + 1
        if key == 2:
            return 200, "text/html", "<html>busy</html>"
        if key == 3:
            raise ConnectionError("made-up outage")
        if key == 1 and req["month"] == "202301" and _attempt(req) == 1:
            return 503, "text/html", None
        return 200, "application/xml", f"<response><item><elect>{key}</elect></item></response>"

    seen = {}

    def _attempt(req):
        k = (req["code"], req["month"])
        seen[k] = seen.get(k, 0) + 1
        return seen[k]

    reqs = spark.createDataFrame([(0, "202301"), (1, "202301"), (2, "202301"), (3, "202301")], "code int, month string")
    rows = {r["code"]: r for r in fetch(reqs, transport, expect("application/xml"), attempts=3, delay=0, partitions=2).collect()}
    assert (rows[0]["attempts"], rows[0]["error"], rows[0]["status"]) == (1, None, 200)
    assert (rows[1]["attempts"], rows[1]["error"]) == (2, None)
    assert (rows[2]["attempts"], rows[2]["error"], rows[2]["status"]) == (3, "content_type", 200)
    assert (rows[3]["attempts"], rows[3]["error"]) == (3, "exception:ConnectionError")
    assert "made-up outage" not in str(rows[3])
