"""Resolving a table of provider requests into a table of answers, on the executors.

Requests are rows (month, district, page, ...). ``fetch`` calls an injected
``transport`` for each row inside ``mapInPandas``, so requests run in
parallel across tasks and the number of partitions caps the concurrency.
Every attempt is counted; a request whose attempts all fail comes back as a
row with its error kind instead of being lost or retried for ever.

Spark may run a task twice, so the answers should be written once (for
example with ``sinks.tables.overwrite``) and read back rather than
recomputed. Service keys live inside the transport and never reach a column:
errors are recorded as kinds (``http_503``, ``content_type``, ``parse``,
``exception:<Type>``), not as messages.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import Any
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

Answer = tuple[int, str | None, str | None]
Transport = Callable[[dict[str, Any]], Answer]
Validator = Callable[[int, str | None, str | None], str | None]

ANSWER_FIELDS = [
    StructField("status", IntegerType()),
    StructField("content_type", StringType()),
    StructField("body", StringType()),
    StructField("error", StringType()),
    StructField("attempts", IntegerType()),
]


def expect(content_type: str) -> Validator:
    """A validator accepting status 200 with the given content type and a non-empty body."""

    def check(status: int, ctype: str | None, body: str | None) -> str | None:
        if status != 200:
            return f"http_{status}"
        if ctype != content_type:
            return "content_type"
        if not body:
            return "parse"
        return None

    return check


def expect_xml(status: int, ctype: str | None, body: str | None) -> str | None:
    """A validator accepting status 200 with well-formed XML."""
    error = expect("application/xml")(status, ctype, body)
    if error is None:
        try:
            ElementTree.fromstring(body)
        except ElementTree.ParseError:
            return "parse"
    return error


def _resolve(request: dict[str, Any], transport: Transport, validate: Validator, attempts: int, delay: float):
    status = ctype = body = error = None
    used = 0
    for used in range(1, attempts + 1):
        try:
            status, ctype, body = transport(request)
            error = validate(status, ctype, body)
        except Exception as e:
            status, ctype, body, error = None, None, None, f"exception:{type(e).__name__}"
        if error is None:
            break
        if used < attempts and delay > 0:
            time.sleep(delay)
    return status, ctype, body, error, used


def fetch(requests: DataFrame, transport: Transport, validate: Validator | None = None, attempts: int = 3,
          delay: float = 1.0, partitions: int | None = None) -> DataFrame:
    """One answer row per request row: the request columns plus status, content type, body, error, attempts."""
    validate = validate or expect("application/xml")
    schema = StructType([*requests.schema.fields, *ANSWER_FIELDS])
    cols = requests.columns

    def run(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in chunks:
            answers = [_resolve(rec, transport, validate, attempts, delay) for rec in chunk[cols].to_dict("records")]
            out = chunk[cols].copy()
            for i, name in enumerate(["status", "content_type", "body", "error", "attempts"]):
                out[name] = [a[i] for a in answers]
            out["status"] = out["status"].astype("Int32")
            out["attempts"] = out["attempts"].astype("Int32")
            yield out

    spread = requests.repartition(partitions) if partitions else requests
    return spread.mapInPandas(run, schema)
