"""A stored log of answers, so that a step that sends requests can be repeated without sending them again.

Every answer or failure is written before anything is decoded. A request that the log holds is never sent again, so a job that broke off
goes on where it stopped, and reading results sends nothing. Only a task that Spark runs twice may ask twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from envmart.sinks.tables import _exists, append

#: Sends a table of requests: returns their columns and those of ``sources.fetch.ANSWER_FIELDS``.
Send = Callable[[DataFrame], DataFrame]


def answered(requests: DataFrame, keys: Sequence[str], send: Send, log: str) -> DataFrame:
    """The log at ``log`` once it holds an answer or failure for each of ``requests``, which ``keys`` tell apart."""
    spark = requests.sparkSession
    unsent = requests
    if _exists(spark, log):
        unsent = requests.join(spark.read.parquet(log), list(keys), "left_anti")
    if not _exists(spark, log) or not unsent.isEmpty():
        append(send(unsent), log)
    return spark.read.parquet(log)


def answered_in_turn(first: DataFrame, keys: Sequence[str], send: Send, follow_up: Callable[[DataFrame], DataFrame], log: str) -> DataFrame:
    """Like ``answered``, with the requests that ``follow_up`` derives from the answers, until none is open."""
    answers = answered(first, keys, send, log)
    while not (unsent := follow_up(answers).join(answers, list(keys), "left_anti")).isEmpty():
        answers = answered(unsent, keys, send, log)
    return answers
