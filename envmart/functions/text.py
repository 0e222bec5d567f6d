"""Text helpers for month labels and region names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from envmart.functions._cols import col


def year_month(year: Column | str, month: Column | str) -> Column:
    """``year-month`` with no padding, as the electricity provider spells it (``2021-1``)."""
    return F.concat(col(year).cast("string"), F.lit("-"), col(month).cast("string"))


def compact_month(d: Column | str) -> Column:
    """Zero-padded ``yyyyMM`` of a date."""
    return F.date_format(col(d), "yyyyMM")


def dash_month(c: Column | str) -> Column:
    """``yyyyMM`` rewritten as ``yyyy-MM``."""
    c = col(c)
    return F.concat(F.substring(c, 1, 4), F.lit("-"), F.substring(c, 5, 2))


def address_metro(c: Column | str) -> Column:
    """Text before the first space (the whole text if none), not normalised."""
    return F.substring_index(col(c), " ", 1)


def split_district(c: Column | str) -> tuple[Column, Column]:
    """Split a district name once at its first space into (metro, city).

    The city keeps trailing spaces; a one-word name gives a NULL city.
    """
    parts = F.split(col(c), " ", 2)
    return F.get(parts, 0), F.get(parts, 1)


def lookup(c: Column | str, mapping: Mapping[str, object]) -> Column:
    """Map text through a literal dictionary; unknown text and NULL give NULL.

    For small vocabularies known in code. Vocabularies that live in tables are
    joined instead (see ``plans.common.map_metro``).
    """
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    return F.try_element_at(F.create_map(*pairs), col(c))


def lookup_strict(c: Column | str, mapping: Mapping[str, object], what: str = "value") -> Column:
    """Like ``lookup``, but text outside the dictionary raises an error; NULL stays NULL."""
    c = col(c)
    found = lookup(c, mapping)
    failure = F.raise_error(F.concat(F.lit(f"unknown {what}: "), c))
    return F.when(c.isNull() | found.isNotNull(), found).otherwise(failure)
