"""Equi-joins against dimensions and the anti join behind insert-only merges.

Dimensions (regions, districts, plants) are small by nature, so the planner
broadcasts them by their size in bytes; one that outgrows its threshold is
joined by a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def iso_lookup(iso: DataFrame, code_name: str = "ISO_3166_2_CODE") -> DataFrame:
    """(metro, code) pairs from an ISO dimension, one row per metro."""
    return iso.select("metro", F.col("iso_code").alias(code_name)).where(F.col("metro").isNotNull()).dropDuplicates(["metro"])


def attach_iso(df: DataFrame, iso: DataFrame, how: str = "inner", code_name: str = "ISO_3166_2_CODE",
               metro_col: str = "metro") -> DataFrame:
    """Add the ISO code of ``metro_col``.

    ``how="inner"`` drops NULL and unknown metros (the seven-day and current
    marts); ``how="left"`` keeps them with a NULL code (the energy marts).
    """
    look = iso_lookup(iso, code_name).withColumnRenamed("metro", "__metro")
    out = df.join(look, df[metro_col] == look["__metro"], how)
    return out.drop("__metro")


def attach_district(df: DataFrame, districts: DataFrame, code_col: str = "district_code") -> DataFrame:
    """Add the legal district name by code; every fact row is kept."""
    d = districts.select(F.col("code").alias("__code"), F.col("name").alias("district_name")).dropDuplicates(["__code"])
    return df.join(d, df[code_col] == d["__code"], "left").drop("__code")


def plant_dimension(plants: DataFrame, addresses: DataFrame) -> DataFrame:
    """Plant list joined to the attribute sheet on exact plant name.

    Unmatched rows on either side are dropped; list repeats are kept. The
    sheet's management number, build date, capacity and pretreatment columns
    and the duplicate name are not carried.
    """
    a = addresses.select(F.col("plant_name"), "address", "add_code")
    out = plants.join(a, plants["fltpltnm"] == a["plant_name"], "inner")
    return out.select("fltplt", "fltpltnm", "address", "add_code")


def attach_plant(readings: DataFrame, plants: DataFrame, code_col: str = "fcode") -> DataFrame:
    """Stamp plant code, name, address and legal area code on each reading.

    Readings of plants absent from ``plants`` are dropped; ``plants`` is
    reduced to distinct rows first so a repeated list entry does not repeat
    readings.
    """
    p = plants.select("fltplt", "fltpltnm", "address", "add_code").distinct()
    return readings.join(p, readings[code_col] == p["fltplt"], "inner")


def new_rows(batch: DataFrame, history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose key equals no history key (``WHEN NOT MATCHED`` of a merge).

    Plain equality: a NULL key part never matches, so such rows always pass,
    and repeats inside the batch all pass.
    """
    h = history.select(*keys).where(_all_not_null(keys)).distinct()
    return batch.join(h, list(keys), "left_anti").select(*[F.col(f"`{c}`") for c in batch.columns])


def _all_not_null(cols: Sequence[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
