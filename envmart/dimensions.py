"""Built-in region dimension for callers without a region table.

The jobs read the region table that ships with the feeds; this constant is
the default ISO 3166-2 mapping for the 17 first-level divisions of South
Korea, plus the former name of Gangwon, which shares its code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Official metro name -> ISO 3166-2 code (17 divisions, then the former Gangwon name).
ISO_3166_2_KR = [
    ("서울특별시", "KR-11"),
    ("부산광역시", "KR-26"),
    ("대구광역시", "KR-27"),
    ("인천광역시", "KR-28"),
    ("광주광역시", "KR-29"),
    ("대전광역시", "KR-30"),
    ("울산광역시", "KR-31"),
    ("경기도", "KR-41"),
    ("강원특별자치도", "KR-42"),
    ("충청북도", "KR-43"),
    ("충청남도", "KR-44"),
    ("전라북도", "KR-45"),
    ("전라남도", "KR-46"),
    ("경상북도", "KR-47"),
    ("경상남도", "KR-48"),
    ("제주특별자치도", "KR-49"),
    ("세종특별자치시", "KR-50"),
    ("강원도", "KR-42"),
]


def default_iso_dimension(spark: SparkSession) -> DataFrame:
    """The constant metro -> ISO code table, in the same shape as ``plans.common.iso_dimension``."""
    return spark.createDataFrame(ISO_3166_2_KR, "metro string, iso_code string")
