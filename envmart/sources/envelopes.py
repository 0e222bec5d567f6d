"""Decoding provider payloads into one row per record.

Payload tables hold one row per response with a ``body`` text column. The
decoders keep the other columns (request parameters, batch ids) on every
record. Fields are read as text and cast later, so a provider that sends a
number as a string (or the reverse) decodes the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

#: Matches one ``<item>`` element with its content, or an empty ``<item/>``.
ITEM_ELEMENT = r"(?s)<item(?:\s[^>]*)?/>|<item(?:\s[^>]*)?>.*?</item>"


def text_schema(fields: Sequence[str]) -> StructType:
    """A struct of nullable string fields."""
    return StructType([StructField(f, StringType(), True) for f in fields])


def json_item_array(body: Column, path: str, fields: Sequence[str]) -> Column:
    """Array of records at ``path`` of a JSON body.

    A list, a lone object (read as a one-element list) and an empty string
    (no records) are all accepted.
    """
    node = F.get_json_object(body, path)
    return F.from_json(node, ArrayType(text_schema(fields)))


def json_items(payloads: DataFrame, path: str, fields: Sequence[str], body_col: str = "body",
               keep: Sequence[str] | None = None) -> DataFrame:
    """One row per record at ``path`` (for example ``$.response.body.items.item``)."""
    keep = [c for c in payloads.columns if c != body_col] if keep is None else list(keep)
    items = json_item_array(F.col(body_col), path, fields)
    return payloads.select(*keep, F.explode(items).alias("__item")).select(*keep, "__item.*")


def json_data_rows(payloads: DataFrame, fields: Sequence[str], body_col: str = "body",
                   keep: Sequence[str] | None = None) -> DataFrame:
    """One row per entry of the top-level ``data`` list; no key, no rows."""
    return json_items(payloads, "$.data", fields, body_col, keep)


def xml_parses(body: Column) -> Column:
    """True when the text is well-formed XML, false otherwise (NULL for NULL)."""
    schema = StructType([StructField("_corrupt_record", StringType(), True)])
    parsed = F.from_xml(body, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    return F.when(body.isNull(), F.lit(None)).otherwise(parsed.isNotNull() & parsed["_corrupt_record"].isNull())


def xml_items(payloads: DataFrame, fields: Sequence[str], body_col: str = "body",
              keep: Sequence[str] | None = None) -> DataFrame:
    """One row per ``<item>`` element at any depth of an XML body.

    A missing or empty child is NULL. Items are split out with a regular
    expression and each is parsed on its own, so a missing child cannot shift
    values between items.
    """
    keep = [c for c in payloads.columns if c != body_col] if keep is None else list(keep)
    schema = text_schema(fields)
    items = F.regexp_extract_all(F.col(body_col), F.lit(ITEM_ELEMENT), 0)
    rows = payloads.select(*keep, F.explode(items).alias("__xml"))
    parsed = F.from_xml(F.col("__xml"), schema, {"rowTag": "item"})
    out = rows.select(*keep, parsed.alias("__item")).select(*keep, "__item.*")
    return out.withColumns({f: F.nullif(F.trim(F.col(f)), F.lit("")) for f in fields})
