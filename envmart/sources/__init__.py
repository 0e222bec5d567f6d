"""Readers: tables, provider payload decoders, CSV and request planning."""

from envmart.sources.csv import read_csv, read_csv_positional
from envmart.sources.fetch import expect, fetch
from envmart.sources.envelopes import json_data_rows, json_items, xml_items, xml_parses
from envmart.sources.requests import expand_pages, month_grid
from envmart.sources.tables import read_table

__all__ = [
    "expand_pages",
    "expect",
    "fetch",
    "json_data_rows",
    "json_items",
    "month_grid",
    "read_csv",
    "read_csv_positional",
    "read_table",
    "xml_items",
    "xml_parses",
]
