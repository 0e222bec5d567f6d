"""End-to-end jobs, one subpackage per feed, plus cross-feed reports.

Every job function takes ``(spark, root)`` where ``root`` is the folder that
holds the feed tables as ``<name>.parquet``, and returns a DataFrame. Jobs that
maintain tables write them under a fresh workspace in the session's shared
checkpoint folder and return the table read back.
"""
