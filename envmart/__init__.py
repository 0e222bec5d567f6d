"""envmart: regional air, water and energy feeds turned into dashboard marts with Spark.

Feeds arrive as provider responses (JSON, XML or already-split records). The
package decodes them, cleans and types the fields, reconciles region names and
time conventions, merges batches into insert-only histories and publishes
marts keyed by ISO 3166-2 region code. Every step is a DataFrame
transformation, so Catalyst plans the whole job and Spark distributes it.

Subpackages:

- ``functions``: column expressions (time parsing, text splits, exact means).
- ``operators``: DataFrame -> DataFrame steps (cleaning, joins, merges, rollups).
- ``sources``: payload decoders, CSV readers and request planning.
- ``sinks``: landing files and tables (overwrite, append, insert-only merge).
- ``plans``: the end-to-end jobs for each feed and the reports built on them.
- ``streaming``: Structured Streaming ingest with exactly-once merges.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
