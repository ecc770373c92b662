"""tickerpulse: vote-weighted market sentiment from forum discussion, on Spark.

The library lands forum post and comment snapshots into keyed tables, finds
stock-ticker mentions, scores text with a lexicon (or a caller-supplied
model), rolls sentiment up per ticker and UTC day, and builds the universe of
listed equity symbols from exchange directory files.  Every step is a
DataFrame-to-DataFrame function; I/O happens only at the edges.

Sub-packages:

* ``sources``   - declared-schema readers for the landed feed, directory
  files and stored tables; the symbol CSV sink.
* ``functions`` - column expressions (ticker extraction, usernames, UTC days,
  audit JSON, symbol normalization, signed model scores).
* ``operators`` - relational steps (validation, per-listing limits, keyed
  merges, lexicon scoring, mention joins, rollups, directory parsing).
* ``plans``     - the user-facing chains: ingest, score, roll up, symbols.
* ``streaming`` - the same chains driven by Structured Streaming.
* ``jobs``      - one entry point per report, taking ``(spark, tables_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
