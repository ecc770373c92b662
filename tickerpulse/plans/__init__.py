"""User-facing chains: ingest, score, roll up and build the symbol universe."""
