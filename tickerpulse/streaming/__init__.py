"""Structured Streaming drivers for ingest and the daily rollup."""
