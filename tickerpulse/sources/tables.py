"""Readers for the landed feed and the reference tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder with its declared schema.

    The schema is applied, never inferred; Parquet then rejects a file whose
    column has an incompatible type.
    """
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def scan_posts(spark: SparkSession, path: str) -> DataFrame:
    """Landed post observations, unchanged, with the declared 13 columns."""
    return spark.read.schema(schemas.RAW_POSTS).parquet(path)


def scan_comments(spark: SparkSession, path: str) -> DataFrame:
    """Landed comment observations without the 'load more' stubs.

    Only rows whose kind is exactly ``more`` are stubs; other odd kinds stay
    so that validation can quarantine them with a reason.
    """
    raw = spark.read.schema(schemas.RAW_COMMENTS).parquet(path)
    return drop_stubs(raw)


def drop_stubs(raw_comments: DataFrame) -> DataFrame:
    return raw_comments.where(~F.coalesce(F.col("kind") == F.lit("more"), F.lit(False)))
