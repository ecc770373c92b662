"""Intermediate tables in the folder that every executor can reach."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerpulse.session import new_state_dir
from tickerpulse.storage import write_table


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as a new Parquet table and read back, so that a lost
    executor repeats its own tasks and not the steps before them."""
    spark = df.sparkSession
    path = new_state_dir(spark, purpose)
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark, tables_dir: str, *columns: str) -> DataFrame:
    """The named columns of the documents table."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet").select(*columns)
