"""Symbol-universe jobs: exchange directory lines to the sorted list of
distinct common-equity symbols, and each step of that on its own.

Each directory file is parsed against its own header, so files whose
columns differ in name and order stack by name.  A file with a header and
no data lines is an error, raised before anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions.symbols import is_symbol_shape
from tickerpulse.functions.symbols import normalize_symbol as normalized
from tickerpulse.jobs.common import log, output_dir, persist, table
from tickerpulse.operators import directory
from tickerpulse.sources import directory as files

DEFAULT_SYMBOL_COLUMNS = directory.DEFAULT_SYMBOL_COLUMNS


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "directory_lines")


def _parsed(spark: SparkSession, tables_dir: str, check: bool = True) -> DataFrame:
    lines = _lines(spark, tables_dir)
    parsed = directory.scan_directory(lines)
    if check:
        counts = directory.require_data(directory.data_line_counts(parsed, lines))
        log.info("directory data lines per file: %s", counts)
    return parsed


def directory_data_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file, rows``: data lines per directory file (header, footer and
    empty lines excluded)."""
    lines = _lines(spark, tables_dir)
    return directory.data_line_counts(directory.scan_directory(lines), lines)


def scan_symbol_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file, line_no, fields``: each data line keyed by its own file's
    header names."""
    return _parsed(spark, tables_dir)


def drop_directory_footer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory lines without the file-creation footers, unchanged."""
    return directory.drop_footer(_lines(spark, tables_dir))


def union_directories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both files' data lines with the named header fields as columns."""
    return directory.union_directories(_parsed(spark, tables_dir))


def filter_equity_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file, line_no, symbol`` (raw 'Symbol') of rows not flagged as a
    fund, a test issue or managed-fund shares."""
    kept = directory.filter_equity_issues(_parsed(spark, tables_dir))
    return kept.select("file", "line_no", directory.raw_symbol(("Symbol",)).alias("symbol"))


def normalize_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file, line_no, raw, normalized`` for every line with a symbol."""
    rows = union_directories(spark, tables_dir).where(F.col("symbol").isNotNull())
    return rows.select("file", "line_no", F.col("symbol").alias("raw"), normalized(F.col("symbol")).alias("normalized"))


def filter_symbol_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file, line_no, symbol``: equity rows whose normalized symbol is one
    to five Unicode letters."""
    rows = filter_equity_issues(spark, tables_dir).where(F.col("symbol").isNotNull())
    out = rows.select("file", "line_no", normalized(F.col("symbol")).alias("symbol"))
    return out.where(is_symbol_shape(F.col("symbol")))


def symbol_universe(
    spark: SparkSession, tables_dir: str, symbol_columns: Sequence[str] = DEFAULT_SYMBOL_COLUMNS
) -> DataFrame:
    """The distinct valid symbols of all directory files (unordered)."""
    return directory.distinct_symbols(directory.valid_symbols(_parsed(spark, tables_dir), symbol_columns))


def listed_symbols(spark: SparkSession, tables_dir: str, symbol_columns: Sequence[str] = DEFAULT_SYMBOL_COLUMNS) -> DataFrame:
    """The symbol universe, written once.  Spark then knows its size before it
    plans a join: a small one is broadcast, and mentions stay where they are."""
    return persist(spark, symbol_universe(spark, tables_dir, symbol_columns), output_dir(spark, "listed"), "symbols")


def distinct_symbols(
    spark: SparkSession, tables_dir: str, symbol_columns: Sequence[str] = DEFAULT_SYMBOL_COLUMNS
) -> DataFrame:
    return symbol_universe(spark, tables_dir, symbol_columns)


def sort_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``symbol, rank``: 1-based position in code-point order."""
    return directory.rank_symbols(symbol_universe(spark, tables_dir))


def _write_universe(spark, tables_dir, symbol_columns, path) -> str:
    path = path or f"{output_dir(spark, 'symbols')}/symbols.csv"
    written = files.write_symbol_csv(symbol_universe(spark, tables_dir, symbol_columns), path)
    log.info("symbols written to %s: %d", path, written)
    return path


def build_symbol_universe(
    spark: SparkSession,
    tables_dir: str,
    symbol_columns: Sequence[str] = DEFAULT_SYMBOL_COLUMNS,
    path: str | None = None,
) -> DataFrame:
    """Write the sorted symbol file to ``path``, replacing an earlier one, and
    return the symbols in code-point order."""
    lines = write_symbol_csv(spark, tables_dir, symbol_columns, path)
    return lines.where(F.col("line_no") > 1).orderBy("line_no").select(F.col("line").alias("symbol"))


def write_symbol_csv(
    spark: SparkSession,
    tables_dir: str,
    symbol_columns: Sequence[str] = DEFAULT_SYMBOL_COLUMNS,
    path: str | None = None,
) -> DataFrame:
    """``line_no, line``: the lines of the written symbol file."""
    return files.read_symbol_csv_lines(spark, _write_universe(spark, tables_dir, symbol_columns, path))
