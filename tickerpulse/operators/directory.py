"""Exchange symbol directories to the universe of listed equity symbols.

A directory file is pipe-delimited text whose first line is its header; the
two public directories have different headers ('Symbol' vs 'ACT Symbol',
different column order), so each file is parsed against its own header and
columns are bound by name, never by position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.symbols import is_symbol_shape, normalize_symbol

FOOTER_PREFIX = "File Creation Time:"

#: Header names read by name, and the column each becomes.
NAMED_FIELDS = {
    "Symbol": "symbol",
    "ACT Symbol": "act_symbol",
    "ETF": "etf",
    "Test Issue": "test_issue",
    "NextShares": "nextshares",
}

#: Flags that mark a fund, a test issue or managed-fund shares.
EXCLUSION_FLAGS = ("ETF", "Test Issue", "NextShares")

DEFAULT_SYMBOL_COLUMNS = ("Symbol",)


class EmptyDirectoryError(ValueError):
    """A directory file has a header but no data lines."""


def drop_footer(lines: DataFrame) -> DataFrame:
    """All lines except 'File Creation Time:' footers, wherever they are."""
    return lines.where(~F.coalesce(F.col("line").startswith(FOOTER_PREFIX), F.lit(False)))


def _split(line: Column) -> Column:
    return F.split(line, r"\|", -1)


def _last_wins_map(names: Column, values: Column) -> Column:
    """Map of header name to value; for a repeated name the later field
    wins, as a dict built left to right would have it."""
    n = F.least(F.size(names), F.size(values))
    names = F.slice(names, 1, n)
    values = F.slice(values, 1, n)
    pairs = F.arrays_zip(names.alias("k"), values.alias("v"))
    unique = F.filter(
        pairs,
        lambda e, i: ~F.exists(F.slice(names, i + 2, F.greatest(n - i - 1, F.lit(0))), lambda x: x == e["k"]),
    )
    return F.map_from_entries(unique)


def scan_directory(lines: DataFrame) -> DataFrame:
    """``file, line_no, fields``: one row per data line, ``fields`` mapping
    the file's own header names to the line's values (all text, unchanged;
    a short line lacks its trailing fields).

    Footer and empty lines are not data.  Each file's header is one row, so
    the join to the data lines moves only that small side.
    """
    kept = drop_footer(lines).where(F.col("line") != F.lit(""))
    headers = kept.where(F.col("line_no") == 1).select("file", _split(F.col("line")).alias("_names"))
    data = kept.where(F.col("line_no") > 1)
    return data.join(headers, "file").select(
        "file", "line_no", _last_wins_map(F.col("_names"), _split(F.col("line"))).alias("fields")
    )


def data_line_counts(parsed: DataFrame, lines: DataFrame) -> DataFrame:
    """``file, rows``: data lines per file that has a header (0 when none)."""
    files = lines.where(F.col("line_no") == 1).select("file").distinct()
    counts = parsed.groupBy("file").agg(F.count(F.lit(1)).alias("rows"))
    return files.join(counts, "file", "left").select("file", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def require_data(counts: DataFrame) -> dict[str, int]:
    """Raise :class:`EmptyDirectoryError` when a file has no data lines.

    ``counts`` has one row per file, so only that summary reaches the driver.
    """
    summary = {r["file"]: int(r["rows"]) for r in counts.collect()}
    empty = sorted(f for f, n in summary.items() if n == 0)
    if empty:
        raise EmptyDirectoryError(f"directory file(s) with a header and no data rows: {', '.join(empty)}")
    return summary


def union_directories(parsed: DataFrame) -> DataFrame:
    """The named header fields as columns, NULL where a file lacks them."""
    return parsed.select(
        "file",
        "line_no",
        *[F.try_element_at(F.col("fields"), F.lit(name)).alias(col) for name, col in NAMED_FIELDS.items()],
    )


def _flagged(value: Column) -> Column:
    return F.coalesce(F.upper(value) == F.lit("Y"), F.lit(False))


def filter_equity_issues(parsed: DataFrame) -> DataFrame:
    """Drop rows flagged 'Y' (upper-cased, not trimmed) as a fund, a test
    issue or managed-fund shares; absent or empty flags mean 'N'."""
    flagged = F.lit(False)
    for name in EXCLUSION_FLAGS:
        flagged = flagged | _flagged(F.try_element_at(F.col("fields"), F.lit(name)))
    return parsed.where(~flagged)


def raw_symbol(symbol_columns: Sequence[str] = DEFAULT_SYMBOL_COLUMNS) -> Column:
    """The symbol value of a parsed row: the first listed column it has."""
    return F.coalesce(*[F.try_element_at(F.col("fields"), F.lit(c)) for c in symbol_columns], F.lit(None).cast("string"))


def valid_symbols(parsed: DataFrame, symbol_columns: Sequence[str] = DEFAULT_SYMBOL_COLUMNS) -> DataFrame:
    """``file, line_no, symbol``: normalized symbols of equity rows that
    are one to five Unicode letters."""
    equities = filter_equity_issues(parsed).select("file", "line_no", raw_symbol(symbol_columns).alias("raw"))
    normalized = equities.where(F.col("raw").isNotNull()).select(
        "file", "line_no", normalize_symbol(F.col("raw")).alias("symbol")
    )
    return normalized.where(is_symbol_shape(F.col("symbol")))


def distinct_symbols(symbols: DataFrame) -> DataFrame:
    return symbols.select("symbol").distinct()


def rank_symbols(symbols: DataFrame) -> DataFrame:
    """``symbol, rank``: 1-based position in code-point order.

    Spark's string order is UTF-8 byte order, which is code-point order.
    Symbols are ranked within their first two characters, and each of these
    groups starts after the symbols of the groups before it.  Only the groups'
    sizes meet in one task."""
    start = F.substring("symbol", 1, 2).alias("start")
    rows = symbols.select("symbol", start)
    before = Window.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("start").count().select("start", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("start").orderBy("symbol"))
    return rows.withColumn("within", within).join(offsets, "start").select(
        "symbol", (F.col("offset") + F.col("within")).cast("long").alias("rank")
    )
