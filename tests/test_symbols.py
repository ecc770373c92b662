"""The symbol universe from two directory files with different headers."""

import pytest
from compare import write_tables

from tickerpulse.jobs import symbols
from tickerpulse.operators.directory import EmptyDirectoryError
from tickerpulse.sources.directory import write_symbol_csv

# Invented directory files: dirty rows of every kind the parser must handle.
NASDAQ = """Symbol|Security Name|Test Issue|ETF|NextShares
AAPL|Plain|N|N|N
 msft |Padded and lower case|N|N|N
BRK.A|Class A|N|N|N
BRK-B|Class B, same root|N|N|N
NA|Must not be read as null|N|N|N
GME|Short row
TSLA|Untrimmed flag is kept|N| Y|N
QQQ|Fund|N|y|N
ZTEST|Test issue|Y|N|N
NXT|Managed fund|N|N|Y
ABR$D|Dollar is no separator|N|N|N
AB .W|Space survives the cut|N|N|N
TOOLNG|Six letters|N|N|N
.A|Empty root|N|N|N
File Creation Time: 0101202400:00||||"""

OTHER = """ACT Symbol|Security Name|ETF|Test Issue
IBM|Plain|N|N
SPY|Fund|Y|N
File Creation Time: 0101202400:00|||"""


def _lines(files):
    rows = []
    for f, (name, text) in enumerate(files):
        for i, line in enumerate(text.split("\n"), start=1):
            rows.append(((f + 1) * 1000 + i, name, i, line))
    return rows


@pytest.fixture()
def directories(spark, tmp_path):
    return write_tables(spark, tmp_path / "dirs", {"directory_lines": _lines([("nasdaqlisted", NASDAQ), ("otherlisted", OTHER)])})


def test_universe(spark, directories):
    got = [r["symbol"] for r in symbols.build_symbol_universe(spark, directories).collect()]
    assert got == ["AAPL", "BRK", "GME", "MSFT", "NA", "TSLA"]


def test_second_symbol_column(spark, directories):
    got = sorted(r["symbol"] for r in symbols.symbol_universe(spark, directories, ("Symbol", "ACT Symbol")).collect())
    assert got == ["AAPL", "BRK", "GME", "IBM", "MSFT", "NA", "TSLA"]


def test_written_file_round_trip(spark, directories):
    lines = [r["line"] for r in symbols.write_symbol_csv(spark, directories).orderBy("line_no").collect()]
    assert lines == ["symbol", "AAPL", "BRK", "GME", "MSFT", "NA", "TSLA"]


def test_written_file_replaces_an_earlier_one(spark, directories, tmp_path):
    path = tmp_path / "symbols.csv"
    path.write_text("an earlier, longer file\n" * 100)
    (tmp_path / "other.txt").write_text("stays")
    symbols.write_symbol_csv(spark, directories, path=str(path))
    assert path.read_bytes() == b"symbol\r\nAAPL\r\nBRK\r\nGME\r\nMSFT\r\nNA\r\nTSLA\r\n"
    assert write_symbol_csv(spark.createDataFrame([("B",), ("A",)], "symbol string"), str(path)) == 2
    assert path.read_bytes() == b"symbol\r\nA\r\nB\r\n"
    assert sorted(p.name for p in tmp_path.iterdir() if not p.name.startswith(".")) == ["dirs", "other.txt", "symbols.csv"]


def test_normalization_keeps_space_before_cut(spark, directories):
    rows = {r["raw"]: r["normalized"] for r in symbols.normalize_symbol(spark, directories).collect()}
    assert rows["AB .W"] == "AB " and rows[" msft "] == "MSFT" and rows["ABR$D"] == "ABR$D" and rows[".A"] == ""


def test_header_only_file_is_an_error(spark, tmp_path):
    folder = write_tables(spark, tmp_path / "empty", {"directory_lines": _lines([("nasdaqlisted", NASDAQ), ("otherlisted", "ACT Symbol|ETF")])})
    with pytest.raises(EmptyDirectoryError):
        symbols.build_symbol_universe(spark, folder)
