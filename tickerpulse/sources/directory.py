"""Directory files in, symbol CSV out.

``read_directory_files`` lands raw exchange directory files as
``directory_lines`` rows (one per line, with its 1-based number); invalid
UTF-8 is replaced, as the text reader does.  ``write_symbol_csv`` writes the
symbol universe as a one-column CSV with header ``symbol`` and CR LF line
ends.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickerpulse import storage

CSV_HEADER = "symbol"
CSV_LINE_END = "\r\n"


def read_directory_files(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """``line_id, file, line_no, line`` from ``{file name: path}``.

    Each file is read whole (directories are small reference files) and
    split into numbered lines; the whole text is stripped first, as a
    download of it would be.
    """
    frames = []
    for name, path in files.items():
        text = spark.read.text(path, wholetext=True)
        frames.append(
            text.select(
                F.lit(name).alias("file"),
                F.posexplode(F.split(F.regexp_replace(F.col("value"), r"^\s+|\s+$", ""), r"\r\n|\n|\r", -1)).alias(
                    "pos", "line"
                ),
            ).select("file", (F.col("pos") + 1).cast("long").alias("line_no"), "line")
        )
    lines = frames[0]
    for f in frames[1:]:
        lines = lines.unionByName(f)
    return lines.select(
        F.xxhash64("file", "line_no").alias("line_id"), "file", "line_no", "line"
    )


def write_symbol_csv(symbols: DataFrame, path: str) -> int:
    """Write the sorted one-column CSV as the single file ``path``, replacing
    an earlier one entirely, and return how many symbols it has.

    The new file is complete before it takes the earlier one's place, so
    readers see one or the other.  Lines are unquoted (symbols are letters
    only) and end in CR LF.  The universe of listed symbols is small
    reference data, so one task can write it."""
    spark = symbols.sparkSession
    written = Observation()
    header = spark.createDataFrame([(0, CSV_HEADER)], "_part int, value string")
    body = symbols.observe(written, F.count(F.lit(1)).alias("symbols")).select(F.lit(1).alias("_part"), F.col("symbol").alias("value"))
    parts = f"{path}.{uuid.uuid4().hex}"
    (
        header.unionByName(body)
        .repartition(1)
        .sortWithinPartitions("_part", "value")
        .select("value")
        .write.mode("errorifexists")
        .option("lineSep", CSV_LINE_END)
        .text(parts)
    )
    storage.move_part_file(spark, parts, path)
    return int(written.get.get("symbols", 0))


def read_symbol_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, line`` of a written symbol file, line ends removed."""
    raw = spark.read.text(path, wholetext=True)
    parts = raw.select(F.posexplode(F.split(F.col("value"), CSV_LINE_END, -1)).alias("pos", "line"))
    return parts.where(~((F.col("line") == "") & (F.col("pos") > 0))).select(
        (F.col("pos") + 1).cast("long").alias("line_no"), "line"
    )
