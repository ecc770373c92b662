"""Writing stored tables as Parquet folders.

Plain Parquet has no in-place MERGE, and overwriting a folder that the same
plan reads deletes the data before it is read.  Every write therefore goes
to a new folder (a version); the keyed merges are pure functions from the
current version to the next.  Writing also cuts the lineage, so a lost
executor recomputes from the last written version, not from the raw feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` to a new Parquet folder and return the rows written.

    The count is observed while writing, so it costs no second pass.
    """
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get.get("rows", 0))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hadoop_path) if s.isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table folder was written to the end.  Spark creates the
    folder first and its success mark last, so a stopped write has none."""
    return path_exists(spark, f"{path}/_SUCCESS")


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile())


def publish_in_order(spark: SparkSession, source: str, target: str) -> None:
    """Move the part files of ``source``, which this run wrote, into the folder
    ``target`` one by one, in the order of their names.

    Each file appears whole or not at all, so a stop leaves the first ones moved."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path(target))
    names = sorted(s.getPath().getName() for s in fs.listStatus(hadoop_path(source)))
    for name in names:
        if name.startswith("part-") and not fs.rename(hadoop_path(f"{source}/{name}"), hadoop_path(f"{target}/{name}")):
            raise OSError(f"cannot move {name} from {source} to {target}")


def move_part_file(spark: SparkSession, folder: str, path: str) -> None:
    """Put the only part file of ``folder``, which this run wrote, in the place
    of ``path`` in one step, and drop what is left of the folder."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop.fs
    source, target = hadoop.Path(folder), hadoop.Path(path)
    fs = source.getFileSystem(conf)
    part = next(s.getPath() for s in fs.listStatus(source) if s.getPath().getName().startswith("part-"))
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(source.toUri(), conf).rename(part, fs.makeQualified(target), overwrite)
    fs.delete(source, True)
