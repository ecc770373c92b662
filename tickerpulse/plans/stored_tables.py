"""Stored tables that jobs take up where an earlier run left them.

Below one root folder every table is a set of Parquet folders, and a *version*
says which of them are current::

    root/tables/<name>/<id>    one written state of a table
    root/versions/<n>          name and folder of every table as of version n

A job writes the tables it changes and then commits them together.  Until
its version is complete, readers see the previous one; a stopped job leaves
nothing but folders that no version names.  Tables that a job doesn't write
keep their folder, so a commit never copies them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tickerpulse import storage
from tickerpulse.operators.ingest import IngestTables

_VERSION = "name string, path string"


class StoredTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, str] = {}

    def _versions(self) -> list[int]:
        return sorted(int(n) for n in storage.list_dirs(self.spark, f"{self.root}/versions") if n.isdigit())

    def version(self) -> int | None:
        """The newest complete version; None before the first commit."""
        complete = [n for n in self._versions() if storage.is_complete(self.spark, f"{self.root}/versions/{n}")]
        return complete[-1] if complete else None

    def paths(self, version: int | None = None) -> dict[str, str]:
        """Folder by table name, as of ``version`` (default: the newest)."""
        version = self.version() if version is None else version
        if version is None:
            return {}
        rows = self.spark.read.schema(_VERSION).parquet(f"{self.root}/versions/{version}").collect()
        return {row["name"]: row["path"] for row in rows}

    def read(self, name: str) -> DataFrame | None:
        """The current state of a table, or what this job has written for it."""
        path = self._written.get(name) or self.paths().get(name)
        return storage.read_table(self.spark, path) if path else None

    def new_folder(self, name: str) -> str:
        return f"{self.root}/tables/{name}/{uuid.uuid4().hex}"

    def put(self, name: str, df: DataFrame) -> int:
        """Write the next state of a table; it becomes current at the next commit."""
        path = self.new_folder(name)
        rows = storage.write_table(df, path)
        self._written[name] = path
        return rows

    def adopt(self, name: str, path: str) -> None:
        """Take an already written folder as the next state of a table."""
        self._written[name] = path

    def commit(self) -> int:
        """Make everything written since the last commit current, all at once.

        Of two jobs that commit the same version, the second fails."""
        version = max(self._versions(), default=0) + 1
        rows = sorted({**self.paths(), **self._written}.items())
        record = self.spark.createDataFrame(rows, _VERSION).coalesce(1)
        record.write.mode("errorifexists").parquet(f"{self.root}/versions/{version}")
        self._written = {}
        return version

    def ingest_tables(self) -> IngestTables | None:
        """The stored items and dimensions; None when nothing was ingested yet."""
        if self.read("posts") is None:
            return None
        return IngestTables(*[self.read(name) for name in ("posts", "comments", "authors", "communities", "tickers")])
