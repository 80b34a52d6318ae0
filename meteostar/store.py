"""A table store: one Parquet dataset per table under a root folder that the caller names.

Whole-table writes go to a new version folder, so a table can be rewritten from data read out of its
own previous version; readers take the newest complete version. Fact tables are partitioned by day,
and replacing days rewrites only those days' folders. Nothing is deleted: old versions stay until the
operator of the store removes them.

A store can start from tables that lie elsewhere (`attach`). They are read in place and never written:
a store holds only what has changed since, a new version of a table or the days replaced in it.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^v(\d{6})$")


def _replaced(name: str) -> str:
    """Where the replaced days of an attached table are kept."""
    return f"{name}_replaced_days"


class Store:
    """Tables under `root` (a folder on a file system all executors can reach)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.given: dict[str, tuple[DataFrame, str | None]] = {}

    def attach(self, name: str, table: DataFrame, day_col: str | None = None) -> None:
        """Start the table from rows kept elsewhere; with day_col, single days of it can be replaced."""
        self.given[name] = (table, day_col)

    # Paths ------------------------------------------------------------------------------------
    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def _versions(self, name: str) -> list[int]:
        fs, jvm = self._fs()
        base = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        if not fs.exists(base):
            return []
        out = []
        for status in fs.listStatus(base):
            m = _VERSION.match(status.getPath().getName())
            if m and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{status.getPath()}/_SUCCESS")):
                out.append(int(m.group(1)))
        return sorted(out)

    def path(self, name: str) -> str | None:
        versions = self._versions(name)
        return f"{self.root}/{name}/v{versions[-1]:06d}" if versions else None

    def exists(self, name: str) -> bool:
        return name in self.given or self.path(name) is not None

    def _held_days(self, name: str, day_col: str) -> list[str]:
        """The days that the table has folders for."""
        fs, jvm = self._fs()
        folders = [f.getPath().getName() for f in fs.listStatus(jvm.org.apache.hadoop.fs.Path(self.path(name)))]
        return [f.split("=", 1)[1] for f in folders if f.startswith(f"{day_col}=")]

    # Reads and writes -------------------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        path = self.path(name)
        if path is not None:
            return self.spark.read.parquet(path)
        if name not in self.given:
            raise FileNotFoundError(f"table {name} not in store {self.root}")
        table, day_col = self.given[name]
        days = self._held_days(_replaced(name), day_col) if self.path(_replaced(name)) else []
        if not days:
            return table
        of_store = F.col(day_col).isin([F.lit(d).cast(table.schema[day_col].dataType) for d in days])
        return table.where(~F.coalesce(of_store, F.lit(False))).unionByName(
            self.spark.read.parquet(self.path(_replaced(name))).select(*table.columns))

    def read_or(self, name: str, empty_ddl: str) -> DataFrame:
        return self.read(name) if self.exists(name) else self.spark.createDataFrame([], empty_ddl)

    def write(self, name: str, df: DataFrame, partition_by: str | None = None) -> int:
        """Write df as the next version of the table; returns the rows written, counted by the write."""
        versions = self._versions(name)
        path = f"{self.root}/{name}/v{(versions[-1] + 1) if versions else 1:06d}"
        seen = Observation(f"write_{name}")
        writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        return int(seen.get.get("rows", 0))

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to the newest version of the table (creating the table when absent)."""
        path = self.path(name)
        if path is None:
            self.write(name, self.read(name).unionByName(df) if name in self.given else df)
        else:
            df.write.mode("append").parquet(path)

    def replace_days(self, name: str, rows: DataFrame, days: list[dt.date] | None, day_col: str) -> None:
        """Overwrite only the given day folders of a day-partitioned table with rows of those days.

        Without days, those that the rows have are replaced. Days without rows get an empty file, so a replaced day can end up empty. The rows must not be
        read from the same folders (checkpoint them first when they are).
        """
        if name in self.given and self.path(name) is None:
            name = _replaced(name)
        path = self.path(name)
        if path is None:
            self.write(name, rows, partition_by=day_col)
            path = self.path(name)
        else:
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(day_col).parquet(path))
        if days is None:
            return
        present = {r[0] for r in rows.select(day_col).distinct().collect()}
        empty = rows.limit(0).drop(day_col)
        for day in days:
            if day not in present:
                value = day.isoformat() if isinstance(day, dt.date) else str(day)
                empty.write.mode("overwrite").parquet(f"{path}/{day_col}={value}")
