"""Tables that a stream keeps up to date: cut into time slices, replaced slice by slice.

Each micro-batch writes the slices it touches as a new version and then commits
it with one marker file. Readers take, for each slice, the newest committed
version, so they see a micro-batch entirely or not at all. A micro-batch that
runs again after its commit changes nothing. Versions replaced twice are
removed, so storage follows the table and not the number of micro-batches; only
what one run wrote is removed by it, so each restart may leave older versions.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def time_slice(ts: Column, minutes: int) -> Column:
    """The number of the slice of ``minutes`` that holds a timestamp."""
    return F.floor(F.unix_millis(ts) / (60_000 * minutes))


class SliceTable:
    """A folder with one table; rows carry their slice in a column ``slice``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema
        self._made: dict[object, list[str]] = defaultdict(list)
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._files = self._hadoop.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _found(self, pattern: str) -> list[str]:
        return [str(s.getPath()) for s in self._files.globStatus(self._hadoop.Path(f"{self.path}/{pattern}")) or []]

    def committed(self, version: int) -> bool:
        """Whether a version is complete."""
        return bool(self._found(f"commits/{version}"))

    def read(self, slices: list[int] | None = None) -> DataFrame:
        """The newest committed rows of all slices, or of some."""
        last = max((int(p.rsplit("/", 1)[1]) for p in self._found("commits/*")), default=-1)
        newest: dict[int, tuple[int, str]] = {}
        for folder in self._found("rows/version=*/slice=*"):
            version, at = (int(part.split("=")[1]) for part in folder.rsplit("/", 2)[1:])
            if version <= last and (slices is None or at in slices):
                newest[at] = max(newest.get(at, (-1, "")), (version, folder))
        folders = [folder for _, folder in newest.values()]
        reader = self.spark.read.schema(f"{self.schema}, slice long, version long").option("basePath", f"{self.path}/rows")
        rows = reader.parquet(*folders) if folders else self.spark.createDataFrame([], f"{self.schema}, slice long, version long")
        return rows.drop("version")

    def replace(self, rows: DataFrame, version: int) -> None:
        """Commit the full new content of every slice that ``rows`` holds."""
        if self.committed(version):
            return
        rows.write.mode("overwrite").partitionBy("slice").parquet(f"{self.path}/rows/version={version}")
        marker = f"{self.path}/commits/{version}"
        self._files.create(self._hadoop.Path(marker)).close()
        self._outdated("commits", marker)
        for folder in self._found(f"rows/version={version}/slice=*"):
            self._outdated(folder.rsplit("/", 1)[1], folder)

    def _outdated(self, name: str, newest: str) -> None:
        """Remove the one before the last; readers may still be at the last."""
        made = self._made[name]
        made.append(newest)
        if len(made) > 2:
            self._files.delete(self._hadoop.Path(made.pop(0)), True)
