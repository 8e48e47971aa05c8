"""Tables that are replaced as a whole while others read them.

Every version has a folder of its own and counts only once its mark is
written, a single small file that appears at once.  So a reader finds the old
version or the new one, never part of either, and a failed write changes nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

KEPT = 3  # versions that stay for readers that have already begun


def published(spark: SparkSession, folder: str) -> int:
    """The number of the newest complete version under ``folder``; -1 if there is none."""
    try:
        marks = spark.read.option("ignoreMissingFiles", True).parquet(f"{folder}/published")
    except AnalysisException:
        return -1
    newest = marks.agg(F.max("version")).first()[0]
    return -1 if newest is None else newest


def publish(spark: SparkSession, folder: str, version: int) -> None:
    """Make ``version`` the one that readers find."""
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{folder}/published/version={version}")


class VersionedTable:
    """A table under ``folder``, replaced by ``replace`` and read by ``read``.

    Versions that this object wrote are removed when ``KEPT`` newer ones exist;
    those of earlier runs stay.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.written = spark, folder.rstrip("/"), []

    def replace(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as ``version``; one that is already complete stays as it is, so a repeated write is harmless."""
        if version <= published(self.spark, self.folder):
            return
        df.write.mode("overwrite").parquet(f"{self.folder}/data/version={version}")
        publish(self.spark, self.folder, version)
        self.written.append(version)
        while len(self.written) > KEPT:
            old = self.written.pop(0)
            self._remove(f"{self.folder}/published/version={old}")
            self._remove(f"{self.folder}/data/version={old}")

    def read(self) -> DataFrame | None:
        """The newest complete version; None if there is none."""
        version = published(self.spark, self.folder)
        return None if version < 0 else self.spark.read.parquet(f"{self.folder}/data/version={version}")

    def _remove(self, path: str) -> None:
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
