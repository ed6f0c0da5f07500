"""Session helpers: keep rows that several jobs read, and make this package importable on executors."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import registry_lake
from registry_lake.session import new_run_dir, shared_root

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shipped: set[str] = set()


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Jobs started inside delete their shuffle files as soon as they end."""
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the cluster's shared checkpoint folder.

    Later jobs read the stored rows, also after executors are lost. The shuffle
    files that led to them are freed at once.
    """
    shared_root(df.sparkSession)
    with freed_shuffles(df.sparkSession):
        return df.select("*").checkpoint()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application.

    Functions that run there import it, and a cluster need not have it installed.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    root = Path(registry_lake.__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="registry-lake-")) / "registry_lake_code.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted(root.rglob("*.py")):
            out.write(file, Path(root.name) / file.relative_to(root))
    sc.addPyFile(str(archive))
    _shipped.add(sc.applicationId)


class Scratch:
    """Tables that one job writes and reads again, as Parquet in a folder of its own.

    The folder lies in the cluster's shared checkpoint folder, so tables outlive lost
    executors. ``remove`` deletes it, or one of its tables, once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, job: str, **options: str):
        self.spark, self.root, self._options = spark, new_run_dir(spark, job), options

    def write(self, df: DataFrame, name: str, by: str | None = None, **options: str) -> DataFrame:
        writer = df.write.options(**self._options, **options)
        writer = writer if by is None else writer.partitionBy(by)
        with freed_shuffles(self.spark):
            writer.parquet(f"{self.root}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def remove(self, name: str = "") -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}" if name else self.root)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
