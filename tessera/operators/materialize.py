"""Cutting lineage by writing an intermediate table to the shared folder."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tessera.session import work_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession):
    """Within the block each query's shuffle files are removed as soon as it ends.

    Otherwise they stay on the executors' disks until the driver happens to
    collect garbage, and the shuffles of a job with many steps add up.  A
    choice made in the session is left alone.
    """
    if spark.conf.get(SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP)


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    Later stages then read stable files: a lost executor cannot make a
    non-deterministic stage (sampling, random tie-breaks, ids) recompute
    differently, and the plan that follows starts from a short lineage.  What
    was shuffled for it is not needed again and removed.
    """
    return _written(df, work_dir(df.sparkSession, job))


def _written(df: DataFrame, path: str) -> DataFrame:
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class Steps:
    """Intermediate tables of one job that can go as soon as later ones stand in for them."""

    def __init__(self):
        self._folders: list[tuple[DataFrame, str]] = []

    def write(self, df: DataFrame, job: str) -> DataFrame:
        """As :func:`materialize`, but the table can be given to :meth:`remove`."""
        path = work_dir(df.sparkSession, job)
        table = _written(df, path)
        self._folders.append((table, path))
        return table

    def remove(self, table: DataFrame) -> None:
        """Delete the files of ``table`` if :meth:`write` made them; nothing may read it any more."""
        for made, path in self._folders:
            if made is table:
                context = table.sparkSession.sparkContext
                folder = context._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
        self._folders = [step for step in self._folders if step[0] is not table]


@contextmanager
def persisted(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Keep ``df`` cached for the actions inside the block, then free it.

    For a result read by several actions in a row (fit, then evaluate);
    blocks that are dropped by a lost executor are recomputed from lineage.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def newest_partition(df: DataFrame, column: str) -> int | None:
    """The largest integer ``column=<n>`` folder value among ``df``'s input files.

    Read from the file listing the scan already holds, so no job runs and no
    row is read.  ``None`` when there is no such folder.
    """
    found = None
    prefix = f"{column}="
    for path in df.inputFiles():
        for part in path.split("/"):
            if part.startswith(prefix):
                try:
                    value = int(part[len(prefix):])
                except ValueError:
                    continue
                found = value if found is None else max(found, value)
    return found
