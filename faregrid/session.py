"""Session-level helpers: the shared work folder and the day of a search."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Day numbers (days since 1970-01-01) of 0001-01-01 and 9999-12-31, the span of a four-digit year.
FIRST_DAY_NUMBER = -719162
LAST_DAY_NUMBER = 2932896
SECONDS_PER_DAY = 86400
#: The day under which rows with an impossible time are stored.
OUTLIER_DAY = "9999-12-31"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables and stream checkpoints.

    It is the folder named by ``spark.checkpoint.dir``; every executor can read it, so written
    tables and checkpoints survive the loss of any executor. A local session without the setting
    gets a new temporary folder; on a cluster the setting is required.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder and not context.getCheckpointDir():
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="faregrid-"))
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return (folder or context.getCheckpointDir()).rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/faregrid/{purpose}-{uuid.uuid4().hex[:12]}"


def written(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written as a table under the shared folder and read again.

    This cuts the lineage: later steps neither repeat the work nor depend on an executor that
    may be lost.
    """
    path = fresh_dir(rows.sparkSession, purpose)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like :func:`written` whose tables are removed at the end.

    For steps whose result is stored elsewhere by then.
    """
    folders: list[str] = []

    def keep(rows: DataFrame, purpose: str) -> DataFrame:
        folders.append(fresh_dir(spark, purpose))
        rows.write.option("compression", "zstd").parquet(folders[-1])
        return spark.read.schema(rows.schema).parquet(folders[-1])

    try:
        yield keep
    finally:
        for folder in folders:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-supported store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def search_day(unix_time: Column) -> Column:
    """The UTC calendar day of epoch seconds, as a ``yyyy-MM-dd`` string.

    Computed from the day number, so it does not depend on the session time zone. Times outside
    years 1 to 9999, such as milliseconds, all get ``OUTLIER_DAY``: such rows are kept, in one
    partition.
    """
    day_number = F.floor(unix_time / F.lit(SECONDS_PER_DAY))
    plausible = day_number.between(F.lit(FIRST_DAY_NUMBER), F.lit(LAST_DAY_NUMBER))
    day = F.date_from_unix_date(F.when(plausible, day_number).cast("int")).cast("string")
    return F.when(unix_time.isNotNull(), F.coalesce(day, F.lit(OUTLIER_DAY)))


def day_start_seconds(day: Column) -> Column:
    """Epoch second at which a ``yyyy-MM-dd`` UTC day begins."""
    return F.unix_date(F.to_date(day, "yyyy-MM-dd")).cast("long") * F.lit(SECONDS_PER_DAY)
