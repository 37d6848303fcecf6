"""Staging tables on shared storage: loads that become visible all at once, and checked replaces.

A table that is loaded by day keeps the files of all whole loads under ``load=done``, one folder for each day. Their names
begin with the id of their load, and nothing changes them later, so any reader of Parquet finds the same rows there however many
loads brought them. A load counts from the moment its entry, one small file, is added to the table's log.
So a reader sees the state before or after a load and never a part of it, also when the load is stopped
or runs beside the reader. Days that a later load replaced stay on storage, unseen.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from loadcurve.sources.tables import stored


def read_staged(spark: SparkSession, path: str) -> DataFrame | None:
    """The staged Parquet table at ``path``, or None when nothing was staged yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def add_load(df: DataFrame, path: str, day: str, key: Sequence[str], what: str = "staged table", extended: DataFrame | None = None) -> None:
    """Write ``df`` to the table at ``path`` as one load, partitioned by ``day``, and make it visible once it is whole.

    The load takes the place of the days it has rows for, except those in ``extended`` (a column ``day``), which keep their
    rows and get these too. All other days stay. Where two rows of the load share the key it fails and stays unseen.
    """
    load, spark = uuid.uuid4().hex[:12], df.sparkSession
    # Any reader passes over folders with such a name.
    new = f"{path}/_{load}"
    df.hint("rebalance", day).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy(day).parquet(new)
    written = spark.read.schema(df.schema).parquet(new)
    assert_unique(written, key, what)
    days = written.groupBy(day).agg(F.count(F.lit(1)).alias("n_rows"))
    if extended is None:
        days = days.withColumn("extends", F.lit(False))
    else:
        days = days.join(extended.select(day).distinct().withColumn("extends", F.lit(True)), day, "left").fillna(False, ["extends"])
    days = stored(days.coalesce(1), "loaded-days")
    _place_files(spark, new, path, load)
    entry = days.withColumns({"load": F.lit(load), "loaded_at": F.current_timestamp()})
    entry.coalesce(1).write.mode("append").parquet(f"{path}/_loads")


def _place_files(spark: SparkSession, new: str, path: str, load: str) -> None:
    """Move the files of the load written to ``new`` to their days in the table at ``path``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path
    source = folder(new)
    fs = source.getFileSystem(spark._jsc.hadoopConfiguration())
    for written in [status.getPath() for status in fs.listStatus(source)]:
        day = folder(f"{path}/load=done", written.getName())
        fs.mkdirs(day)
        for file in [status.getPath() for status in fs.listStatus(written)]:
            if not fs.rename(file, folder(day, f"{load}-{file.getName()}")):
                raise OSError(f"{file} could not be moved to {day}")
        # Both folders are empty by now.
        fs.delete(written, False)
    fs.delete(source, False)


def loaded_rows(spark: SparkSession, path: str, day: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Rows of the finished loads at ``path`` that no later one replaced, or None when there are none.

    A day of which files are missing or damaged, so that its rows differ in number from those loaded, is passed over whole.
    """
    log = read_staged(spark, f"{path}/_loads")
    if log is None:
        return None
    fields = T.StructType([*schema.fields, T.StructField("load", T.StringType())]) if schema else None
    staged = (spark.read.schema(fields) if fields else spark.read).parquet(path)
    names = [c for c in (schema.names if schema else staged.columns) if c != "load"]
    # Tables from before may have a folder for each load.
    folder = F.col("load").cast("string")
    staged = staged.withColumn("load", F.when(folder == "done", F.substring_index("_metadata.file_name", "-", 1)).otherwise(folder))
    # One row per day and load: bounded by the calendar.
    since = log.where("NOT extends").groupBy(day).agg(F.max("loaded_at").alias("since"))
    valid = log.join(since, day, "left").where("since IS NULL OR loaded_at >= since").select("load", day, "n_rows")
    found = staged.groupBy("load", day).agg(F.count(F.lit(1)).alias("found"))
    checked = valid.join(found, ["load", day], "left").withColumn("whole", F.coalesce(F.col("found") == F.col("n_rows"), F.lit(False)))
    whole = checked.groupBy(day).agg(F.every("whole").alias("whole"), F.collect_list("load").alias("loads")).where("whole")
    seen = F.broadcast(whole.select(day, F.explode("loads").alias("load")))
    return staged.join(seen, ["load", day], "left_semi").select(*names)


def assert_unique(df: DataFrame, key: Sequence[str], what: str = "table") -> None:
    """Fail when two rows share the key (one aggregate; only a flag reaches the driver)."""
    dup = df.groupBy(*key).count().where(F.col("count") > 1).limit(1).count()
    if dup:
        raise ValueError(f"{what}: key {list(key)} is not unique")


def replace_checked(df: DataFrame, path: str, key: Sequence[str], what: str = "staged table") -> DataFrame:
    """Replace the staged table at ``path`` after checking its key is unique.

    The checked rows are written once (checkpointed before the check, so the
    check and the write read the same data) and the written table is returned.
    """
    df = stored(df, "checked")
    assert_unique(df, key, what)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_days(df: DataFrame, path: str, day: str, key: Sequence[str], what: str = "staged table") -> DataFrame:
    """Replace the days that ``df`` has in the staged table if its key is unique, and return the whole table.

    Other days stay, so a new range adds to the ones staged before and a rerun adds nothing.
    """
    add_load(df, path, day, key, what)
    return loaded_rows(df.sparkSession, path, day, df.schema)
