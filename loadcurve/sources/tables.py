"""Readers for the source tables and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Source tables of the flight-demand warehouse, by the names used in the folder.
SOURCE_TABLES = (
    "booking_legs",
    "booking_scores",
    "schedule_versions",
    "capacity_versions",
    "leg_control",
    "station_pairs",
    "route_groups",
    "coupons",
    "ticket_docs",
    "operated_legs",
    "fare_obs",
    "seat_inventory",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet``.

    The reader is lazy: projections and filters of the caller reach the scan
    (``PushedFilters`` / ``ReadSchema`` in the plan).
    """
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor for the source tables of one folder.

    ``Tables(spark, path).booking_legs`` reads the table on first use and keeps
    the DataFrame (not its data), so a job that touches a table twice plans it
    once.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}
        self._kept: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    def kept(self, name: str, make) -> DataFrame:
        """``make()`` written once to the shared folder and read back, for this object's lifetime.

        For intermediate tables that one job reads in several steps (the
        panel base in training and in forecast mode).
        """
        if name not in self._kept:
            self._kept[name] = stored(make(), name)
        return self._kept[name]

    def replaced(self, **frames: DataFrame) -> "Tables":
        """The same tables with some replaced by given DataFrames (for example a
        table as it stood at an earlier load time, or one filtered to a period)."""
        out = Tables(self.spark, self.base_dir)
        out._cache.update(self._cache)
        for name, df in frames.items():
            if name not in SOURCE_TABLES:
                raise KeyError(name)
            out._cache[name] = df
        return out


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write staged tables, models and reports under it, and cut long
    lineages by writing intermediate tables into it. On a cluster the session
    must name it: executors can be lost at any time, and what they wrote must
    stay readable by the others. Only a local session (tests and development on one
    machine) falls back to a folder under ``/tmp``.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor shares")
        d = "/tmp/loadcurve-checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/loadcurve/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared folder and read it back.

    This cuts the lineage like ``checkpoint()``, and later plans also see the
    files' sizes (a checkpoint carries none), so adaptive execution can pick
    join strategies from them. The files sit on shared storage, so a lost
    executor costs nothing. They are removed when the application ends:
    results that are to last longer are written by their own jobs.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.parquet(path)
