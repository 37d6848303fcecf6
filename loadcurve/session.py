"""Spark session settings suited to the jobs.

On a cluster the session comes from the platform; ``configure`` only fills
settings the jobs rely on where the session leaves them unset.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins from
# run-time sizes (broadcasting only sides measured below the threshold),
# coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


# Bytes a shuffle partition or a file split should hold: small enough to sort
# and aggregate in an executor's memory share without spilling, large enough
# to keep per-task overhead low.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def _explicitly_set(spark: SparkSession, key: str) -> bool:
    return spark.sparkContext.getConf().contains(key)


def input_bytes(spark: SparkSession, base_dir: str, names: tuple[str, ...]) -> int:
    """Bytes of the named tables ``<base_dir>/<name>.parquet`` on storage (file metadata only)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{base_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            total += fs.getContentSummary(path).getLength()
    return total


def sized_settings(total_bytes: int, parallelism: int, target: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Shuffle and split sizes for jobs reading ``total_bytes`` of tables.

    Shuffles start with one partition per ``target`` bytes of input (at least
    the cluster's parallelism), so a partition holds the same at any size of input; adaptive
    execution then coalesces partitions that turn out small and splits skewed ones toward the
    same target.
    """
    parts = max(parallelism, -(-total_bytes // target))
    return {
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target),
        "spark.sql.files.maxPartitionBytes": str(target),
    }


def configure(spark: SparkSession, base_dir: str | None = None) -> SparkSession:
    """Apply the recommended settings that the session does not set itself.

    With ``base_dir`` the shuffle and split sizes are also derived from the
    size of the source tables there (see ``sized_settings``). Call it once at
    the start of a job; settings given to the session at launch are kept.
    """
    from loadcurve.sources.tables import SOURCE_TABLES

    wanted = dict(RECOMMENDED)
    if base_dir is not None:
        size = input_bytes(spark, base_dir, SOURCE_TABLES)
        wanted.update(sized_settings(size, spark.sparkContext.defaultParallelism))
    for k, v in wanted.items():
        if not _explicitly_set(spark, k):
            spark.conf.set(k, v)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "loadcurve") -> SparkSession:
    """A local session for development and tests (no UI, small shuffles)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir():
        d = spark.conf.get("spark.checkpoint.dir", None) or "/tmp/loadcurve-checkpoints"
        spark.sparkContext.setCheckpointDir(d)
    return spark
