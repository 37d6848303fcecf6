"""Stored feature vectors: training sets kept by split with their layout, and forecast manifests.

Building the vectors means building and cleaning the whole panel; storing
them lets a team refit or compare models without rebuilding it. A stored set
is a folder with the vectors as Parquet partitioned by split, and a one-row
``meta`` table holding the feature layout and the split bounds, so vectors
are never read back under a different layout.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.operators.features import FeatureLayout

VECTOR_COLUMNS = ("opg_flt_no", "local_dep_dt", "split", "total_capacity", "group", "features", "label")


def save_vectors(vectors: DataFrame, layout: FeatureLayout, bounds: dict, path: str) -> str:
    """Write labelled vectors by split, with the layout and split bounds beside them."""
    spark = vectors.sparkSession
    meta = {
        "layout": layout.to_json(),
        "bounds": json.dumps({k: [a.isoformat(), b.isoformat()] for k, (a, b) in bounds.items()}),
        "width": layout.width,
    }
    vectors.select(*VECTOR_COLUMNS).write.mode("overwrite").partitionBy("split").parquet(f"{path}/vectors")
    spark.createDataFrame([meta]).coalesce(1).write.mode("overwrite").json(f"{path}/meta")
    return path


def load_vectors(spark: SparkSession, path: str) -> tuple[DataFrame, FeatureLayout, dict]:
    """The stored vectors (columns in stored order), their layout and split bounds.

    Fails when a stored vector's length differs from the layout's width.
    """
    meta = spark.read.json(f"{path}/meta").first()
    layout = FeatureLayout.from_json(meta["layout"])
    bounds = {k: (dt.date.fromisoformat(a), dt.date.fromisoformat(b)) for k, (a, b) in json.loads(meta["bounds"]).items()}
    vectors = spark.read.parquet(f"{path}/vectors").select(*VECTOR_COLUMNS)
    bad = vectors.where(F.size("features") != F.lit(layout.width)).limit(1).count()
    if bad:
        raise ValueError(f"stored vectors at {path} do not match their layout width {layout.width}")
    return vectors, layout, bounds


def save_forecast_vectors(vectors: DataFrame, layout: FeatureLayout, path: str) -> str:
    """Write unlabelled vectors with flight number, date and total capacity, and their layout beside them."""
    vectors.write.mode("overwrite").parquet(f"{path}/vectors")
    meta = vectors.sparkSession.createDataFrame([(layout.to_json(),)], "layout string")
    meta.coalesce(1).write.mode("overwrite").json(f"{path}/meta")
    return path


def load_forecast_vectors(spark: SparkSession, path: str) -> tuple[DataFrame, FeatureLayout]:
    """Vectors stored by ``save_forecast_vectors`` and their layout."""
    layout = FeatureLayout.from_json(spark.read.json(f"{path}/meta").first()["layout"])
    return spark.read.parquet(f"{path}/vectors"), layout


def write_forecast_manifest(vectors: DataFrame, path: str) -> None:
    """The flights a forecast will score: number, ISO date and total capacity, with a header.

    Sorted by flight number and date for reading; the sort is the last step,
    and the file is written by the executors.
    """
    (
        vectors.select(
            "opg_flt_no", F.date_format("local_dep_dt", "yyyy-MM-dd").alias("local_flt_dt"), "total_capacity"
        )
        .orderBy("opg_flt_no", "local_flt_dt")
        .write.mode("overwrite")
        .option("header", True)
        .csv(path)
    )
