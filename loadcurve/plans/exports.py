"""Jobs that hand extracts over as comma-separated files, and read such files back line by line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.plans.market import (
    FARE_COMPARISON_EXTRACT_SQL,
    SEAT_AVAILABILITY_EXTRACT_SQL,
    fare_comparison_extract,
    seat_availability_extract,
)
from loadcurve.plans.panel import snapshot_panel
from loadcurve.sources import exports as ex
from loadcurve.sources.tables import fresh_dir, stored

PANEL_ORDER = ("snapshot_dt", "local_flt_dt", "opg_flt_no", "upl_stn_cd")
FARE_COLUMNS = ("opg_flt_no", "upl_stn_cd", "dsg_stn_cd", "dtd", "min_own_price", "min_comp_price", "sched_dep_tm")
FARE_ORDER = ("sched_dep_tm", "opg_flt_no", "dtd")
AVAILABILITY_COLUMNS = ("opg_flt_no", "local_flt_dt", "dtd", "seats_avl")
AVAILABILITY_ORDER = ("local_flt_dt", "opg_flt_no", "dtd")


def _write(df: DataFrame, path: str, order: tuple[str, ...]) -> None:
    upper = df.toDF(*[c.upper() for c in df.columns])
    ex.write_export(upper, path, order=[c.upper() for c in order])


def write_fares(spark: SparkSession, base_dir: str, path: str) -> None:
    """The lowest own and competitor fares as a file sorted by departure, flight number and DTD."""
    _write(fare_comparison_extract(spark, base_dir).select(*FARE_COLUMNS), path, FARE_ORDER)


def write_availability(spark: SparkSession, base_dir: str, path: str) -> None:
    """The seats for sale as a file sorted by flight date, flight number and DTD."""
    _write(seat_availability_extract(spark, base_dir).select(*AVAILABILITY_COLUMNS), path, AVAILABILITY_ORDER)


def export_files(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Write the panel, fares and availability as sorted files for the cleaning step.

    The files ``panel``, ``fares`` and ``availability`` go to ``folder`` (default: a new one in the shared folder). Returns the
    lines of the latter two as they stand in the files: ``file``, ``line`` (from 1, below the header) and ``text``.
    """
    folder = folder or fresh_dir(spark, "exports")
    _write(snapshot_panel(spark, base_dir), f"{folder}/panel", PANEL_ORDER)
    write_fares(spark, base_dir, f"{folder}/fares")
    write_availability(spark, base_dir, f"{folder}/availability")
    fares, seats = (
        ex.numbered_lines(spark, f"{folder}/{name}").select(F.lit(name).alias("file"), "line", "text") for name in ("fares", "availability")
    )
    return fares.unionByName(seats)


def file_intake(spark: SparkSession, path: str, rejected_path: str, renames: dict[str, str] | None = None) -> DataFrame:
    """Read an extract file and account for every line.

    Lines that can't be read go to the table ``rejected_path`` with their number, reason and text. Returns all
    lines (see ``checked_lines``); those with a null ``reason`` are the rows to use.
    """
    lines = stored(ex.checked_lines(spark, path, renames=renames), "intake")
    lines.where("reason IS NOT NULL").select("line", "reason", "bad_text").write.mode("errorifexists").parquet(rejected_path)
    return lines


EXPORT_FILES_SQL = f"""
WITH f AS ({FARE_COMPARISON_EXTRACT_SQL}), a AS ({SEAT_AVAILABILITY_EXTRACT_SQL})
SELECT 'fares' AS file,
       row_number() OVER (ORDER BY sched_dep_tm NULLS FIRST, opg_flt_no NULLS FIRST, dtd NULLS FIRST, upl_stn_cd NULLS FIRST,
                          dsg_stn_cd NULLS FIRST, min_own_price NULLS FIRST, min_comp_price NULLS FIRST) AS line,
       concat_ws(',', coalesce(CAST(opg_flt_no AS VARCHAR), '?'), coalesce(upl_stn_cd, '?'), coalesce(dsg_stn_cd, '?'),
                 coalesce(CAST(dtd AS VARCHAR), '?'), coalesce(CAST(min_own_price AS VARCHAR), '?'),
                 coalesce(CAST(min_comp_price AS VARCHAR), '?'), coalesce(strftime(sched_dep_tm, '%d/%m/%Y %H:%M:%S'), '?')) AS text
FROM f
UNION ALL
SELECT 'availability',
       row_number() OVER (ORDER BY local_flt_dt NULLS FIRST, opg_flt_no NULLS FIRST, dtd NULLS FIRST, seats_avl NULLS FIRST),
       concat_ws(',', coalesce(CAST(opg_flt_no AS VARCHAR), '?'), coalesce(strftime(local_flt_dt, '%d/%m/%Y'), '?'),
                 coalesce(CAST(dtd AS VARCHAR), '?'), coalesce(CAST(seats_avl AS VARCHAR), '?'))
FROM a
"""
