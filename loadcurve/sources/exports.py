"""Comma-separated exports of the panel and its side inputs, read and written with Spark.

Teams that pull the panel, last year's loads, the fare comparison and the
seat availability out of the warehouse as text files can start from those
files instead of the source tables. The files carry a header row, ``?`` for a
missing value, dates as day/month/year and the departure time as
day/month/year hour:minute:second. Every column is read as text and cast by
its name, so column order does not matter and files exported with different
column subsets can be read together. Names are matched without regard to
case; the few export names that differ from the library's are renamed.

The route-group file is tab-separated and starts with a row-number column,
which is dropped.

Files handed over by others can hold damaged lines. ``checked_lines`` reads every line and says
why one can't be used, so that lines read and lines reported add up to the file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType

from loadcurve.functions.columns import MONEY
from loadcurve.sources.tables import stored

# Export names (lower-cased) that differ from the library's column names: the
# own fare column, and the warehouse's names of the weekly and four-weekly
# pickups, which the library spells with a "v".
EXPORT_RENAMES = {
    "min_ba_price": "min_own_price",
    "held_bus_psjs_lw": "held_bus_psjs_vlw",
    "held_psjs_lw": "held_psjs_vlw",
    "held_bus_psjs_l4w": "held_bus_psjs_vl4w",
    "held_psjs_l4w": "held_psjs_vl4w",
    "held_bus_psjs_lw_hist": "held_bus_psjs_vlw_hist",
    "held_psjs_lw_hist": "held_psjs_vlw_hist",
    "held_bus_psjs_l4w_hist": "held_bus_psjs_vl4w_hist",
    "held_psjs_l4w_hist": "held_psjs_vl4w_hist",
}

DATE_COLUMNS = ("snapshot_dt", "local_flt_dt", "local_dep_dt", "gmt_flt_dt", "local_upl_dt", "local_upl_dt_hist")
TIME_COLUMNS = ("sched_dep_tm",)
TEXT_COLUMNS = ("upl_stn_cd", "dsg_stn_cd", "haul_cd", "hub_stn_cd", "oer_stn_cd", "cbn_cd", "dest", "macro_group_nm")
MONEY_COLUMNS = ("min_own_price", "min_comp_price")
INT_COLUMNS = ("dow_no", "opg_flt_no", "capacity", "capacity_ly", "flown_capacity", "op_flown_pax", "dtd", "seats_avl",
               "row_index")
# Passenger counts (held, pickups, flown, last year's) are named by these parts;
# any other column stays text.
COUNT_PARTS = ("psjs", "pax")

# Dates are read with or without leading zeros, and written with them.
DATE_FORMAT = "d/M/yyyy"
TIME_FORMAT = "d/M/yyyy H:m:s"
WRITTEN_DATE = "dd/MM/yyyy"
WRITTEN_TIME = "dd/MM/yyyy HH:mm:ss"
NULL_TEXT = "?"

# What a field of each type has to look like; a cast then tells whether the value exists.
FIELD_PATTERNS = {
    "date": r"^\d{1,2}/\d{1,2}/\d{4}$",
    "timestamp_ntz": r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}$",
    "int": r"^[+-]?\d+$",
    "bigint": r"^[+-]?\d+$",
    MONEY: r"^[+-]?\d+(\.\d+)?$",
}


def export_name(name: str) -> str:
    """The library's name for an export column."""
    low = name.strip().lower()
    return EXPORT_RENAMES.get(low, low)


def column_type(name: str) -> str:
    """The type of an export column, by its name."""
    if name in DATE_COLUMNS:
        return "date"
    if name in TIME_COLUMNS:
        return "timestamp_ntz"
    if name in TEXT_COLUMNS:
        return "string"
    if name in MONEY_COLUMNS:
        return MONEY
    if name in INT_COLUMNS:
        return "int"
    return "bigint" if any(part in name for part in COUNT_PARTS) else "string"


def typed(name: str) -> Column:
    """Cast a text column to its type by name."""
    c, kind = F.col(name), column_type(name)
    if kind == "date":
        return F.to_date(c, DATE_FORMAT).alias(name)
    if kind == "timestamp_ntz":
        return F.to_timestamp_ntz(c, F.lit(TIME_FORMAT)).alias(name)
    return c.cast(kind).alias(name)


def value_or_null(field: Column, kind: str) -> Column:
    """The field's value in the given type, null where it has none (a month 13, a letter in a number)."""
    if kind == "string":
        # An empty text is written as two quotes.
        return F.when(field == '""', "").otherwise(field)
    iso = F.regexp_replace(field, r"^(\d+)/(\d+)/(\d+)", "$3-$2-$1") if kind in ("date", "timestamp_ntz") else field
    return F.when(field.rlike(FIELD_PATTERNS[kind]), iso.try_cast(kind))


def read_export(
    spark: SparkSession, paths: str | Sequence[str], sep: str = ",", renames: dict[str, str] | None = None
) -> DataFrame:
    """Read one or more export files as one typed DataFrame.

    Files are read as text with a header and ``?`` as null (no schema
    inference, so no extra pass over the data), renamed, cast by name and
    unioned by name; a column absent from one file is null in its rows.
    ``renames`` maps further lower-cased names of these files to the library's.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    extra = renames or {}
    frames = []
    for p in paths:
        raw = spark.read.option("header", True).option("sep", sep).option("nullValue", NULL_TEXT).csv(p)
        names = [export_name(c) for c in raw.columns]
        renamed = raw.toDF(*[extra.get(n, n) if extra.get(n, n) not in names else n for n in names])
        frames.append(renamed.select(*[typed(c) for c in renamed.columns]))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def read_panel_export(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The snapshot panel from one or more export files."""
    return read_export(spark, paths)


def read_fares_export(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Own and competitor lowest fares per flight, departure time and DTD.

    Some fare exports name the departure timestamp ``local_dep_dt``; it is
    read as ``sched_dep_tm`` unless the file has that column too.
    """
    return read_export(spark, paths, renames={"local_dep_dt": "sched_dep_tm"})


def read_route_groups_export(spark: SparkSession, path: str) -> DataFrame:
    """Route groups from the tab-separated file; its first (row-number) column is dropped."""
    raw = read_export(spark, path, sep="\t")
    return raw.select(*raw.columns[1:])


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line`` (from 1, on through the parts of the file in the order of their names) and ``text`` of every line below the headers.

    Every part starts with a header. The tasks that read the file number their own lines; only one
    row for each block of the file is ordered as a whole.
    """
    block = ["_metadata.file_path", "_metadata.file_block_start"]
    read = spark.read.text(path).select(*[F.col(c).alias(n) for c, n in zip(block, ("part", "start"), strict=True)], F.col("value").alias("text"))
    # Written first, so that the numbers given while reading can't differ between the two uses below.
    lines = stored(read.withColumn("place", F.monotonically_increasing_id()), "lines")
    blocks = lines.groupBy("part", "start").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("part", "start").rowsBetween(Window.unboundedPreceding, -1)
    headers = Window.orderBy("part", "start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    header = F.when(F.col("start") == 0, 1).otherwise(0)
    begins = blocks.select(
        "part", "start", "first", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.sum(header).over(headers)).alias("before")
    )
    placed = lines.join(begins, ["part", "start"]).withColumn("nth", F.col("place") - F.col("first") + 1)
    return placed.where("start > 0 OR nth > 1").select((F.col("before") + F.col("nth")).alias("line"), "text")


def checked_lines(spark: SparkSession, path: str, sep: str = ",", renames: dict[str, str] | None = None) -> DataFrame:
    """Every line of an export: ``line``, its typed columns, ``reason`` and ``bad_text``.

    A line with another number of fields than the header has the reason ``fields``; one with a field that
    is neither ``?`` nor a value of its column's type has the reason ``value``. Both keep their exact text
    in ``bad_text`` and have null columns. Usable lines have null in both. Fields hold no separators, as in
    the files that ``write_export`` writes from the extracts. Names and types follow the same rules as in ``read_export``.
    """
    extra = renames or {}
    header = spark.read.option("header", True).option("sep", sep).csv(path).columns
    names = [export_name(c) for c in header]
    names = [extra.get(n, n) if extra.get(n, n) not in names else n for n in names]
    split = numbered_lines(spark, path).withColumn("fields", F.split("text", f"\\Q{sep}\\E", -1))
    fields = [F.get("fields", F.lit(i)) for i in range(len(names))]
    values = [value_or_null(f, column_type(n)) for f, n in zip(fields, names, strict=True)]
    unreadable = F.lit(False)
    for f, v in zip(fields, values, strict=True):
        unreadable = unreadable | ((f != NULL_TEXT) & v.isNull())
    reason = F.when(F.size("fields") != len(names), "fields").when(unreadable, "value")
    judged = split.withColumn("reason", reason)
    columns = [F.when(F.col("reason").isNull() & (f != NULL_TEXT), v).alias(n) for f, v, n in zip(fields, values, names, strict=True)]
    return judged.select("line", *columns, "reason", F.when(F.col("reason").isNotNull(), F.col("text")).alias("bad_text"))


def write_export(df: DataFrame, path: str, sep: str = ",", order: Sequence[str] = ()) -> None:
    """Write a DataFrame in the export format: header, ``?`` for null, day/month/year dates.

    The files are written by the executors in parallel, one per partition. With ``order`` the rows are
    sorted by the values of these columns, then by all others, through the parts of the file in the order of their names.
    """
    if order:
        df = df.orderBy(*order, *[c for c in df.columns if c not in order])
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, DateType):
            out.append(F.date_format(f.name, WRITTEN_DATE).alias(f.name))
        elif isinstance(f.dataType, TimestampNTZType):
            out.append(F.date_format(f.name, WRITTEN_TIME).alias(f.name))
        else:
            out.append(F.col(f.name))
    (
        df.select(*out)
        .write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .option("nullValue", NULL_TEXT)
        .csv(path)
    )
