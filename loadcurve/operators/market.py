"""Market context: own and competitor fares, and seat availability."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.functions.columns import (
    MONEY,
    days_between,
    departure_timestamp,
    flight_number_from_list,
    in_ranges,
)
from loadcurve.functions.constants import DEFAULTS


def hub_route_fares(
    fares: DataFrame,
    pairs: DataFrame,
    start: dt.date | str | None = DEFAULTS.fare_start,
    end: dt.date | str | None = DEFAULTS.fare_end,
    origins: tuple[str, ...] = DEFAULTS.hubs,
    dests: tuple[str, ...] = DEFAULTS.hubs,
    haul: str = DEFAULTS.short_haul,
) -> DataFrame:
    """Fare observations on short-haul routes that start or end at a hub.

    The haul lookup is a semi-join; the date window reaches the Parquet scan as pushed filters.
    """
    cond = (F.col("dep_stn_cd").isin(*origins)) | (F.col("arr_stn_cd").isin(*dests))
    if start is not None:
        cond = cond & (F.col("dep_dt") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("dep_dt") <= F.lit(end).cast("date"))
    short = pairs.where(F.col("haul_cd") == haul).select("dep_stn_cd", "arr_stn_cd")
    return fares.where(cond).join(short, ["dep_stn_cd", "arr_stn_cd"], "left_semi")


def own_min_fare(route_fares: DataFrame, carrier: str = DEFAULTS.carrier) -> DataFrame:
    """Lowest own fare per flight, route, departure time and observation day."""
    own = route_fares.where(F.col("aln_cd") == carrier).withColumn(
        "opg_flt_no", flight_number_from_list("flt_list_txt")
    )
    agg = own.groupBy(
        "opg_flt_no",
        F.col("dep_stn_cd").alias("upl_stn_cd"),
        F.col("arr_stn_cd").alias("dsg_stn_cd"),
        "dep_dt",
        "dep_tm",
        "observation_dt",
    ).agg(F.min("price_vlu").cast(MONEY).alias("min_own_price"))
    return agg.select(
        "opg_flt_no",
        "upl_stn_cd",
        "dsg_stn_cd",
        "dep_dt",
        "dep_tm",
        "observation_dt",
        days_between("dep_dt", "observation_dt").alias("dtd"),
        "min_own_price",
    )


def competitor_min_fare(route_fares: DataFrame, per_carrier: bool = False, carrier: str = DEFAULTS.carrier) -> DataFrame:
    """Lowest competitor fare per route, departure day and observation day.

    By default one minimum over all competitors; with ``per_carrier`` one row
    per competing airline (which multiplies rows when joined on the route).
    """
    comp = route_fares.where(F.col("aln_cd") != carrier)
    keys = [
        F.col("dep_stn_cd").alias("upl_stn_cd"),
        F.col("arr_stn_cd").alias("dsg_stn_cd"),
        "dep_dt",
        "observation_dt",
    ]
    if per_carrier:
        keys.append("aln_cd")
    agg = comp.groupBy(*keys).agg(F.min("price_vlu").cast(MONEY).alias("min_comp_price"))
    if not per_carrier:
        agg = agg.withColumn("aln_cd", F.lit(None).cast("string"))
    return agg.select("upl_stn_cd", "dsg_stn_cd", "dep_dt", "observation_dt", "aln_cd", "min_comp_price")


def fare_comparison(own: DataFrame, comp: DataFrame) -> DataFrame:
    """Own lowest fare beside the lowest competitor fare, per own flight and DTD."""
    key = ["upl_stn_cd", "dsg_stn_cd", "dep_dt", "observation_dt"]
    joined = own.join(comp.select(*key, "min_comp_price"), key, "left")
    return joined.select(
        "opg_flt_no",
        "upl_stn_cd",
        "dsg_stn_cd",
        departure_timestamp("dep_dt", "dep_tm").alias("sched_dep_tm"),
        "dtd",
        "min_own_price",
        "min_comp_price",
    )


def fare_position_by_dtd(comparison: DataFrame) -> DataFrame:
    """Mean own-minus-competitor fare gap and the share of cheaper days, by route and DTD."""
    both = comparison.where(F.col("min_own_price").isNotNull() & F.col("min_comp_price").isNotNull())
    diff = (F.col("min_own_price") - F.col("min_comp_price")).cast("double")
    return both.groupBy("upl_stn_cd", "dsg_stn_cd", "dtd").agg(
        F.avg(diff).alias("mean_diff"),
        F.avg((diff < 0).cast("double")).alias("share_cheaper"),
        F.count(F.lit(1)).alias("n"),
    )


def seat_availability(
    inventory: DataFrame,
    carrier: str = DEFAULTS.carrier,
    start: dt.date | str | None = DEFAULTS.avail_start,
    end: dt.date | str | None = DEFAULTS.avail_end,
    flight_ranges: tuple[tuple[int, int], ...] = DEFAULTS.flight_ranges,
    cls: str = DEFAULTS.avail_class,
    sub_cls: int = DEFAULTS.avail_subclass,
    segment: str = DEFAULTS.avail_segment,
    max_dtd: int = DEFAULTS.avail_max_dtd,
) -> DataFrame:
    """Seats for sale in the tracked class at each checkpoint 0..max_dtd before each flight date.

    Inventory versions are half-open (``eff_dt <= day < exp_dt``). The day
    ``flight date - dtd`` falls inside a version for
    ``dtd`` in ``[flight - exp + 1, flight - eff]``; each version is exploded
    over that range clipped to the checkpoints, which replaces a keyless range
    join against the checkpoint list.
    """
    cond = (
        (F.col("inventory_carrier_cd") == carrier)
        & (F.col("seg_or_leg_cd") == segment)
        & (F.col("cls_cd") == cls)
        & (F.col("sub_cls_cd") == sub_cls)
        & in_ranges("inventory_flt_no", flight_ranges)
    )
    if start is not None:
        cond = cond & (F.col("local_flt_dt") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("local_flt_dt") <= F.lit(end).cast("date"))
    rows = inventory.where(cond)
    lo = F.greatest(F.lit(0), F.datediff("local_flt_dt", "exp_dt") + 1)
    hi = F.least(F.lit(max_dtd), F.datediff("local_flt_dt", "eff_dt"))
    rows = rows.withColumn("_lo", lo).withColumn("_hi", hi).where(F.col("_lo") <= F.col("_hi"))
    return rows.select(
        F.col("inventory_flt_no").alias("opg_flt_no"),
        "local_flt_dt",
        F.explode(F.sequence("_lo", "_hi")).alias("dtd"),
        F.col("seats_avl_qty").alias("seats_avl"),
    )
