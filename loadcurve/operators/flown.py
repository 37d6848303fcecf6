"""Flown passengers, flown capacity and the checks built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.functions.columns import MONEY, flown_net_revenue
from loadcurve.functions.constants import DEFAULTS

FLOWN_KEY = ("local_upl_dt", "opg_aln_cd", "opg_flt_no", "upl_stn_cd", "dsg_stn_cd", "cbn_cd")


def ticket_counts(docs: DataFrame) -> DataFrame:
    """Number of ``TICKET`` sale rows per ticket (repeated rows counted).

    Folding the sales file to one row per ticket before the join keeps the
    coupon join one-to-one: a ticket sold twice weighs its coupons by two
    instead of duplicating them.
    """
    return (
        docs.where(F.col("doc_typ_cd") == "TICKET")
        .groupBy("aln_no", "prime_doc_id")
        .agg(F.count(F.lit(1)).alias("n_docs"))
    )


def travelled_coupons(coupons: DataFrame) -> DataFrame:
    """Revenue coupons that were travelled."""
    return coupons.where((F.col("rev_pax_ind") == "Y") & (F.col("cpn_usage_cd") == "T"))


def _date_bounds(c: str, start, end):
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(c) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(c) <= F.lit(end).cast("date"))
    return cond


def flown_pax(
    coupons: DataFrame,
    docs: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Ticketed flown coupons and their revenue per flight date, carrier, leg and cabin.

    A coupon counts once per ``TICKET`` row of its ticket and not at all when
    the ticket is missing. Revenue is gross - SPC + YQ with no null guard.
    """
    cps = travelled_coupons(coupons).where(_date_bounds("upl_dt", start, end))
    joined = cps.join(ticket_counts(docs), ["aln_no", "prime_doc_id"])
    rev = flown_net_revenue("grs_rev_vlu", "spc_vlu", "yq_tax_vlu")
    return (
        joined.groupBy(
            F.col("upl_dt").alias("local_upl_dt"),
            "opg_aln_cd",
            "opg_flt_no",
            "upl_stn_cd",
            "dsg_stn_cd",
            F.col("opg_cbn_cd").alias("cbn_cd"),
        )
        .agg(
            F.sum(rev * F.col("n_docs")).cast(MONEY).alias("net_yq_rev"),
            F.sum("n_docs").alias("pax"),
        )
    )


def own_flown_pax(flown: DataFrame, carrier: str = DEFAULTS.carrier) -> DataFrame:
    """Flown passengers of the carrier per flight date, leg and cabin."""
    return flown.where(F.col("opg_aln_cd") == carrier).select(
        "local_upl_dt", "opg_flt_no", "upl_stn_cd", "dsg_stn_cd", "cbn_cd", "pax"
    )


def flown_capacity(
    operated: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    carrier: str = DEFAULTS.carrier,
    cabins: tuple[str, ...] = DEFAULTS.cabins,
) -> DataFrame:
    """Seats and operational passenger count of own passenger flights per GMT date, leg and cabin."""
    return operated.where(
        (F.col("aln_des_cd") == carrier)
        & (F.col("aln_co_no") == 1)
        & (F.col("busn_typ") == "PAX")
        & F.col("cbn_cd").isin(*cabins)
        & _date_bounds("flt_dt", start, end)
    ).select(
        F.col("flt_dt").alias("gmt_flt_dt"),
        F.col("flt_no").alias("opg_flt_no"),
        F.col("dep_stn_cd").alias("upl_stn_cd"),
        F.col("arr_stn_cd").alias("dsg_stn_cd"),
        "cbn_cd",
        F.col("avl_seat_qty").alias("capacity"),
        F.col("pax_qty").alias("op_flown_pax"),
    )


def last_year_loads(flown: DataFrame, offset_days: int = DEFAULTS.hist_offset_days, carrier: str = DEFAULTS.carrier) -> DataFrame:
    """Flown passengers of the same flight, stations and cabin ``offset_days`` earlier."""
    cur = own_flown_pax(flown, carrier)
    prev = cur.select(
        F.date_add("local_upl_dt", offset_days).alias("local_upl_dt"),
        "opg_flt_no",
        "upl_stn_cd",
        "dsg_stn_cd",
        "cbn_cd",
        F.col("pax").alias("psjs_ly"),
    )
    key = ["local_upl_dt", "opg_flt_no", "upl_stn_cd", "dsg_stn_cd", "cbn_cd"]
    return cur.join(prev, key, "left").select(
        "local_upl_dt",
        F.date_sub("local_upl_dt", offset_days).alias("local_upl_dt_hist"),
        "opg_flt_no",
        "upl_stn_cd",
        "dsg_stn_cd",
        "cbn_cd",
        F.coalesce("psjs_ly", F.lit(0).cast("long")).alias("psjs_ly"),
    )


def loads_a_year_on(flown: DataFrame, offset_days: int = DEFAULTS.hist_offset_days, carrier: str = DEFAULTS.carrier) -> DataFrame:
    """Flown passengers under the flight date ``offset_days`` later, whether or not that flight has flown.

    The columns are those of ``last_year_loads``, whose rows need passengers of this year.
    """
    return own_flown_pax(flown, carrier).select(
        F.date_add("local_upl_dt", offset_days).alias("local_upl_dt"),
        F.col("local_upl_dt").alias("local_upl_dt_hist"),
        "opg_flt_no",
        "upl_stn_cd",
        "dsg_stn_cd",
        "cbn_cd",
        F.col("pax").alias("psjs_ly"),
    )


def flight_label(
    flown: DataFrame,
    distinct_values: bool = False,
    carrier: str = DEFAULTS.carrier,
    cabins: tuple[str, str] = ("C", "M"),
) -> DataFrame:
    """Passengers flown in cabins C and M together, per flight number and date.

    With ``distinct_values`` two equal cabin counts are counted once, as a
    sum over distinct values would.
    """
    c, m = cabins
    per = own_flown_pax(flown, carrier).where(F.col("cbn_cd").isin(c, m))
    agg = per.groupBy("opg_flt_no", F.col("local_upl_dt").alias("local_dep_dt")).agg(
        F.sum(F.when(F.col("cbn_cd") == c, F.col("pax")).otherwise(0)).alias("_c"),
        F.sum(F.when(F.col("cbn_cd") == m, F.col("pax")).otherwise(0)).alias("_m"),
    )
    label = F.col("_c") + F.col("_m")
    if distinct_values:
        label = F.when(F.col("_c") == F.col("_m"), F.col("_c")).otherwise(label)
    return agg.select("opg_flt_no", "local_dep_dt", label.cast("double").alias("label"))


def flown_load_factors(capacity: DataFrame, flown: DataFrame, carrier: str = DEFAULTS.carrier) -> DataFrame:
    """Actual seat factor per flown own flight, both cabins together."""
    seats = capacity.groupBy("opg_flt_no", "gmt_flt_dt").agg(F.sum("capacity").cast("long").alias("seats"))
    pax = (
        own_flown_pax(flown, carrier)
        .where(F.col("cbn_cd").isin("C", "M"))
        .groupBy("opg_flt_no", F.col("local_upl_dt").alias("gmt_flt_dt"))
        .agg(F.sum("pax").alias("flown_pax"))
    )
    out = seats.join(pax, ["opg_flt_no", "gmt_flt_dt"], "left").withColumn(
        "flown_pax", F.coalesce("flown_pax", F.lit(0).cast("long"))
    )
    return out.select(
        "opg_flt_no",
        "gmt_flt_dt",
        "seats",
        "flown_pax",
        F.try_divide(F.col("flown_pax").cast("double"), F.col("seats").cast("double")).alias("seat_factor"),
    )


def operational_count_check(capacity: DataFrame, flown: DataFrame, carrier: str = DEFAULTS.carrier) -> DataFrame:
    """Operational passenger count beside the ticketed coupon count per leg and cabin."""
    pax = own_flown_pax(flown, carrier).withColumnRenamed("local_upl_dt", "gmt_flt_dt")
    key = ["gmt_flt_dt", "opg_flt_no", "upl_stn_cd", "dsg_stn_cd", "cbn_cd"]
    out = capacity.join(pax, key, "left")
    coupon_pax = F.coalesce("pax", F.lit(0).cast("long"))
    return out.select(
        *key,
        F.col("op_flown_pax").alias("op_pax"),
        coupon_pax.alias("coupon_pax"),
        (F.col("op_flown_pax").cast("long") - coupon_pax).alias("diff"),
    )


def coupon_ticket_reconciliation(coupons: DataFrame, docs: DataFrame) -> DataFrame:
    """Travelled revenue coupons whose ticket matches no sale row, or more than one."""
    cps = travelled_coupons(coupons).select("aln_no", "prime_doc_id", "cpn_no", "upl_dt", "opg_flt_no")
    out = cps.join(ticket_counts(docs), ["aln_no", "prime_doc_id"], "left").withColumn(
        "n_docs", F.coalesce("n_docs", F.lit(0).cast("long"))
    )
    return out.where(F.col("n_docs") != 1).select("aln_no", "prime_doc_id", "cpn_no", "upl_dt", "opg_flt_no", "n_docs")


def show_up_rates(held: DataFrame, flown: DataFrame, carrier: str = DEFAULTS.carrier) -> DataFrame:
    """Passengers held on departure day against passengers who travelled, per leg and cabin."""
    key = ["local_upl_dt", "opg_flt_no", "upl_stn_cd", "dsg_stn_cd", "cbn_cd"]
    day0 = held.where(F.col("snapshot_dt") == F.col("local_upl_dt")).select(*key, F.col("psjs").alias("held"))
    fl = own_flown_pax(flown, carrier).select(*key, F.col("pax").alias("flown"))
    out = day0.join(fl, key, "full_outer")
    held_c = F.coalesce("held", F.lit(0).cast("long"))
    flown_c = F.coalesce("flown", F.lit(0).cast("long"))
    return out.select(
        *key,
        held_c.alias("held"),
        flown_c.alias("flown"),
        F.try_divide(flown_c.cast("double"), held_c.cast("double")).alias("show_rate"),
    )


def booking_curve_profile(
    held: DataFrame,
    flown: DataFrame,
    groups: DataFrame,
    max_dtd: int = DEFAULTS.dtd_hi,
    carrier: str = DEFAULTS.carrier,
) -> DataFrame:
    """Mean share of final flown passengers already held at each DTD, by route group and cabin."""
    key = ["local_upl_dt", "opg_flt_no", "upl_stn_cd", "dsg_stn_cd", "cbn_cd"]
    h = held.withColumn("dtd", F.datediff("local_upl_dt", "snapshot_dt")).where(F.col("dtd").between(0, max_dtd))
    fl = own_flown_pax(flown, carrier).where(F.col("pax") != 0).select(*key, F.col("pax").alias("flown"))
    grp = groups.select(F.col("dest").alias("dsg_stn_cd"), "macro_group_nm")
    rows = h.join(fl, key, "inner").join(grp, "dsg_stn_cd", "inner")
    share = F.col("psjs").cast("double") / F.col("flown").cast("double")
    return rows.groupBy("macro_group_nm", "cbn_cd", "dtd").agg(
        F.avg(share).alias("mean_share"), F.count(F.lit(1)).alias("n_legs")
    )


def route_month_results(capacity: DataFrame, flown: DataFrame, routes: DataFrame, cabins: tuple[str, ...] = DEFAULTS.cabins,
                        carrier: str = DEFAULTS.carrier) -> DataFrame:
    """Flights, seats, passengers, revenue and seat factor per route and month, beside the same month a year earlier.

    ``routes`` lists the station pairs to report. Each month is sent to itself and to the same
    month a year on, so one aggregation gives both years. A month with either operated
    flights or passengers has a row; null revenues are skipped.
    """
    route = ["upl_stn_cd", "dsg_stn_cd"]
    seats = capacity.where(F.col("cbn_cd").isin(*cabins)).join(routes, route, "left_semi")
    seats = seats.groupBy(*route, F.trunc("gmt_flt_dt", "month").alias("month")).agg(
        F.count_distinct("opg_flt_no", "gmt_flt_dt").alias("n_flights"), F.sum("capacity").cast("long").alias("seats")
    )
    pax = flown.where((F.col("opg_aln_cd") == carrier) & F.col("cbn_cd").isin(*cabins)).join(routes, route, "left_semi")
    pax = pax.groupBy(*route, F.trunc("local_upl_dt", "month").alias("month")).agg(
        F.sum("pax").alias("flown_pax"), F.sum("net_yq_rev").cast(MONEY).alias("net_yq_rev")
    )
    both = seats.join(pax, [*route, "month"], "full_outer").fillna(0, ["n_flights", "seats", "flown_pax"])
    later = both.withColumn("_later", F.explode(F.array(F.lit(0), F.lit(12))))
    later = later.withColumn("month", F.add_months("month", F.col("_later")))

    def of_year(months: int, name: str):
        return F.max(F.when(F.col("_later") == months, F.col(name)))

    values = ("seats", "flown_pax", "net_yq_rev")
    out = later.groupBy(*route, "month").agg(
        of_year(0, "n_flights").alias("n_flights"),
        *[of_year(0, v).alias(v) for v in values],
        *[of_year(12, v).alias(f"{v}_ly") for v in values],
    )
    factor = F.try_divide(F.col("flown_pax").cast("double"), F.col("seats").cast("double"))
    return out.where(F.col("n_flights").isNotNull()).select(
        *route, "month", "n_flights", *values, factor.alias("seat_factor"), *[f"{v}_ly" for v in values]
    )


def pickup_forecast_baseline(
    held: DataFrame,
    flown: DataFrame,
    snapshot_days: DataFrame,
    routes: DataFrame,
    split: DataFrame,
    dtds: tuple[int, ...] = DEFAULTS.dtd_grid,
    cabins: tuple[str, ...] = DEFAULTS.cabins,
    carrier: str = DEFAULTS.carrier,
) -> DataFrame:
    """Forecast of each test flight as its held passengers plus the usual remaining pickup.

    The usual pickup of a route, cabin and DTD is the mean of flown minus held passengers over
    the legs of the train period. ``split`` gives the eligible dates with their split, and ``routes``
    the station pairs. Both cabins of a leg count at every DTD whose snapshot was taken. The
    forecast is null where the train period has no such leg.
    """
    key = ["local_upl_dt", "opg_flt_no", "upl_stn_cd", "dsg_stn_cd"]
    group = ["upl_stn_cd", "dsg_stn_cd", "cbn_cd", "dtd"]
    pax = own_flown_pax(flown, carrier).where(F.col("cbn_cd").isin(*cabins))
    legs = pax.join(routes, ["upl_stn_cd", "dsg_stn_cd"], "left_semi").groupBy(*key).agg(
        F.map_from_entries(F.collect_list(F.struct("cbn_cd", "pax"))).alias("_pax")
    )
    # A leg has one count for each cabin, so the map holds two at most.
    rows = legs.join(split, "local_upl_dt").withColumn("cbn_cd", F.explode(F.array(*[F.lit(c) for c in cabins])))
    rows = rows.withColumn("flown", F.coalesce(F.try_element_at("_pax", F.col("cbn_cd")), F.lit(0).cast("long"))).drop("_pax")
    rows = rows.withColumn("dtd", F.explode(F.array(*[F.lit(d) for d in dtds])))
    rows = rows.withColumn("snapshot_dt", F.date_sub("local_upl_dt", F.col("dtd"))).join(snapshot_days, "snapshot_dt", "left_semi")
    held = held.select("snapshot_dt", *key, "cbn_cd", F.col("psjs").alias("held"))
    rows = rows.join(held, ["snapshot_dt", *key, "cbn_cd"], "left").fillna(0, ["held"])
    # One value for each route, cabin and DTD, over the train rows alone.
    usual = F.avg(F.when(F.col("split") == "train", F.col("flown") - F.col("held"))).alias("_usual")
    means = rows.groupBy(*group).agg(usual)
    test = rows.where(F.col("split") == "test").join(means, group, "left")
    return test.groupBy("opg_flt_no", "local_upl_dt", "dtd").agg(
        F.sum("held").alias("held"),
        F.when(F.count("_usual") == F.count(F.lit(1)), F.sum(F.col("held") + F.col("_usual"))).alias("forecast"),
        F.sum("flown").alias("flown"),
    )
