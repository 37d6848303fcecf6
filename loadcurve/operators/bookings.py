"""Held-booking roll-ups: from booking snapshot rows to held passengers per leg.

A booking row is one booking, leg and snapshot day on which the booking was
held. The warehouse repeats a few rows whole; a repeated row is removed before
anything is summed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.functions.columns import MONEY, held_net_revenue
from loadcurve.functions.constants import DEFAULTS
from loadcurve.operators.skew import expand_copies, gathered

# Grain of the held table: snapshot, flight date, leg and cabin.
HELD_KEY = ("snapshot_dt", "local_upl_dt", "opg_flt_no", "upl_stn_cd", "dsg_stn_cd", "cbn_cd")
LEG_KEY = ("local_upl_dt", "opg_flt_no", "upl_stn_cd", "dsg_stn_cd", "cbn_cd")


def own_booking_rows(bookings: DataFrame, carrier: str = DEFAULTS.carrier) -> DataFrame:
    """Own-operated rows with a cabin, with the held-table column names."""
    return bookings.where(
        (F.col("leg_operating_airline_cd") == carrier) & F.col("bkg_cabin_cd").isNotNull()
    ).select(
        "snapshot_dt",
        "bkg_order_id",
        F.col("leg_local_uplift_dt").alias("local_upl_dt"),
        F.col("leg_operating_flt_no").alias("opg_flt_no"),
        F.col("leg_uplift_stn_cd").alias("upl_stn_cd"),
        F.col("leg_discharge_stn_cd").alias("dsg_stn_cd"),
        F.col("bkg_cabin_cd").alias("cbn_cd"),
        "pax_qty",
        held_net_revenue("rev_gross_vlu", "rev_spc_vlu", "rev_commission_vlu", "yq_tax_vlu").alias("net_rev"),
        "load_ts",
    )


def scored_booking_rows(
    bookings: DataFrame,
    scores: DataFrame,
    carrier: str = DEFAULTS.carrier,
    threshold: float = DEFAULTS.business_threshold,
) -> DataFrame:
    """Counted booking rows with a business flag, one row per booking row key.

    Copies are removed first, by an aggregation over all columns: it hashes and
    combines on the map side, so even a row repeated a billion times reaches the
    shuffle once per task. The score join that follows has its own shuffle by
    order, which adaptive execution splits where an order is hot. A missing or
    null score is leisure. Scores are one row per order.
    """
    rows = own_booking_rows(bookings, carrier).distinct()
    joined = rows.join(scores.select("bkg_order_id", "bus_leis_score"), "bkg_order_id", "left")
    return joined.withColumn(
        "is_bus", F.coalesce(F.col("bus_leis_score") > F.lit(threshold), F.lit(False))
    )


def held_sums(rows: DataFrame, keys: Sequence[str] = HELD_KEY) -> DataFrame:
    """Business, leisure and total passengers and revenue per group.

    Partial aggregation runs before the shuffle, so a hot leg costs one
    pre-aggregated row per map task rather than all its bookings.
    """
    pax = F.col("pax_qty").cast("long")
    zero_money = F.lit(0).cast(MONEY)
    return rows.groupBy(*keys).agg(
        F.sum(F.when(F.col("is_bus"), F.col("net_rev")).otherwise(zero_money)).cast(MONEY).alias("bus_rev_otx"),
        F.sum(F.when(~F.col("is_bus"), F.col("net_rev")).otherwise(zero_money)).cast(MONEY).alias("leis_rev_otx"),
        F.sum("net_rev").cast(MONEY).alias("net_rev_otx"),
        F.sum(F.when(F.col("is_bus"), pax).otherwise(F.lit(0).cast("long"))).alias("bus_psjs"),
        F.sum(F.when(~F.col("is_bus"), pax).otherwise(F.lit(0).cast("long"))).alias("leis_psjs"),
        F.sum(pax).alias("psjs"),
    )


def held_bookings(
    bookings: DataFrame,
    scores: DataFrame,
    carrier: str = DEFAULTS.carrier,
    threshold: float = DEFAULTS.business_threshold,
) -> DataFrame:
    """Held passengers and net revenue per snapshot, flight date, leg and cabin."""
    return held_sums(scored_booking_rows(bookings, scores, carrier, threshold))


def snapshot_days(bookings: DataFrame) -> DataFrame:
    """Distinct snapshot days present in the booking table (one per calendar day)."""
    return bookings.select("snapshot_dt").distinct()


def snapshot_coverage(bookings: DataFrame, carrier: str = DEFAULTS.carrier) -> DataFrame:
    """Earliest and latest departure loaded per snapshot day, and the row count."""
    return (
        bookings.where(F.col("leg_operating_airline_cd") == carrier)
        .groupBy("snapshot_dt")
        .agg(
            F.min("leg_local_uplift_dt").alias("min_dep_dt"),
            F.max("leg_local_uplift_dt").alias("max_dep_dt"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def pickup_frames(held: DataFrame, lags: Sequence[int] = DEFAULTS.lags) -> DataFrame:
    """Held values now and ``lag`` days earlier, for every reachable snapshot.

    Each held row is sent to its own snapshot and to ``snapshot + lag`` for each
    lag, then one aggregation folds them: ``cur_*`` is the value on the
    snapshot and ``lag<n>_*`` the value ``n`` calendar days before (zero where
    absent). This replaces one self-join per lag with a single shuffle, and it
    counts calendar days, so a missing snapshot day reads as zero rather than
    shifting the lag. ``has_cur`` tells whether the snapshot itself had a row.
    """
    offsets = [0, *lags]
    shifted = held.select(
        "snapshot_dt",
        *LEG_KEY,
        "psjs",
        "bus_psjs",
        F.explode(F.array(*[F.lit(o) for o in offsets])).alias("_off"),
    )
    shifted = shifted.withColumn("snapshot_dt", F.date_add("snapshot_dt", F.col("_off")))
    aggs = [
        F.max((F.col("_off") == 0).cast("int")).alias("has_cur"),
    ]
    for o in offsets:
        name = "cur" if o == 0 else f"lag{o}"
        aggs.append(F.sum(F.when(F.col("_off") == o, F.col("psjs")).otherwise(F.lit(0).cast("long"))).alias(f"{name}_psjs"))
        aggs.append(
            F.sum(F.when(F.col("_off") == o, F.col("bus_psjs")).otherwise(F.lit(0).cast("long"))).alias(f"{name}_bus_psjs")
        )
    return shifted.groupBy("snapshot_dt", *LEG_KEY).agg(*aggs).withColumn("has_cur", F.col("has_cur") == 1)


def booking_pickup(held: DataFrame, bookings: DataFrame, lags: tuple[int, int] = (7, 28)) -> DataFrame:
    """Weekly and four-weekly pickup per snapshot, flight date, leg and cabin.

    A row exists for every group held on the snapshot, and for a group held 7
    or 28 days earlier when the snapshot is a loaded day and the flight has not
    yet departed, so bookings that were all cancelled show a negative pickup.
    """
    lw, l4w = lags
    frames = pickup_frames(held, lags)
    days = snapshot_days(bookings)
    kept = frames.join(days.withColumn("_loaded", F.lit(True)), "snapshot_dt", "left").where(
        F.col("has_cur") | (F.col("_loaded").isNotNull() & (F.col("snapshot_dt") <= F.col("local_upl_dt")))
    )
    return kept.select(
        "snapshot_dt",
        *LEG_KEY,
        F.col("cur_psjs").alias("held_psjs"),
        F.col("cur_bus_psjs").alias("held_bus_psjs"),
        (F.col("cur_psjs") - F.col(f"lag{lw}_psjs")).alias("held_psjs_vlw"),
        (F.col("cur_bus_psjs") - F.col(f"lag{lw}_bus_psjs")).alias("held_bus_psjs_vlw"),
        (F.col("cur_psjs") - F.col(f"lag{l4w}_psjs")).alias("held_psjs_vl4w"),
        (F.col("cur_bus_psjs") - F.col(f"lag{l4w}_bus_psjs")).alias("held_bus_psjs_vl4w"),
    )


def weekly_booking_flow(bookings: DataFrame, week: int = 7, carrier: str = DEFAULTS.carrier) -> DataFrame:
    """Net pickup of a week split into new, cancelled and changed bookings, per snapshot, leg and cabin.

    Every booking row is sent to its own snapshot and to the one a week later, so one
    aggregation by order meets both states of an order and a second one sums the leg; the orders
    of a busy leg are spread over tasks in the first. An order that moved to another
    flight, leg or cabin is cancelled there and new here. Snapshots without a snapshot a
    week earlier are left out, and so are flights that have departed.
    """
    taken = snapshot_days(bookings)
    compared = taken.join(taken.select(F.date_add("snapshot_dt", week).alias("snapshot_dt")), "snapshot_dt", "left_semi")
    rows = own_booking_rows(bookings, carrier).select("snapshot_dt", "bkg_order_id", *LEG_KEY, "pax_qty").distinct()
    shifted = rows.withColumn("_back", F.explode(F.array(F.lit(0), F.lit(week))))
    shifted = shifted.withColumn("snapshot_dt", F.date_add("snapshot_dt", F.col("_back")))
    shifted = shifted.where(F.col("snapshot_dt") <= F.col("local_upl_dt")).join(compared, "snapshot_dt", "left_semi")
    pax = F.col("pax_qty").cast("long")
    orders = shifted.groupBy(*HELD_KEY, "bkg_order_id").agg(
        F.sum(F.when(F.col("_back") == 0, pax)).alias("_now"), F.sum(F.when(F.col("_back") == week, pax)).alias("_before")
    )
    now, before = F.col("_now"), F.col("_before")

    def total(value):
        return F.coalesce(F.sum(value), F.lit(0).cast("long"))

    return orders.groupBy(*HELD_KEY).agg(
        total(before).alias("before_psjs"),
        total(F.when(before.isNull(), now)).alias("new_psjs"),
        total(F.when(now.isNull(), before)).alias("cancelled_psjs"),
        total(now - before).alias("changed_psjs"),
        total(now).alias("held_psjs"),
    )


def passengers_over_capacity(changes: DataFrame, bookings: DataFrame, carrier: str = DEFAULTS.carrier) -> DataFrame:
    """Passengers booked on the day of each capacity change, and how many of them exceed the new capacity.

    Only booking rows of a changed leg on the day of its change are counted. Without bookings both figures
    are 0, and without a snapshot of that day they are null.
    """
    keyed = changes.withColumnRenamed("change_dt", "snapshot_dt")
    rows = own_booking_rows(bookings, carrier).join(keyed, list(HELD_KEY), "left_semi").distinct()
    held = rows.groupBy(*HELD_KEY).agg(F.sum(F.col("pax_qty").cast("long")).alias("_psjs"))
    taken = snapshot_days(bookings).withColumn("_taken", F.lit(True))
    out = keyed.join(held, list(HELD_KEY), "left").join(taken, "snapshot_dt", "left")
    zero = F.lit(0).cast("long")
    psjs = F.when(F.col("_taken"), F.coalesce("_psjs", zero))
    return out.select(
        *LEG_KEY,
        F.col("snapshot_dt").alias("change_dt"),
        "old_capacity",
        "new_capacity",
        psjs.alias("held_psjs"),
        F.when(psjs.isNotNull(), F.greatest(psjs - F.col("new_capacity"), zero)).alias("over_psjs"),
    )


def booking_survival(bookings: DataFrame, carrier: str = DEFAULTS.carrier) -> DataFrame:
    """Passengers by days from first booking to departure, and how many of them are still booked on the day.

    A booking is an order on one flight, date, station pair and cabin; one that vanishes and returns is the same
    booking. Bookings already there on the first snapshot of all may be older and are left out, and so are flights
    without a snapshot on their departure day. The rows of a busy flight are spread over its orders.
    """
    # One value: the first snapshot day of the table.
    start = bookings.agg(F.min("snapshot_dt")).first()[0]
    departed = snapshot_days(bookings).withColumnRenamed("snapshot_dt", "local_upl_dt")
    rows = own_booking_rows(bookings, carrier).where(F.col("snapshot_dt") <= F.col("local_upl_dt"))
    rows = rows.join(F.broadcast(departed), "local_upl_dt", "left_semi")
    rows = gathered(rows, "bkg_order_id", *LEG_KEY).distinct()
    daily = rows.groupBy("bkg_order_id", *LEG_KEY, "snapshot_dt").agg(F.sum(F.col("pax_qty").cast("long")).alias("_pax"))
    booking = daily.groupBy("bkg_order_id", *LEG_KEY).agg(
        F.min(F.struct("snapshot_dt", "_pax")).alias("_first"),
        F.sum(F.when(F.col("snapshot_dt") == F.col("local_upl_dt"), F.col("_pax")).otherwise(0)).alias("_kept"),
    )
    lead = F.datediff("local_upl_dt", "_first.snapshot_dt").alias("lead")
    sums = booking.where(F.col("_first.snapshot_dt") > F.lit(start)).groupBy("cbn_cd", lead).agg(
        F.count(F.lit(1)).alias("n_bookings"), F.sum("_first._pax").alias("booked_psjs"), F.sum("_kept").alias("kept_psjs")
    )
    return sums.withColumn("share_kept", F.try_divide(F.col("kept_psjs").cast("double"), F.col("booked_psjs").cast("double")))


def late_row_restatement(
    bookings: DataFrame,
    scores: DataFrame,
    on_time_days: int = 2,
    carrier: str = DEFAULTS.carrier,
    threshold: float = DEFAULTS.business_threshold,
) -> DataFrame:
    """Held groups whose passenger count changed because rows arrived late.

    A row is on time when it reached the warehouse before midnight starting
    day ``snapshot + on_time_days``. Both counts come from one aggregation.
    """
    rows = scored_booking_rows(bookings, scores, carrier, threshold)
    late = F.datediff(F.to_date("load_ts"), F.col("snapshot_dt")) >= on_time_days
    pax = F.col("pax_qty").cast("long")
    agg = rows.groupBy(*HELD_KEY).agg(
        F.sum(F.when(~late, pax).otherwise(F.lit(0).cast("long"))).alias("psjs_on_time"),
        F.sum(pax).alias("psjs_final"),
        F.sum(late.cast("long")).alias("n_late"),
    )
    return agg.where(F.col("psjs_on_time") != F.col("psjs_final"))


# Validation reasons, in the order they are tested; the first failure wins.
VALIDATION_REASONS = (
    "null_cabin",
    "null_carrier",
    "partner",
    "bad_pax",
    "negative_gross",
    "after_departure",
    "no_schedule",
    "repeat",
)


def validate_booking_rows(
    bookings: DataFrame, schedule: DataFrame, carrier: str = DEFAULTS.carrier
) -> DataFrame:
    """Each distinct booking row with its copy count ``_n`` and the first failed check.

    ``no_schedule`` is a lookup against the distinct scheduled legs (flight
    number, local date, stations). The reason is null when the row passes;
    ``expand_validated`` turns the result into one row per copy, marking every
    copy of a passing row but the first as a ``repeat``.
    """
    legs = (
        schedule.select(
            F.col("operating_flt_no").alias("leg_operating_flt_no"),
            F.col("local_flt_dt").alias("leg_local_uplift_dt"),
            F.col("dep_stn_cd").alias("leg_uplift_stn_cd"),
            F.col("arr_stn_cd").alias("leg_discharge_stn_cd"),
        )
        .distinct()
        .withColumn("_scheduled", F.lit(True))
    )
    leg_key = ["leg_operating_flt_no", "leg_local_uplift_dt", "leg_uplift_stn_cd", "leg_discharge_stn_cd"]
    cols = bookings.columns
    # Whole-row copies are counted and each distinct row is checked once, beside its leg's schedule.
    counted = gathered(bookings, *leg_key).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    checked = counted.join(legs, leg_key, "left")
    reason = (
        F.when(F.col("bkg_cabin_cd").isNull(), "null_cabin")
        .when(F.col("leg_operating_airline_cd").isNull(), "null_carrier")
        .when(F.col("leg_operating_airline_cd") != carrier, "partner")
        .when(F.col("pax_qty") < 1, "bad_pax")
        .when(F.col("rev_gross_vlu") < 0, "negative_gross")
        .when(F.col("snapshot_dt") > F.col("leg_local_uplift_dt"), "after_departure")
        .when(F.col("_scheduled").isNull(), "no_schedule")
    )
    first = checked.withColumn("reason", reason).drop("_scheduled")
    return first


def expand_validated(first: DataFrame, chunk: int = 100_000) -> DataFrame:
    """One row per booking row from distinct validated rows with copy counts.

    The first copy keeps its reason; every further copy of a row that passed
    is a ``repeat``. ``first`` should be a stored table (it is read twice).
    """
    rows = expand_copies(first, "_n", "_copy", chunk)
    return rows.withColumn(
        "reason", F.when(F.col("reason").isNull() & (F.col("_copy") > 1), F.lit("repeat")).otherwise(F.col("reason"))
    ).drop("_copy")
