"""The forecast of a chosen day, made from what was known by then."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcurve.functions.columns import in_ranges
from loadcurve.functions.constants import DEFAULTS
from loadcurve.models.store import check_layout, load_model, save_model
from loadcurve.operators import bookings as bk
from loadcurve.operators import features as ft
from loadcurve.operators import flights as fo
from loadcurve.operators import flown as fl
from loadcurve.operators import panel as pn
from loadcurve.operators import schedule as sch
from loadcurve.plans.modelling import fit_model, forecast_columns, write_forecast
from loadcurve.plans.panel import CleanPanel, TrainingSets, build_clean_panel, flown_pax_once, split_dates
from loadcurve.plans.schedule import staged_capacity, staged_schedule
from loadcurve.sources.staging import stored
from loadcurve.sources.tables import Tables, fresh_dir
from loadcurve.sources.vectors import load_forecast_vectors, save_forecast_vectors

# The column that dates a row of each table: when it was observed, took effect or flew.
DATED_BY = {
    "booking_legs": "snapshot_dt",
    "schedule_versions": "effective_dt",
    "capacity_versions": "effective_dt",
    "coupons": "upl_dt",
    "ticket_docs": "issue_dt",
    "operated_legs": "flt_dt",
    "fare_obs": "observation_dt",
    "seat_inventory": "eff_dt",
}


# Days after its snapshot on which a booking row is loaded when it comes on time.
LOADED_AFTER = 1


def known_by(t: Tables, day: dt.date) -> Tables:
    """The tables as they stood once ``day``'s own snapshot had been loaded; the filters reach the scans.

    No row is dated after ``day``. Booking rows that reached the warehouse later than the
    load of that snapshot were not known yet, whatever day they belong to.
    """
    known = {name: getattr(t, name).where(F.col(c) <= F.lit(day)) for name, c in DATED_BY.items()}
    loaded = F.col("load_ts") < F.lit(day + dt.timedelta(days=LOADED_AFTER + 1)).cast("timestamp")
    return t.replaced(**known | {"booking_legs": known["booking_legs"].where(loaded)})


def last_forecast_day(t: Tables, hi: int = DEFAULTS.dtd_hi) -> dt.date:
    """The day ``hi`` days before the latest departure that has capacity at every DTD of the grid."""
    rows = sch.scheduled_capacity(staged_schedule(t), staged_capacity(t))
    rows = rows.where((F.col("haul_cd") == DEFAULTS.short_haul) & in_ranges("opg_flt_no", DEFAULTS.flight_ranges))
    last = fo.complete_flights(fo.with_dtd(rows), DEFAULTS.dtd_grid).agg(F.max("local_dep_dt")).first()[0]
    if last is None:
        raise ValueError("no complete flight to forecast")
    return last - dt.timedelta(days=hi)


def _departed_by(clean: CleanPanel, layout: ft.FeatureLayout, day: dt.date) -> TrainingSets:
    """Vectors of every flight that departed by ``day`` as one train split."""
    vec = ft.flight_vectors(clean.rows.where(F.col("local_dep_dt") <= F.lit(day)), layout).where("label IS NOT NULL")
    vec = stored(vec.withColumn("split", F.lit("train")), "daily-training")
    layout = ft.with_market_means(layout, vec)
    return TrainingSets(ft.fill_market(vec, layout), layout, {})


def _due_vectors(ahead: CleanPanel, layout: ft.FeatureLayout, day: dt.date, before: int, horizon: int) -> DataFrame:
    """Vectors of the flights departing more than ``before`` and up to ``horizon`` days after ``day``."""
    days_left = F.datediff("local_dep_dt", F.lit(day))
    due = ahead.rows.where((days_left > before) & (days_left <= horizon) & (F.col("snapshot_dt") <= F.lit(day)))
    return ft.fill_market(ft.flight_vectors(due, layout, with_label=False), layout)


def daily_forecast_run(
    spark: SparkSession,
    base_dir: str,
    day: dt.date | None = None,
    kind: str = "ridge",
    out_path: str | None = None,
) -> DataFrame:
    """Forecast every flight departing in the six weeks after ``day`` from what was known by that day.

    A flight is forecast at the smallest horizon of the DTD grid whose snapshots all exist by
    ``day``, by a model fitted on flights departed by then. For each horizon the model and the
    flights' vectors are stored, and the stored vectors are scored after their layout is checked
    against the model's. The forecast is written as comma-separated files too. ``day`` is by
    default the latest one with a full six weeks of departures after it.
    """
    t = Tables(spark, base_dir)
    day = day or last_forecast_day(t)
    known = known_by(t, day)
    past = build_clean_panel(known, drop_incomplete=False, keep_base=True)
    ahead = build_clean_panel(known, forecast=True, drop_incomplete=False, keep_base=True)
    levels = ft.group_levels(t.route_groups)
    grid = DEFAULTS.dtd_grid
    folder = fresh_dir(spark, "daily-forecast")
    parts = []
    for before, horizon in zip((0, *grid), grid):
        layout = ft.FeatureLayout(tuple(fo.kept_dtds(grid, horizon)), levels)
        ts = _departed_by(past, layout, day)
        model_path = save_model(spark, fit_model(ts, kind), ts.layout, f"{folder}/model-{horizon}")

        vec = _due_vectors(ahead, ts.layout, day, before, horizon)
        save_forecast_vectors(vec, ts.layout, f"{folder}/vectors-{horizon}")

        model, model_layout = load_model(spark, model_path)
        vec, layout = load_forecast_vectors(spark, f"{folder}/vectors-{horizon}")
        check_layout(model_layout, layout)
        ft.check_levels(vec, model_layout)
        parts.append(forecast_columns(model.transform(vec).withColumn("horizon", F.lit(horizon)), "horizon"))
    out = stored(reduce(DataFrame.unionByName, parts), "daily-forecast-rows")
    write_forecast(out, out_path or f"{folder}/forecast")
    return out


def weekly_run_days(t: Tables) -> list[dt.date]:
    """The last forecast day and every seventh day before it that lies after the training dates, in order."""
    last, trained = last_forecast_day(t), fo.split_bounds(split_dates(t))["train"][1]
    return [last - dt.timedelta(days=k) for k in range(0, max(1, (last - trained).days), 7)][::-1]


def held_by_known_day(t: Tables, snapshot_days: set[dt.date]) -> DataFrame:
    """Held bookings of the snapshot days, apart for each day ``known_on`` from which on ``known_by`` includes their rows."""
    read = t.booking_legs.where(F.col("snapshot_dt").isin(*sorted(snapshot_days)) & F.col("load_ts").isNotNull())
    known_on = F.greatest("snapshot_dt", F.date_sub(F.to_date("load_ts"), LOADED_AFTER))
    rows = bk.scored_booking_rows(read, t.booking_scores).withColumn("known_on", known_on)
    return stored(bk.held_sums(rows, (*bk.HELD_KEY, "known_on")), "held-by-known-day")


def held_known_by(held: DataFrame, day: dt.date, snapshot_days: set[dt.date]) -> DataFrame:
    """The held bookings of the snapshot days as they were known by ``day``, from ``held_by_known_day``."""
    known = held.where((F.col("known_on") <= F.lit(day)) & F.col("snapshot_dt").isin(*sorted(snapshot_days)))
    sums = [f.name for f in held.schema if f.name not in (*bk.HELD_KEY, "known_on")]
    return known.groupBy(*bk.HELD_KEY).agg(*[F.sum(c).cast(held.schema[c].dataType).alias(c) for c in sums])


def with_departures(t: Tables, day: dt.date, hi: int = DEFAULTS.dtd_hi) -> Tables:
    """The tables with fares, seats and coupons only of flights up to ``hi`` days after ``day``, or a year before (coupons)."""

    def near(name: str, column: str, offset: int = 0) -> DataFrame:
        # A few days more, as local and GMT dates differ.
        first, last = day - dt.timedelta(days=offset + 3), day + dt.timedelta(days=hi + 3 - offset)
        return getattr(t, name).where(F.col(column).between(F.lit(first), F.lit(last)))

    return t.replaced(
        fare_obs=near("fare_obs", "dep_dt"), seat_inventory=near("seat_inventory", "local_flt_dt"),
        coupons=near("coupons", "upl_dt", DEFAULTS.hist_offset_days),
    )


def forecast_revisions(
    spark: SparkSession, base_dir: str, days: list[dt.date] | None = None, kind: str = "ridge", side_by_side: int = 4
) -> DataFrame:
    """Weekly forecast runs of past months replayed: each flight's forecast on every run beside what finally flew.

    The flights of a run and their horizons are those of ``daily_forecast_run``, and a run knows only what was known
    by its day. There is one model per horizon, fitted once on flights departed by the first run, so forecasts
    move with the bookings alone. ``revision`` is the change since the run seven days earlier. Runs don't
    depend on each other, so ``side_by_side`` of them are built at a time, each from the snapshots of its last six weeks.
    The bookings are summed once for all runs.
    """
    t = Tables(spark, base_dir)
    days = sorted(days or weekly_run_days(t))
    past = build_clean_panel(known_by(t, days[0]), drop_incomplete=False)
    levels, grid = ft.group_levels(t.route_groups), DEFAULTS.dtd_grid
    models = []
    for before, horizon in zip((0, *grid), grid):
        ts = _departed_by(past, ft.FeatureLayout(tuple(fo.kept_dtds(grid, horizon)), levels), days[0])
        models.append((before, horizon, ts.layout, fit_model(ts, kind)))

    windows = {day: {day - dt.timedelta(days=k) for k in range(DEFAULTS.dtd_hi)} for day in days}
    held = held_by_known_day(t, pn.read_days(set().union(*windows.values())))

    def run(day: dt.date) -> DataFrame:
        known = with_departures(known_by(t, day), day)
        held_then = held_known_by(held, day, pn.read_days(windows[day]))
        # All days of the window are kept: which of them lie on the grid must not depend on the window's flights.
        ahead = build_clean_panel(known, forecast=True, every=1, drop_incomplete=False, snapshot_days=windows[day], held=held_then)
        parts = [
            forecast_columns(model.transform(_due_vectors(ahead, layout, day, before, horizon)).withColumn("horizon", F.lit(horizon)), "horizon")
            for before, horizon, layout, model in models
        ]
        return stored(reduce(DataFrame.unionByName, parts).withColumn("run_dt", F.lit(day)), "forecast-run")

    with ThreadPoolExecutor(side_by_side) as pool:
        runs = reduce(DataFrame.unionByName, pool.map(run, days))
    # A flight appears in one run a week for six weeks.
    flight = Window.partitionBy("opg_flt_no", "local_flt_dt").orderBy("run_dt")
    week_ago = F.lag("run_dt").over(flight) == F.date_sub("run_dt", 7)
    revision = F.when(week_ago, F.col("predicted_flown_pax") - F.lag("predicted_flown_pax").over(flight))
    flown = fl.flight_label(flown_pax_once(t)).select(
        "opg_flt_no", F.col("local_dep_dt").alias("local_flt_dt"), F.col("label").cast("long").alias("flown_pax")
    )
    return runs.withColumn("revision", revision).join(flown, ["opg_flt_no", "local_flt_dt"], "left").select(
        "run_dt", "opg_flt_no", "local_flt_dt", "horizon", "predicted_flown_pax", "revision", "flown_pax"
    )
