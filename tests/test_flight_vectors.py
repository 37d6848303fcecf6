"""Feature vectors position by position, and the fills of missing fares, on flights made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loadcurve.operators import features as ft
from loadcurve.operators.panel import MEASURES

LAYOUT = ft.FeatureLayout((7, 14), ("east", "north", "west"))
DAY = dt.date(2019, 6, 1)


def panel_row(flight, dtd, cabin, own_price):
    """Measure i of a row is dtd * 1000 + i, plus 100 in cabin M, so every value names its place."""
    m = cabin == "M"
    measures = [dtd * 1000 + 100 * m + i for i in range(14)]
    return (flight, DAY, dtd, cabin, *measures, float(dtd + 50), own_price, dtd + 3, 7, 150 if m else 20, 90 if m else 11,
            "north", 80 if m else 9)


def panel(spark, rows):
    measures = ", ".join(f"{m} long" for m in MEASURES)
    return spark.createDataFrame(rows, (
        f"opg_flt_no int, local_dep_dt date, dtd int, cbn_cd string, {measures}, min_comp_price double, min_own_price double, "
        "seats_avl int, dow_no int, capacity int, psjs_ly long, macro_group_nm string, flown_pax long"
    ))


def full_flight(flight, price_7, price_14):
    return [panel_row(flight, d, c, p) for d, p in ((14, price_14), (7, price_7)) for c in ("M", "C")]


def test_every_position_of_a_vector(spark):
    row = ft.flight_vectors(panel(spark, full_flight(601, 70.0, 64.0)), LAYOUT).first()
    assert row["features"] == [
        *range(7000, 7014), *range(7100, 7114), *range(14000, 14014), *range(14100, 14114),
        57.0, 64.0,  # competitor fare at DTD 7 and 14
        70.0, 64.0,  # own fare
        10.0, 17.0,  # seats for sale
        7.0, 2019.0, 6.0, 1.0, 11.0, 90.0, 20.0, 150.0,
        1.0, 0.0,  # north, west; the first level has no indicator
    ]
    assert (row["total_capacity"], row["label"], len(row["features"])) == (170, 89.0, LAYOUT.width)


def test_flight_with_a_gap_has_no_vector(spark):
    rows = full_flight(601, 70.0, 64.0)
    assert ft.flight_vectors(panel(spark, rows[:-1]), LAYOUT).count() == 0
    assert ft.flight_vectors(panel(spark, [*rows[:-1], rows[0]]), LAYOUT).count() == 0


def test_missing_fare_reads_as_the_mean_and_not_as_free(spark):
    rows = full_flight(601, 70.0, None) + full_flight(602, 90.0, 40.0) + full_flight(603, None, 60.0)
    vectors = ft.flight_vectors(panel(spark, rows), LAYOUT)
    layout = ft.with_market_means(LAYOUT, vectors)
    assert layout.fills == (57.0, 64.0, 80.0, 50.0, 10.0, 17.0)
    filled = ft.fill_market(vectors, layout).select("opg_flt_no", F.slice("features", 59, 2).alias("own"), F.size("features"))
    assert sorted(filled.collect()) == [(601, [70.0, 50.0], 72), (602, [90.0, 40.0], 72), (603, [80.0, 60.0], 72)]
    assert ft.FeatureLayout.from_json(layout.to_json()).fills == layout.fills
