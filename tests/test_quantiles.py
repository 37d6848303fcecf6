"""Pickup quartiles against exact ones."""

from __future__ import annotations

from oracle import assert_same, duck

from loadcurve.functions.constants import DEFAULTS
from loadcurve.plans import bookings

EXACT_QUANTILES = f"""
WITH p AS ({bookings.BOOKING_PICKUP_SQL})
SELECT CAST(local_upl_dt - snapshot_dt AS INTEGER) AS dtd, cbn_cd, count(*) AS n,
       quantile_disc(held_psjs_vlw, 0.25) AS p25, quantile_disc(held_psjs_vlw, 0.5) AS p50, quantile_disc(held_psjs_vlw, 0.75) AS p75
FROM p WHERE local_upl_dt - snapshot_dt IN {DEFAULTS.dtd_grid} GROUP BY ALL
"""


def test_pickup_quantiles_are_exact_for_few_rows(spark, sf001):
    assert assert_same(bookings.pickup_quantiles(spark, sf001), duck(sf001), EXACT_QUANTILES) > 0
