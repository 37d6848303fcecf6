"""Business constants, kept in one place so every job can override them."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Defaults:
    """Default parameters of the airline whose demand is modelled.

    Every job takes these as keyword arguments; this record only gathers the
    values used when a caller does not pass its own.
    """

    # Operating and marketing carrier code of the modelled airline.
    carrier: str = "ZX"
    # Hub airports; a fare route counts when it starts or ends at one of them.
    hubs: tuple[str, ...] = ("XHA", "XHB")
    # Short-haul class in the station-pair dimension.
    short_haul: str = "S"
    # Flight-number ranges kept by the cleaning step (both ends inclusive).
    flight_ranges: tuple[tuple[int, int], ...] = ((300, 1999), (2500, 2999))
    # Days-to-departure window of the panel and the lookback in days.
    dtd_lo: int = 7
    dtd_hi: int = 42
    lookback_days: int = 28
    # Pickup lags in days: weekly and four-weekly.
    lags: tuple[int, ...] = (7, 28)
    # Offset to the same flight a year earlier.
    hist_offset_days: int = 365
    # Business-purpose threshold on the booking score (strictly above).
    business_threshold: float = 0.5
    # Grid of days to departure used by the feature vector.
    dtd_grid: tuple[int, ...] = (7, 14, 21, 28, 35, 42)
    # Cabins of short-haul flights, in feature order.
    cabins: tuple[str, ...] = ("C", "M")
    # Fare history window (inclusive).
    fare_start: dt.date = dt.date(2018, 3, 1)
    fare_end: dt.date = dt.date(2020, 2, 1)
    # Seat-availability extract: window, tracked class and checkpoints.
    avail_start: dt.date = dt.date(2018, 3, 1)
    avail_end: dt.date = dt.date(2020, 3, 31)
    avail_class: str = "X"
    avail_subclass: int = 7
    avail_segment: str = "S"
    avail_max_dtd: int = 90
    # Share of distinct flight dates held out for test, latest first.
    test_fraction: float = 0.25


DEFAULTS = Defaults()
