"""Flight-load analytics on Spark.

The package turns daily booking snapshots, versioned schedules and capacity,
flown coupons, competitor fares and seat availability into a point-in-time
snapshot panel, builds one feature vector per flight, fits regression models
and forecasts each flight's flown passengers and seat factor.

Layout:

* ``functions``  column expressions shared by every job (revenue, dates, codes)
* ``sources``    table readers, file readers and writers, staging-table helpers
* ``operators``  DataFrame -> DataFrame building blocks (staging, panel, market,
                 features, diagnostics, data quality)
* ``models``     distributed estimators and evaluation metrics
* ``plans``      end-to-end jobs that read a folder of tables and return a result
* ``streaming``  Structured Streaming versions of the held and fare roll-ups
"""

__all__ = ["functions", "sources", "operators", "models", "plans", "streaming"]
