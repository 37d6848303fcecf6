"""The flight feature vector and its layout.

Per flight, take the ``D`` DTDs ascending and, for each, cabin C then M:

* ``28D`` booking measures: the fourteen measures of each (DTD, cabin)
* ``3D`` market values: lowest competitor fare, lowest own fare, seats for sale
* ``8`` constants: weekday, year, month, day, last-year passengers C and M,
  capacity C and M
* ``K - 1`` route-group indicators, levels sorted, the first level dropped

so the width is ``31D + 8 + (K - 1)``. The layout is stored with a model,
so forecasting can refuse data whose layout differs.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.functions.constants import DEFAULTS
from loadcurve.operators.flights import FLIGHT
from loadcurve.operators.panel import MEASURES

MARKET = ("min_comp_price", "min_own_price", "seats_avl")
CONSTANTS = ("dow_no", "year", "month", "day", "psjs_ly_c", "psjs_ly_m", "capacity_c", "capacity_m")


@dataclass(frozen=True)
class FeatureLayout:
    """DTDs, cabins and route-group levels that fix every vector position.

    ``fills`` holds, for each market position in order, the value that stands in for
    a missing fare or seat count: its mean over the flights a model is trained on.
    """

    dtds: tuple[int, ...]
    levels: tuple[str, ...]
    cabins: tuple[str, ...] = DEFAULTS.cabins
    fills: tuple[float, ...] = field(default=(), compare=False)

    @property
    def n_dtds(self) -> int:
        return len(self.dtds)

    @property
    def width(self) -> int:
        return len(MEASURES) * len(self.cabins) * self.n_dtds + len(MARKET) * self.n_dtds + len(CONSTANTS) + len(self.indicators)

    @property
    def market_width(self) -> int:
        return len(MARKET) * self.n_dtds

    @property
    def observation_width(self) -> int:
        return len(MEASURES)

    @property
    def indicators(self) -> tuple[str, ...]:
        return tuple(self.levels[1:])

    def positions(self) -> list[tuple[int, str, int | None, str | None]]:
        """(position, name, dtd, cabin) for every position of the vector."""
        out: list[tuple[int, str, int | None, str | None]] = []
        for d in self.dtds:
            for c in self.cabins:
                for m in MEASURES:
                    out.append((len(out), m, d, c))
        for m in MARKET:
            for d in self.dtds:
                out.append((len(out), m, d, None))
        for m in CONSTANTS:
            out.append((len(out), m, None, None))
        for lv in self.indicators:
            out.append((len(out), lv, None, None))
        return out

    def to_json(self) -> str:
        parts = {"dtds": self.dtds, "levels": self.levels, "cabins": self.cabins, "fills": self.fills}
        return json.dumps({name: list(values) for name, values in parts.items()})

    @staticmethod
    def from_json(text: str) -> FeatureLayout:
        d = json.loads(text)
        return FeatureLayout(tuple(d["dtds"]), tuple(d["levels"]), tuple(d["cabins"]), tuple(d["fills"]))


def group_levels(groups: DataFrame) -> tuple[str, ...]:
    """Route-group levels in ascending code-point order (a fixed, small dimension)."""
    return tuple(sorted(r[0] for r in groups.select("macro_group_nm").distinct().collect() if r[0] is not None))


def layout_frame(spark: SparkSession, layout: FeatureLayout) -> DataFrame:
    """The layout as a table: position, name, dtd, cabin."""
    return spark.createDataFrame(layout.positions(), "position int, name string, dtd int, cabin string")


def indicator_array(group_col: str, layout: FeatureLayout):
    """One 0.0/1.0 per kept level, in order."""
    return F.array(*[F.coalesce(F.col(group_col) == F.lit(lv), F.lit(False)).cast("double") for lv in layout.indicators])


def route_group_encoding(legs: DataFrame, groups: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Indicator arrays per leg by the destination's route group; legs without one are left out."""
    grp = groups.select(F.col("dest").alias("dsg_stn_cd"), F.col("macro_group_nm").alias("group"))
    out = legs.join(grp, "dsg_stn_cd", "inner")
    return out.select(*[c for c in legs.columns], "group", indicator_array("group", layout).alias("indicators"))


def _element(i: int):
    """A one-argument lambda reading position ``i`` of a row's market array."""
    return lambda r: r["k"][i]


def flight_vectors(rows: DataFrame, layout: FeatureLayout, with_label: bool = True) -> DataFrame:
    """One feature vector per complete flight, from cleaned panel rows.

    ``rows`` are the panel rows of the flight at the layout's DTDs. One
    ``groupBy`` collects each flight's ``2D`` rows (a bounded group), sorts
    them by (DTD, cabin) and builds the vector with array functions that run
    in the JVM. Flights without exactly one row per (DTD, cabin) are dropped.
    A fare or seat count that is missing stays null until ``fill_market``.
    With ``with_label`` the label is the flown passengers of C plus M.
    """
    need = layout.n_dtds * len(layout.cabins)
    kept = rows.where(F.col("dtd").isin(*layout.dtds) & F.col("cbn_cd").isin(*layout.cabins))
    row_struct = F.struct(
        F.col("dtd").cast("int").alias("dtd"),
        F.col("cbn_cd").alias("cbn"),
        F.array(*[F.col(m).cast("double") for m in MEASURES]).alias("m"),
        F.array(*[F.col(m).cast("double") for m in MARKET]).alias("k"),
    )
    c0 = layout.cabins[0]
    aggs = [
        F.array_sort(F.collect_list(row_struct)).alias("_rows"),
        F.count_distinct("dtd", "cbn_cd").alias("_pairs"),
        F.min_by("dow_no", F.struct("dtd", "cbn_cd")).cast("double").alias("dow_no"),
        F.min("capacity").cast("double").alias("capacity_c"),
        F.max("capacity").cast("double").alias("capacity_m"),
        F.min("psjs_ly").cast("double").alias("psjs_ly_c"),
        F.max("psjs_ly").cast("double").alias("psjs_ly_m"),
        F.min_by("macro_group_nm", F.struct("dtd", "cbn_cd")).alias("group"),
    ]
    if with_label:
        for cab in layout.cabins:
            aggs.append(F.max(F.when(F.col("cbn_cd") == cab, F.col("flown_pax"))).alias(f"_fp_{cab}"))
    agg = kept.groupBy(*FLIGHT).agg(*aggs).where((F.size("_rows") == need) & (F.col("_pairs") == need))
    booking = F.flatten(F.transform("_rows", lambda r: r["m"]))
    first_cabin = F.filter("_rows", lambda r: r["cbn"] == F.lit(c0))
    market = F.flatten(F.array(*[F.transform(first_cabin, _element(i)) for i in range(len(MARKET))]))
    consts = F.array(
        F.col("dow_no"),
        F.year("local_dep_dt").cast("double"),
        F.month("local_dep_dt").cast("double"),
        F.dayofmonth("local_dep_dt").cast("double"),
        F.col("psjs_ly_c"),
        F.col("psjs_ly_m"),
        F.col("capacity_c"),
        F.col("capacity_m"),
    )
    features = F.concat(booking, market, consts, indicator_array("group", layout))
    cols = [
        *FLIGHT,
        (F.col("capacity_c") + F.col("capacity_m")).cast("int").alias("total_capacity"),
        F.col("group"),
        features.alias("features"),
    ]
    if with_label:
        label = None
        for cab in layout.cabins:
            term = F.coalesce(F.col(f"_fp_{cab}").cast("double"), F.lit(0.0))
            label = term if label is None else label + term
        flown_any = F.greatest(*[F.col(f"_fp_{cab}").isNotNull() for cab in layout.cabins])
        cols.append(F.when(flown_any, label).alias("label"))
    return agg.select(*cols)


def with_market_means(layout: FeatureLayout, vectors: DataFrame) -> FeatureLayout:
    """The layout with the mean of every market position over ``vectors`` as its fill (0 where no flight has a value).

    Means are rounded to cents, so they don't depend on the order in which rows are summed.
    """
    if not layout.market_width:
        return layout
    first = layout.observation_width * len(layout.cabins) * layout.n_dtds
    means = [F.round(F.avg(F.col("features")[first + i]), 2) for i in range(layout.market_width)]
    row = vectors.agg(*[m.alias(f"m{i}") for i, m in enumerate(means)]).first()
    return replace(layout, fills=tuple(0.0 if v is None else float(v) for v in row))


def fill_market(vectors: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Vectors whose missing market values read as the layout's fills; all other positions stay."""
    if not layout.market_width:
        return vectors
    first = layout.observation_width * len(layout.cabins) * layout.n_dtds
    fills = F.array(*[F.lit(v) for v in layout.fills])
    market = F.zip_with(F.slice("features", first + 1, layout.market_width), fills, lambda v, fill: F.coalesce(v, fill))
    rest = F.slice("features", first + layout.market_width + 1, layout.width)
    return vectors.withColumn("features", F.concat(F.slice("features", 1, first), market, rest))


def check_levels(vectors: DataFrame, layout: FeatureLayout) -> None:
    """Fail when a flight's route group is not one of the layout's levels."""
    bad = vectors.where(F.col("group").isNotNull() & ~F.col("group").isin(*layout.levels)).limit(1).collect()
    if bad:
        raise ValueError(f"route group {bad[0]['group']!r} is not in the stored levels {list(layout.levels)}")


def describe_vectors(vectors: DataFrame, layout_df: DataFrame, keys: Sequence[str] = FLIGHT) -> DataFrame:
    """Long table of vector values, each named by measure, DTD and cabin (broadcast layout)."""
    long = vectors.select(*keys, F.posexplode("features").alias("position", "value"))
    return long.join(F.broadcast(layout_df), "position").select(*keys, "position", "name", "dtd", "cabin", "value")
