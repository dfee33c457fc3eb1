"""Stations beside each other: nearest neighbours on the sphere, faulty sensors, and hours without a reading."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.timeparse import utc_hour, utc_instant
from meteoflow.session import checkpoint_dir

NEIGHBOURS = 5
#: Edge of the first cells, in radii of the sphere (6 km on Earth), and how much longer each next one is.
_FIRST_CELL, _STEP = 2.0 ** -10, 4


def _points(stations: DataFrame) -> DataFrame:
    """Located stations with their position in radians and as a point on the unit sphere."""
    located = stations.where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return located.select("station_id", lat.alias("lat"), lon.alias("lon"), (F.cos(lat) * F.cos(lon)).alias("x"),
                          (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))


def _half_chord_squared() -> Column:
    """Grows with the great-circle distance of ``a`` and ``b``, and stays exact for close points."""
    squared = lambda x: x * x
    return squared(F.sin((F.col("a.lat") - F.col("b.lat")) / 2)) + F.cos("a.lat") * F.cos("b.lat") * squared(F.sin((F.col("a.lon") - F.col("b.lon")) / 2))


def nearest_stations(stations: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """``station_id``, ``neighbour_id`` and ``place`` (from 1) of the ``count`` nearest other located stations.

    Points are put into cubic cells, and each station looks into the 27 cells around it, which hold all that is within
    one edge. Stations that find enough there are done; the others go on with larger cells until one holds everything.
    So where stations are dense only small cells are searched. Ties go to the smaller ``station_id``.
    """
    checkpoint_dir(stations.sparkSession)
    points = _points(stations).checkpoint()
    open_, found, edge = points, [], _FIRST_CELL
    while True:
        whole = edge >= 2
        cell = lambda axis: F.floor(F.col(axis) / edge) if not whole else F.lit(0)
        around = [F.explode(F.sequence(cell(a) - 1, cell(a) + 1)).alias(f"c{a}") if not whole else F.lit(0).alias(f"c{a}") for a in "xyz"]
        wide = reduce(lambda df, c: df.select("*", c), around, open_).alias("a")
        targets = points.select("*", *[cell(a).alias(f"c{a}") for a in "xyz"]).alias("b")
        met = wide.join(targets, [F.col(f"a.c{a}") == F.col(f"b.c{a}") for a in "xyz"]).where("a.station_id <> b.station_id")
        near = met.select(F.col("a.station_id").alias("station_id"), F.struct(_half_chord_squared().alias("far"), F.col("b.station_id").alias("id")).alias("b"))
        if not whole:
            near = near.where(F.col("b.far") <= edge * edge / 4)
        best = near.groupBy("station_id").agg(F.slice(F.array_sort(F.collect_list("b")), 1, count).alias("best"))
        if whole:
            found.append(best)
            break
        best = best.where(F.size("best") == count).checkpoint()
        found.append(best)
        open_ = open_.join(best, "station_id", "left_anti").checkpoint()
        if open_.isEmpty():
            break
        edge *= _STEP
    every = reduce(DataFrame.unionByName, found)
    return every.select("station_id", F.posexplode("best").alias("place", "b")).select(
        "station_id", F.col("b.id").alias("neighbour_id"), (F.col("place") + 1).alias("place"))


def neighbour_check(stations: DataFrame, rollup: DataFrame) -> DataFrame:
    """Each station's hourly temperature against the median of its nearest stations, from an hourly rollup by city."""
    hourly = rollup.where("temp_avg IS NOT NULL").select("city", "hour", "temp_avg")
    own = _points(stations).select("station_id").join(stations.select("station_id", "city"), "station_id").join(hourly, "city")
    cities = stations.select(F.col("station_id").alias("neighbour_id"), "city")
    beside = nearest_stations(stations).join(cities, "neighbour_id").join(hourly, "city")
    temps = beside.groupBy("station_id", "hour").agg(F.array_sort(F.collect_list("temp_avg")).alias("temps"))
    n = F.size("temps")
    median = (F.get("temps", F.floor((n - 1) / 2).cast("int")) + F.get("temps", F.floor(n / 2).cast("int"))) / 2
    return own.join(temps.select("station_id", "hour", n.alias("n"), median.alias("neighbour_median")), ["station_id", "hour"], "left").select(
        "station_id", "city", "hour", "temp_avg", F.coalesce("n", F.lit(0)).alias("neighbours_reporting"), "neighbour_median",
        F.round(F.col("temp_avg") - F.col("neighbour_median"), 9).alias("difference"))


def station_coverage(stations: DataFrame, enriched: DataFrame, start: str, hours: int) -> DataFrame:
    """Distinct reading times per station and hour of a period, zero where it was silent."""
    counts = (enriched.where(F.col("event_time").isNotNull() & (F.col("event_time") >= utc_instant(start)))
              .groupBy("city", utc_hour(F.col("event_time")).alias("hour")).agg(F.count_distinct("event_time").alias("readings")))
    every = F.explode(F.transform(F.sequence(F.lit(0), F.lit(hours - 1)), lambda i: F.timestamp_add("HOUR", i, utc_instant(start))))
    readings = F.coalesce("readings", F.lit(0))
    return (stations.select("station_id", "city", every.alias("hour")).join(counts, ["city", "hour"], "left")
            .select("station_id", "city", "hour", readings.alias("readings"), (readings > 0).alias("reported")))
