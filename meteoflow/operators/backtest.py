"""How far a short-term trend would have missed each next temperature, on past readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MINUTE, _HOUR = 60_000_000, 3_600_000_000


def nowcast_backtest(enriched: DataFrame, lookback_hours: int = 3, gap_minutes: int = 30, block_hours: int = 6) -> DataFrame:
    """Mean error, per city, of a straight line through the last hours, and of repeating the last temperature.

    A point is the mean of the distinct temperatures of a city at one time. It is forecast from the point before it, L,
    if that is at most ``gap_minutes`` older, by the least-squares line through the points from ``lookback_hours``
    before L up to L. Points are cut into blocks of hours, each with copies of the points that it looks back to, so a
    city with most readings is spread over many tasks and the sums of a line stay small and exact.
    """
    points = (enriched.where("temperature_c IS NOT NULL AND event_time IS NOT NULL")
              .groupBy("city", F.unix_micros("event_time").alias("us")).agg(F.expr("avg(DISTINCT temperature_c)").alias("t")))
    block = block_hours * _HOUR
    own = F.floor(F.col("us") / block)
    following = F.floor((F.col("us") + lookback_hours * _HOUR + gap_minutes * _MINUTE) / block)
    dealt = points.select("*", own.alias("own"), F.explode(F.sequence(own, following)).alias("block"))
    x = (F.col("us") - F.col("block") * block) / _HOUR
    rows = dealt.withColumns({"x": x, "xx": x * x, "xt": x * F.col("t"), "n": F.lit(1.0)})
    order = Window.partitionBy("city", "block").orderBy("us")
    upto = order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = order.rangeBetween(Window.unboundedPreceding, -lookback_hours * _HOUR - 1)
    sums = {f"s_{c}": F.sum(c).over(upto) - F.coalesce(F.sum(c).over(before), F.lit(0.0)) for c in ("n", "x", "t", "xx", "xt")}
    last = rows.withColumns(sums).withColumns({f"l_{c}": F.lag(c).over(order) for c in ("us", "t", *sums)})
    spread = F.col("l_s_n") * F.col("l_s_xx") - F.col("l_s_x") * F.col("l_s_x")
    slope = (F.col("l_s_n") * F.col("l_s_xt") - F.col("l_s_x") * F.col("l_s_t")) / spread
    trend = F.when(F.col("l_s_n") < 1.5, F.col("l_t")).otherwise((F.col("l_s_t") + slope * (F.col("l_s_n") * F.col("x") - F.col("l_s_x"))) / F.col("l_s_n"))
    tested = last.where((F.col("own") == F.col("block")) & (F.col("us") - F.col("l_us") <= gap_minutes * _MINUTE))
    return tested.groupBy("city").agg(F.count(F.lit(1)).alias("forecasts"), F.avg(F.abs(trend - F.col("t"))).alias("trend_error"),
                                      F.avg(F.abs(F.col("l_t") - F.col("t"))).alias("last_error"))
