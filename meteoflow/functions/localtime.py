"""Local wall-clock text with the zone abbreviation in force at the instant.

Spark's ``date_format(..., 'z')`` prints the session zone, not a per-row zone,
so the offset and abbreviation come from a small dimension: for every zone of
the registry, the intervals during which its UTC offset and abbreviation are
constant, split by UTC year (all before 1970 as one) so that a reading joins on
(zone, year) and checks at most a few intervals.  The dimension is computed per zone on executors with
the IANA database that ships with Python (``zoneinfo``); its size is bounded by
the database (about 600 zones), never by the readings, so it is broadcast.
"""

from __future__ import annotations

from calendar import isleap
from collections.abc import Iterator
from datetime import date, datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.timeparse import utc_wall_clock

# The first block holds all clock changes from before 1970, which few readings need.
FIRST_YEAR = 1969
_FIRST_CLOCKS = 1830
LAST_YEAR = 2128
# Future clock changes follow fixed rules such as "last Sunday of March", so a later year has those of any year with
# the same weekdays and number of days; the last 28 years hold every such calendar.
_CALENDAR_YEARS = range(LAST_YEAR - 27, LAST_YEAR + 1)
_SCAN_STEP_SECONDS = 2 * 86400
_FAR_PAST = -(2 ** 62)
_FAR_FUTURE = 2 ** 62

ZONE_INTERVAL_SCHEMA = ("zone string, year int, start_us long, end_us long, "
                        "offset_seconds int, abbreviation string")


def _state(tz, second: int) -> tuple[int, str]:
    local = datetime.fromtimestamp(second, tz)
    return int(local.utcoffset().total_seconds()), local.tzname()


def zone_transitions(name: str) -> list[tuple[int, int, int, str]]:
    """[(start_s, end_s, offset_s, abbreviation)] for one zone, or [] if not an IANA name."""
    from zoneinfo import ZoneInfo, available_timezones

    if name is None or name not in _valid_names(available_timezones):
        return []
    tz = ZoneInfo(name)
    lo = int(datetime(_FIRST_CLOCKS, 1, 1, tzinfo=timezone.utc).timestamp())
    hi = int(datetime(LAST_YEAR + 1, 1, 1, tzinfo=timezone.utc).timestamp())
    starts = [(_FAR_PAST, _state(tz, lo))]
    prev_s, prev_state = lo, starts[0][1]
    s = lo + _SCAN_STEP_SECONDS
    while s <= hi:
        cur = _state(tz, s)
        if cur != prev_state:
            a, b = prev_s, s            # first second with the new state lies in (a, b]
            while b - a > 1:
                mid = (a + b) // 2
                if _state(tz, mid) == prev_state:
                    a = mid
                else:
                    b = mid
            starts.append((b, _state(tz, b)))
            prev_state = _state(tz, b)
            prev_s = b
            continue
        prev_s = s
        s += _SCAN_STEP_SECONDS
    out = []
    for i, (start, (offset, abbr)) in enumerate(starts):
        end = starts[i + 1][0] if i + 1 < len(starts) else _FAR_FUTURE
        out.append((start, end, offset, abbr))
    return out


_VALID: set[str] | None = None


def _valid_names(loader) -> set[str]:
    global _VALID
    if _VALID is None:
        _VALID = set(loader())
    return _VALID


def _year_bounds(year: int) -> tuple[int, int]:
    a = int(datetime(year, 1, 1, tzinfo=timezone.utc).timestamp())
    b = int(datetime(year + 1, 1, 1, tzinfo=timezone.utc).timestamp())
    return a, b


def _zone_rows(name: str) -> list[tuple]:
    rows = []
    for start, end, offset, abbr in zone_transitions(name):
        for year in range(FIRST_YEAR, LAST_YEAR + 1):
            ya, yb = _year_bounds(year)
            if year == FIRST_YEAR:
                ya = _FAR_PAST
            if year == LAST_YEAR:
                yb = _FAR_FUTURE
            a, b = max(start, ya), min(end, yb)
            if a < b:
                scale = lambda s: s if abs(s) >= 2 ** 61 else s * 1_000_000
                rows.append((name, year, scale(a), scale(b), offset, abbr))
    return rows


def _build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for name in pdf["zone"].tolist():
            rows.extend(_zone_rows(name))
        yield pd.DataFrame(rows, columns=["zone", "year", "start_us", "end_us",
                                          "offset_seconds", "abbreviation"])


def zone_intervals(zones: DataFrame) -> DataFrame:
    """Offset/abbreviation intervals of the distinct valid zone names in ``zones.zone``.

    Invalid names (not exactly an IANA zone name, case and spaces included)
    produce no rows, which is how callers recognise them.
    """
    distinct = zones.select("zone").where(F.col("zone").isNotNull()).distinct()
    spread = distinct.repartition(zones.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInPandas(_build, ZONE_INTERVAL_SCHEMA)


def _calendar(year):
    """Number from 1 to 14 of a year's calendar: weekday of its first day, leap year or not."""
    leap = F.dayofyear(F.make_date(year, F.lit(12), F.lit(31))) - 365
    return F.weekday(F.make_date(year, F.lit(1), F.lit(1))) * 2 + leap + 1


def _same_calendar(year):
    """A year of the interval table with the calendar of ``year``."""
    years = {date(y, 1, 1).weekday() * 2 + isleap(y): y for y in _CALENDAR_YEARS}
    return F.element_at(F.array(*[F.lit(years[i]) for i in range(14)]), _calendar(year))


def join_local_time(rows: DataFrame, intervals: DataFrame, zone_col: str, instant_col: str,
                    raw_col: str, out_col: str = "local_timestamp") -> DataFrame:
    """Add ``out_col``: the instant as 'YYYY-MM-DD HH:MM:SS ABBR' in the row's zone.

    When the instant is NULL or the zone is not a valid name the raw text is
    returned unchanged.
    """
    wall = utc_wall_clock(F.col(instant_col))
    # Columns of their own are worked out once for each row, however often they are used.
    year = F.col("__utc_year")
    later = year > LAST_YEAR
    year_key = F.when(later, _same_calendar(year)).otherwise(F.greatest(year, F.lit(FIRST_YEAR)))
    days = F.when(later, F.datediff(F.make_date(year, F.lit(1), F.lit(1)), F.make_date(F.col("__year"), F.lit(1), F.lit(1)))).otherwise(0)
    r = rows.withColumn("__utc_year", F.year(wall)).withColumn("__year", year_key).withColumn(
        "__us", F.unix_micros(F.col(instant_col)) - days.cast("long") * F.lit(86_400_000_000))
    iv = F.broadcast(intervals.select(
        F.col("zone").alias("__zone"), F.col("year").alias("__iyear"), "start_us", "end_us",
        "offset_seconds", "abbreviation"))
    joined = r.join(iv, (F.col(zone_col) == F.col("__zone")) & (F.col("__year") == F.col("__iyear"))
                    & (F.col("__us") >= F.col("start_us")) & (F.col("__us") < F.col("end_us")), "left")
    local = F.date_format(F.timestamp_add("SECOND", F.col("offset_seconds"), wall), "yyyy-MM-dd HH:mm:ss")
    text = F.when(F.col("abbreviation").isNotNull(),
                  F.concat(local, F.lit(" "), F.col("abbreviation"))).otherwise(F.col(raw_col))
    return (joined.withColumn(out_col, text)
            .drop("__utc_year", "__year", "__us", "__zone", "__iyear", "start_us", "end_us", "offset_seconds", "abbreviation"))


