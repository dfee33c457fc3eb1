"""Grading, condition text, alert message and level styling as Columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteoflow import rules
from meteoflow.functions.formatting import finite, fixed


def _map_literal(mapping: dict) -> Column:
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def weather_description(code: Column) -> Column:
    """Condition text of a weather code; unlisted or NULL codes read 'Unknown'."""
    return F.coalesce(F.try_element_at(_map_literal(rules.WEATHER_CODES), code),
                      F.lit(rules.UNKNOWN_CONDITION))


def alert_level(temperature: Column, wind: Column, precipitation: Column, code: Column,
                tiers: list[dict] | None = None) -> Column:
    """Grade a reading: the first tier with a matching condition, else 'normal'.

    Conditions are strict comparisons; NULL and NaN readings match nothing.
    The CASE is generated from the tier list so rules stay configuration.
    """
    t, w, p = finite(temperature), finite(wind), finite(precipitation)
    expr = None
    for tier in tiers or rules.ALERT_TIERS:
        cond = (t > tier["temp_high"]) | (t < tier["temp_low"]) | (w > tier["wind"])
        if tier.get("precip") is not None:
            cond = cond | (p > tier["precip"])
        if tier.get("codes"):
            cond = cond | code.isin(tier["codes"])
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(tier["level"])) if expr is None else expr.when(cond, F.lit(tier["level"]))
    return expr.otherwise(F.lit(rules.NORMAL))


def alert_message(city: Column, level: Column, description: Column, temperature: Column,
                  wind: Column, precipitation: Column, legacy_text: bool = False) -> Column:
    """Headline plus heat/cold, wind and precipitation clauses joined by ' | '.

    ``legacy_text`` keeps the historical wording: a precipitation clause that
    tests wind and prints °C, followed by the misspelt 'preciptation' clause.
    """
    t, w, p = finite(temperature), finite(wind), finite(precipitation)
    headline = F.concat(F.coalesce(city, F.lit("Unknown")), F.lit(": "), F.upper(level),
                        F.lit(" - "), description)
    heat_cold = (F.when(t > rules.MESSAGE_HEAT_ABOVE, F.concat(F.lit("Extreme heat "), fixed(t), F.lit("°C")))
                 .when(t < rules.MESSAGE_COLD_BELOW, F.concat(F.lit("Extreme cold "), fixed(t), F.lit("°C"))))
    winds = F.when(w > rules.MESSAGE_WIND_ABOVE, F.concat(F.lit("High winds "), fixed(w), F.lit(" km/h")))
    if legacy_text:
        precip_parts = [
            F.when(p.isNotNull() & (w > rules.MESSAGE_WIND_ABOVE),
                   F.concat(F.lit("Heavy precipitation "), fixed(p), F.lit("°C"))),
            F.when(p > rules.MESSAGE_PRECIP_ABOVE,
                   F.concat(F.lit("Heavy preciptation "), fixed(p), F.lit(" mm"))),
        ]
    else:
        precip_parts = [F.when(p > rules.MESSAGE_PRECIP_ABOVE,
                               F.concat(F.lit("Heavy precipitation "), fixed(p), F.lit(" mm")))]
    return F.concat_ws(" | ", headline, heat_cold, winds, *precip_parts)


def level_attribute(level: Column, which: str) -> Column:
    """'color', 'icon' or 'marker_color' of a level; unknown levels look normal."""
    idx = {"color": 0, "icon": 1, "marker_color": 2}[which]
    mapping = {k: v[idx] for k, v in rules.LEVEL_ATTRIBUTES.items()}
    default = rules.LEVEL_ATTRIBUTES[rules.DEFAULT_LEVEL_STYLE][idx]
    return F.coalesce(F.try_element_at(_map_literal(mapping), level), F.lit(default))


def level_rank(level: Column) -> Column:
    return F.try_element_at(_map_literal(rules.LEVEL_RANK), level)


def level_of_rank(rank: Column) -> Column:
    return F.try_element_at(_map_literal({v: k for k, v in rules.LEVEL_RANK.items()}), rank)
