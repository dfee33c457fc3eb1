"""Rule values of the service: codes, thresholds, styles and limits.

These values define the service's observable behaviour (message texts,
grades, colours), so they are stated here once, in plain form.
"""

from __future__ import annotations

# WMO weather code -> condition text.  Codes not listed read 'Unknown'.
WEATHER_CODES = {
    0: "Clear sky",
    1: "Mainly clear",
    2: "Partly cloudy",
    3: "Overcast",
    45: "Foggy",
    48: "Icy fog",
    51: "Light drizzle",
    53: "Moderate drizzle",
    55: "Dense drizzle",
    61: "Slight rain",
    63: "Moderate rain",
    65: "Heavy rain",
    71: "Slight snow",
    73: "Moderate snow",
    75: "Heavy snow",
    80: "Slight showers",
    81: "Moderate showers",
    82: "Violent showers",
    95: "Thunderstorm",
    96: "Thunderstorm w/ hail",
    99: "Thunderstorm w/ heavy hail",
}
UNKNOWN_CONDITION = "Unknown"

# Alert tiers, most severe first; the first tier with any matching condition
# wins.  Comparisons are strict and a NULL reading matches nothing.
ALERT_TIERS = [
    {"level": "severe", "temp_high": 45, "temp_low": -30, "wind": 100, "precip": None, "codes": [96, 99]},
    {"level": "warning", "temp_high": 40, "temp_low": -20, "wind": 70, "precip": 10, "codes": [95]},
    {"level": "advisory", "temp_high": 35, "temp_low": -10, "wind": 50, "precip": 5, "codes": [65, 67, 75, 82, 86]},
]
NORMAL = "normal"
# Severity order used for "worst level" and "peak level" summaries.
LEVEL_RANK = {"normal": 0, "advisory": 1, "warning": 2, "severe": 3}

# Thresholds of the optional clauses of an alert message.
MESSAGE_HEAT_ABOVE = 35
MESSAGE_COLD_BELOW = -10
MESSAGE_WIND_ABOVE = 50
MESSAGE_PRECIP_ABOVE = 5

# Display attributes per alert level: (colour, icon, map marker colour).
# Any other level is shown like 'normal'.
LEVEL_ATTRIBUTES = {
    "normal": ("#10b981", "✅", "green"),
    "advisory": ("#00d4ff", "🔵", "blue"),
    "warning": ("#f59e0b", "⚠️", "orange"),
    "severe": ("#ef4444", "🔴", "red"),
}
DEFAULT_LEVEL_STYLE = "normal"

# Icons of notification subjects; only these levels notify.
NOTIFY_ICONS = {"severe": "🚨", "warning": "⚠️"}

# Variables requested from the weather provider, in request order.
REQUEST_VARIABLES = ("temperature_2m,relative_humidity_2m,apparent_temperature,is_day,"
                     "precipitation,weather_code,wind_speed_10m,wind_gusts_10m,surface_pressure")
REQUEST_TIMEZONE = "auto"

# Fields a record needs before it is published, in the order they are checked.
REQUIRED_FIELDS = ["city", "timestamp", "temperature_c", "wind_speed_kmh", "weather_code"]
# Readings whose absence the batch quality check reports, in report order.
NULL_CHECKED_FIELDS = ["temperature_c", "wind_speed_kmh", "weather_code", "humidity_pct",
                       "apparent_temperature_c"]
# Plausible temperature range of the anomaly check, inclusive.
TEMPERATURE_RANGE = (-10, 55)

TRIGGER_SECONDS = 30           # micro-batch length
STALE_AFTER_MINUTES = 10       # freshness limit of the current table
RETENTION_HOURS = 24           # history and alert log retention
ALERT_COOLDOWN_MINUTES = 60    # one logged alert per city and level per hour
HISTORY_HOURS = 6              # default dashboard look-back
DASH = "—"                     # shown for a missing reading
