"""Column expressions shared by the builders and the questions."""

from ridelake.functions.geo import haversine
from ridelake.functions.keys import (
    age_years,
    calendar_weekday,
    date_key,
    date_of_key,
    duration_seconds,
    floor_div,
    hour_of_key,
    month_index,
    time_key,
    time_parts,
    weekday_code,
)
from ridelake.functions.parse import (
    day_first_minute,
    iso_date,
    pad_seconds,
    parse_date,
    parse_timestamp,
    to_float,
    to_int,
    to_money,
    truthy,
)

__all__ = [
    "age_years", "calendar_weekday", "date_key", "date_of_key", "day_first_minute",
    "duration_seconds", "floor_div", "haversine", "hour_of_key", "iso_date", "month_index",
    "pad_seconds", "parse_date", "parse_timestamp", "time_key", "time_parts", "to_float",
    "to_int", "to_money", "truthy", "weekday_code",
]
