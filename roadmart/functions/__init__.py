"""Column expressions shared by the operators.  All but ``title_case`` run
inside the JVM."""

from roadmart.functions.calendar import iso_day_of_week, is_weekend_day, ntz_literal, utc_literal
from roadmart.functions.hashing import fingerprint, weather_key
from roadmart.functions.numbers import (
    plain_decimal_text, ratio_half_away, ratio_half_away_sql, ratio_half_even_double,
    scaled_decimal, scaled_decimal_sql,
)
from roadmart.functions.text import (
    null_if_missing, parse_number, parse_time, strip_space, title_case,
)

__all__ = [
    "iso_day_of_week", "is_weekend_day", "ntz_literal", "utc_literal", "fingerprint", "weather_key",
    "plain_decimal_text", "ratio_half_away", "ratio_half_away_sql", "ratio_half_even_double",
    "scaled_decimal", "scaled_decimal_sql",
    "null_if_missing", "parse_number", "parse_time", "strip_space", "title_case",
]
