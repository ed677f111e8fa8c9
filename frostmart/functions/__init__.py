"""Column-level functions: text cleaning, date parsing, numbers, bands."""

from frostmart.functions.bands import temperature_band
from frostmart.functions.dates import date_shape, format_date, parse_mixed_date, strict_iso_date
from frostmart.functions.numbers import (
    exact_mean,
    lenient_int,
    line_amount,
    money,
    money_mean,
    money_sum,
    strict_double,
    strict_int,
)
from frostmart.functions.text import coalesce_aliases, empty_to_null, na_to_null, null_na_tokens

__all__ = [
    "coalesce_aliases",
    "date_shape",
    "empty_to_null",
    "exact_mean",
    "format_date",
    "lenient_int",
    "line_amount",
    "money",
    "money_mean",
    "money_sum",
    "na_to_null",
    "null_na_tokens",
    "parse_mixed_date",
    "strict_double",
    "strict_int",
    "strict_iso_date",
    "temperature_band",
]
