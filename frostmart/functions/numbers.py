"""Numeric parsing and exact money arithmetic.

Money arrives as text with two decimals. Sums and means are computed in
decimal so that results do not depend on partitioning or summation order,
and are converted to double only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A number's text: optional sign, digits, optional decimal point and digits,
# optional exponent; surrounding white space is ignored.
NUMBER_REGEX = r"^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"
INTEGER_REGEX = r"^\s*[+-]?[0-9]+\s*$"

# Money is held exactly with four decimals (inputs carry two).
MONEY = DecimalType(18, 4)
MONEY_TOTAL = DecimalType(38, 4)
LENIENT = DecimalType(38, 18)


def is_number_text(c: Column) -> Column:
    return c.rlike(NUMBER_REGEX)


def is_integer_text(c: Column) -> Column:
    return c.rlike(INTEGER_REGEX)


def lenient_int(c: Column) -> Column:
    """A number's text rounded half away from zero to an int; NULL otherwise.

    '27' and '27.0' give 27, '27.5' gives 28, a word or an out-of-range value
    gives NULL.
    """
    as_decimal = F.when(is_number_text(c), F.trim(c).try_cast(LENIENT))
    return F.round(as_decimal, 0).try_cast("int")


def _strict(c: Column, valid: Column, target: str, name: str) -> Column:
    message = F.concat(F.lit(f"cannot cast {name} to {target}: "), c)
    value = F.coalesce(F.when(valid, c.try_cast(target)), F.raise_error(message).cast(target))
    return F.when(c.isNotNull(), value)


def strict_int(c: Column, name: str = "value") -> Column:
    """Integer text to int; anything else that is not NULL fails the job."""
    return _strict(c, is_integer_text(c), "int", name)


def strict_double(c: Column, name: str = "value") -> Column:
    """A number's text to double; '8,90' or a word fails the job."""
    return _strict(c, is_number_text(c), "double", name)


def money(c: Column) -> Column:
    """Exact decimal view of a money value."""
    return c.cast(MONEY)


def money_sum(c: Column) -> Column:
    """Exact sum of money values (NULL when all are NULL)."""
    return F.sum(money(c))


def money_total_sum(c: Column) -> Column:
    """Exact sum of already summed money values, e.g. mart revenue."""
    return F.sum(c.cast(MONEY_TOTAL))


def as_double(c: Column) -> Column:
    return c.cast("double")


def round_half_away(c: Column, scale: int = 2) -> Column:
    """Round a decimal half away from zero."""
    return F.round(c, scale)


def exact_mean(total: Column, count: Column, scale: int = 2) -> Column:
    """Decimal total over a count, rounded once, half away from zero, as double.

    Divides whole numbers, as a decimal quotient would already be rounded. The
    total may have four decimals, and `scale` is at most four. NULL when the count is zero.
    """
    places = 10 ** (MONEY.scale - scale)
    whole = (F.abs(total) * F.lit(2 * 10**MONEY.scale)).cast("decimal(38,0)")
    divisor = F.nullif(count.cast("decimal(18,0)"), F.lit(0).cast("decimal(18,0)")) * F.lit(places)
    units = F.call_function("div", whole + divisor, divisor * F.lit(2))
    return F.when(total < 0, -units).otherwise(units) / F.lit(float(10**scale))


def money_mean(c: Column, scale: int = 2) -> Column:
    """Mean of the non-NULL money values of a group, exact, then rounded."""
    return exact_mean(money_sum(c), F.count(c), scale)


def line_amount(units: Column, price: Column, scale: int = 2) -> Column:
    """Units times unit price, exact, rounded half away from zero to cents."""
    return round_half_away(units.cast("decimal(18,0)") * money(price), scale)
