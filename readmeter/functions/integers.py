"""Exact arithmetic on signed integers."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod


def floor_to(number: Column, unit: int) -> Column:
    """Round ``number`` down to the nearest multiple of ``unit``."""
    return number - pmod(number, lit(unit))


def floor_div(number: Column, divisor: int) -> Column:
    """Divide exactly, rounding towards negative infinity; ``/`` would cast to double."""
    return call_function("div", floor_to(number, divisor), lit(divisor))
