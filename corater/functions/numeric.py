"""Numeric helpers whose results do not depend on the Spark session configuration."""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    date_from_unix_date,
    length,
    lit,
    pmod,
    rint,
    sqrt,
    try_add,
    unix_micros,
)

DECIMALS = 9
MAX_LONG = 2**63 - 1
MICROS_PER_DAY = 86_400_000_000


def round_column(value: Column | str) -> Column:
    """Round ``value`` to the precision used for comparisons and output.

    Floating-point sums depend on summation order. Comparing at nine decimal places keeps that
    error from affecting checks such as whether a weight is zero or a prediction exceeds 5.

    Spark's ``round`` converts through a decimal string and is slow on large inputs. Scaling by
    slightly more than 10^9 makes the native ``rint`` round ties away from zero like ``round``.
    Adding zero normalises negative zero.
    """
    value = col(value) if isinstance(value, str) else value
    scale = 10.0**DECIMALS
    return rint(value * math.nextafter(scale, math.inf)) / scale + 0.0


def round_array(values: np.ndarray) -> np.ndarray:
    """Round a NumPy array like ``round_column``, for use on executors."""
    scale = 10.0**DECIMALS
    return np.rint(values * math.nextafter(scale, math.inf)) / scale + 0.0


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither NaN nor infinite. Null input returns null."""
    return (value > float("-inf")) & (value < float("inf"))


def safe_increment(value: Column) -> Column:
    """Return ``value + 1``, or null on 64-bit overflow."""
    return try_add(value, lit(1))


def power_of_two_floor(count: Column) -> Column:
    """Return the largest power of two less than or equal to a positive ``count``."""
    return call_function("shiftleft", lit(1).cast("long"), length(F.bin(count)) - 1)


def root_mean_square(value: Column) -> Column:
    """Return the root mean square of the non-null values, or null if there are none."""
    return sqrt(avg(value * value))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    micros_per_day = lit(MICROS_PER_DAY)
    epoch_days = call_function(
        "div", micros - pmod(micros, micros_per_day), micros_per_day
    )
    return date_from_unix_date(epoch_days.cast("int"))
