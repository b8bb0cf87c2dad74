"""The address lookup rule: coordinates to a slot of the country table.

The sum of latitude x and longitude y is truncated toward zero to a 32-bit
integer and reduced modulo the table size with the sign of the sum (Java's
``%``), so slots run from -(n-1) to n-1.  Negative slots have no address.
A sum that is NaN, infinite or outside the 32-bit range has no slot at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeroflux.functions.validity import is_finite

SLOT_COUNT = 7
_INT_LOW = -2147483649.0   # exclusive bounds of doubles that truncate into an int
_INT_HIGH = 2147483648.0


def truncated_sum(x: str = "x", y: str = "y") -> Column:
    total = F.col(x) + F.col(y)
    in_range = is_finite(total) & (total > F.lit(_INT_LOW)) & (total < F.lit(_INT_HIGH))
    return F.when(in_range, total.try_cast("int"))


def coordinate_slot(x: str = "x", y: str = "y", slots: int = SLOT_COUNT) -> Column:
    """Signed remainder of the truncated coordinate sum: null, or -(slots-1)..slots-1."""
    return truncated_sum(x, y) % F.lit(int(slots))


def geocode_request(x: str = "x", y: str = "y") -> Column:
    """The request path an external geocoder is asked, for latitude x and longitude y.

    Doubles are written as Spark's string cast writes them, which reads back to
    the same double.
    """
    return F.concat(
        F.lit("/geocode?latitude="), F.col(x).cast("string"),
        F.lit("&longitude="), F.col(y).cast("string"),
    )
