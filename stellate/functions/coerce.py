"""Text to typed values, with the strict rules of the staging load.

* Integers: optional sign and digits, within the type's range.
* Decimals: optional sign, digits with an optional fraction; rounded half
  away from zero to the column's scale; must fit its precision.
* Dates: month-first (zero-padded or not) or ISO, and a real calendar day.

``convert`` gives NULL when a value does not convert; ``failed`` tells a
failure apart from a NULL or empty input. Everything is a built-in
expression, so conversion stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .dates import parse_date

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def convert(text: Column, dtype: T.DataType) -> Column:
    """``text`` converted to ``dtype``; NULL for NULL, empty or unconvertible text."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(dtype))
    if isinstance(dtype, T.DecimalType):
        return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(dtype))
    if isinstance(dtype, T.DateType):
        return parse_date(text)
    raise TypeError(f"no text conversion for {dtype}")


def failed(text: Column, value: Column, dtype: T.DataType, empty_fails: bool) -> Column:
    """True when non-NULL ``text`` did not convert. Empty text fails only if ``empty_fails``."""
    if isinstance(dtype, T.StringType):
        return F.lit(False)
    present = text.isNotNull() if empty_fails else (text.isNotNull() & (text != F.lit("")))
    return present & value.isNull()
