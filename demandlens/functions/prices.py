"""Price text to number.

Prices arrive as text such as ``1,299.00``, ``59.90`` or ``59``. Commas are
thousands separators and are removed; what remains must be ASCII digits with
an optional point and digits, otherwise the price is missing. Empty text,
``--``, ``N/A``, ``NaN``, ``59.9.0`` and full-width digits are all missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid price after commas are removed: digits, optionally a point and digits.
PRICE_TEXT = r"^[0-9]+(\.[0-9]+)?\z"


def _stripped(c: Column | str) -> Column:
    s = F.col(c) if isinstance(c, str) else c
    return F.replace(s.cast("string"), F.lit(","), F.lit(""))


def parse_price(c: Column | str) -> Column:
    s = _stripped(c)
    return F.when(s.rlike(PRICE_TEXT), s.cast("double"))


def is_bad_price(c: Column | str) -> Column:
    """True for a non-NULL price text that does not parse; NULL prices pass."""
    s = _stripped(c)
    return s.isNotNull() & ~s.rlike(PRICE_TEXT)
