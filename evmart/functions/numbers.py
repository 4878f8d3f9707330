"""Number parsing and rounding with the project's exact semantics.

Raw figures arrive as text.  Population estimates are read the way a lenient
integer cast reads them: surrounding white space is ignored, a sign and digits
are required, and a fractional part is dropped toward zero.  Anything else, or
a value outside 32 bits, is NULL.  Spark's ANSI cast would raise instead and
``try_cast`` rejects fractions, so the integer part is extracted first.

Shares are rounded to one decimal on the exact binary value of the double,
exact halves to even (0.15 -> 0.1, 0.25 -> 0.2, 0.45 -> 0.5).  Neither
``round`` nor ``bround`` does that for every double; ``format_number`` with a
``0.0`` pattern does, so the rounded value is produced as text and read back.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# sign and integer digits, an optional fraction, white space around
_INT_TEXT = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"


def parse_int32(text: Column) -> Column:
    """Read text as a 32-bit integer, truncating a fraction; NULL when malformed."""
    return F.regexp_extract(text, _INT_TEXT, 1).try_cast("int")


def one_decimal_text(x: Column) -> Column:
    """Text with exactly one decimal, exact binary value rounded half to even."""
    return F.call_function("format_number", x, F.lit("0.0"))


def round_one_decimal(x: Column) -> Column:
    """The double nearest to ``x`` rounded to one decimal as described above."""
    return one_decimal_text(x).cast("double")


def percent_one_decimal(part: Column, total: Column) -> Column:
    """``part / total * 100`` in double arithmetic, rounded to one decimal.

    NULL when either side is NULL or the total is zero.
    """
    share = F.try_divide(part.cast("double"), total.cast("double")) * F.lit(100.0)
    return round_one_decimal(share)


def positive_digits(text: Column, as_type: str = "int") -> Column:
    """Value of text made only of ASCII digits when above zero, else NULL.

    Used for electric range and list price, where '0' means "not researched".
    """
    value = F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("decimal(38,0)"))
    return F.when(value > 0, value.try_cast(as_type))
