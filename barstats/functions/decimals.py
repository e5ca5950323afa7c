"""Decimal text parsing, decimal places of written numbers and half-up rounding."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A decimal number as the feed writes it: optional sign, digits with an optional point
# (or a point followed by digits), an optional exponent, with blanks allowed around.
# ``\z`` is the very end of the text (``$`` would also match before a final line break).
DECIMAL_TEXT = r"^[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*\z"
# A zero written with an exponent, e.g. ``0e500``: its value is 0 however large the exponent
# (up to 38 significant exponent digits), though the decimal cast rejects it.
ZERO_WITH_EXPONENT = r"^[ \t]*[+-]?(0+(\.0*)?|\.0+)[eE][+-]?0*[0-9]{1,38}[ \t]*\z"
# A number so short that it always fits ``decimal(38,18)``, as nearly every field is written.
SHORT_DECIMAL = r"[0-9]{1,19}(\.[0-9]{0,18})?"
# Blanks allowed around a written number.
BLANKS = " \t"
# An integer as the feed writes a trade count: optional sign and digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+$"

LANDED_DECIMAL = DecimalType(38, 18)
PRICE = DecimalType(18, 8)
SECOND_VOLUME = DecimalType(28, 8)
HOUR_VOLUME = DecimalType(38, 8)
MAX_REPORT_DECIMALS = 8
# The largest number of places reported for a written number, e.g. for ``0e-9999999999``.
MOST_PLACES = 2**31 - 1


INTEGER_CHARACTERS = "0123456789+-"


def only_characters(text: Column, allowed: str) -> Column:
    """True when every character of ``text`` is one of ``allowed`` (cheaper than a pattern)."""
    return F.length(F.translate(text, allowed, "")) == 0


def is_decimal_text(text: Column) -> Column:
    """True when ``text`` is a written decimal number, NULL when ``text`` is NULL."""
    return text.rlike(DECIMAL_TEXT)


def decimal_value(text: Column) -> Column:
    """Value of text already known to be a written decimal, as ``decimal(38,18)``.

    Spark's cast rounds half away from zero to 18 places and gives NULL when the value does
    not fit.  The zero check runs only for texts the cast rejects, so it costs nothing on
    ordinary lines.
    """
    cast = F.btrim(text, F.lit(BLANKS)).try_cast(LANDED_DECIMAL)
    return F.coalesce(cast, F.when(text.rlike(ZERO_WITH_EXPONENT), F.lit(0).cast(LANDED_DECIMAL)))


def parse_decimal(text: Column) -> Column:
    """Text to ``decimal(38,18)``, rounding half away from zero; NULL if invalid or too large."""
    return F.when(is_decimal_text(text), decimal_value(text))


def decimal_text_problem(text: Column) -> Column:
    """True when a non-NULL text is not a decimal number or does not fit ``decimal(38,18)``."""
    return text.isNotNull() & parse_decimal(text).isNull()


def all_short_decimals(texts: Sequence[Column]) -> Column:
    """True when every text is a short plain number; one pattern over all of them is cheaper than one each.

    Not true when a text is NULL.  A text that holds a line break itself makes one part too many and never matches.
    """
    joined = F.concat(*[part for text in texts for part in (text, F.lit("\n"))])
    return F.coalesce(joined.rlike(rf"^({SHORT_DECIMAL}\n){{{len(texts)}}}\z"), F.lit(False))


def integer_text_problem(text: Column) -> Column:
    """True when a non-NULL text is not an optionally signed integer within int range."""
    return text.isNotNull() & F.when(only_characters(text, INTEGER_CHARACTERS),
                                     text.try_cast("int")).isNull()


def written_scale(text: Column) -> Column:
    """Decimal places a number is written with: digits after the point minus the exponent.

    Trailing zeros count, a negative result counts as 0, one above ``MOST_PLACES`` as that,
    and NULL text gives NULL.
    ``1.5e-05`` has scale 6 and ``42013.50000000`` has scale 8.  Valid text only.  Text
    without an exponent (nearly every line) takes the short branch.
    """
    body = F.btrim(text, F.lit(BLANKS))
    point_at = F.instr(body, ".")
    plain = F.when(point_at > 0, F.length(body) - point_at).otherwise(F.lit(0))
    lowered = F.lower(body)
    e_at = F.instr(lowered, "e")
    mantissa = F.substring(lowered, F.lit(1), e_at - 1)
    mantissa_point = F.instr(mantissa, ".")
    fraction_digits = F.when(mantissa_point > 0, F.length(mantissa) - mantissa_point).otherwise(F.lit(0))
    written = F.substring(lowered, e_at + 1, F.lit(64)).try_cast("decimal(38,0)")
    exponent = F.least(F.greatest(written, F.lit(-MOST_PLACES)), F.lit(MOST_PLACES)).cast("bigint")
    places = F.least(F.greatest(F.lit(0), fraction_digits - exponent), F.lit(MOST_PLACES)).cast("int")
    return (F.when(text.isNull(), F.lit(None).cast("int"))
            .when(~text.rlike("[eE]"), plain)
            .otherwise(places))


def most_places(texts: Sequence[Column]) -> Column:
    """The most decimal places that any of the texts is written with; NULL when all are NULL.  Valid text only."""
    plain = [F.when(F.instr(text, ".") > 0, F.length(text) - F.instr(text, ".")).otherwise(F.lit(0)) for text in texts]
    return F.when(all_short_decimals(texts), F.greatest(*plain)) \
        .otherwise(F.array_max(F.transform(F.array(*texts), written_scale)))


def round_half_up(value: Column, decimals: int | Column, precision: int = 18) -> Column:
    """Round a decimal half away from zero to ``decimals`` places.

    With an integer the result is ``decimal(precision, decimals)``.  With a column (one
    value per row, 0 to 8) the result is ``decimal(precision, 8)``, because Spark's
    ``round`` needs a constant scale: one branch per allowed scale is evaluated.
    """
    if isinstance(decimals, int):
        return F.round(value, decimals).cast(DecimalType(precision, decimals))
    branches = None
    for places in range(MAX_REPORT_DECIMALS + 1):
        rounded = F.round(value, places).cast(DecimalType(precision, MAX_REPORT_DECIMALS))
        branches = (F.when(decimals == places, rounded) if branches is None
                    else branches.when(decimals == places, rounded))
    return branches


def ratio_type(decimals: int | Column, precision: int = 18) -> DecimalType:
    """Type of a reported ratio for a fixed or per-row number of decimals."""
    return DecimalType(precision, decimals if isinstance(decimals, int) else MAX_REPORT_DECIMALS)


def fee_multiplier(fee_basis_points: int | Column) -> Column:
    """``1 - fee/10000`` as an exact ``decimal(5,4)``; the fee is charged once per round trip."""
    if isinstance(fee_basis_points, int):
        return F.lit(Decimal(10000 - fee_basis_points).scaleb(-4)).cast(DecimalType(5, 4))
    basis = (F.lit(10000) - fee_basis_points).cast(DecimalType(9, 0))
    return (basis * F.lit(Decimal("0.0001"))).cast(DecimalType(5, 4))
