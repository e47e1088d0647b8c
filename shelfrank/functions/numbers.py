"""Strict number parsing and the number-to-text formats of the stored layouts.

Parsing is strict so that text a Java float parser would misread ('NaN',
'1.5f', 'Infinity') or a locale would mangle ('12,5') is rejected rather than
silently turned into a number.  All formatting works on exact decimals with
string functions, so the text never passes through a binary float.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

#: an optional sign, digits with an optional point (at least one digit),
#: an optional exponent
STRICT_NUMBER = r"\A[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
#: an optional sign and ASCII digits
STRICT_INTEGER = r"\A[+-]?[0-9]+\z"


def strict_decimal(text: Column, dtype: DecimalType) -> Column:
    """Parse ``text`` as a decimal of ``dtype``, rounding half-up to its scale.

    Returns NULL for text that is not a strict number or does not fit.  An
    exponent that moves all digits out of range decides the result by itself,
    since a cast would first write the number out in full.
    """
    exponent = F.regexp_extract(text, r"[eE]([+-]?[0-9]+)\z", 1)
    shift = F.coalesce(exponent.try_cast("bigint"), F.when(exponent.startswith("-"), F.lit(-(2**62))).otherwise(F.lit(2**62)))
    zero = text.rlike(r"\A[+-]?[0.]+[eE]")
    far = (text.contains("e") | text.contains("E")) & ~shift.between(-F.length(text) - 2 * dtype.precision, F.length(text) + 2 * dtype.precision)
    return F.when(text.rlike(STRICT_NUMBER), F.when(far, F.when(zero | (shift < 0), F.lit(0).cast(dtype))).otherwise(text.try_cast(dtype)))


def strict_bigint(text: Column) -> Column:
    """Parse ``text`` as a BIGINT: sign and digits only, '007' is 7.

    Returns NULL for anything else, including ' 7', '7.0' and overflow.
    """
    return F.when(text.rlike(STRICT_INTEGER), text.try_cast("bigint"))


def is_finite(value: Column) -> Column:
    """True for a non-null double that is neither NaN nor infinite."""
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def rounded_rating(value: Column, dtype: DecimalType) -> Column:
    """A double rounded half-up to the scale of ``dtype`` from its shortest text.

    Spark converts a double to a decimal through its shortest decimal text, so
    3.12345 becomes 3.1235 although its binary value lies just below.
    """
    return value.cast(dtype)


def fixed_2dp_text(score: Column) -> Column:
    """A score as text with exactly two decimals: '43.50', '0.00', '-0.50'."""
    return score.cast(DecimalType(38, 2)).cast("string")


def java_number_text(value: Column) -> Column:
    """An exact decimal printed the way Java prints a double.

    Plain decimal with at least one digit after the point ('7.5', '2.0',
    '-0.25') for magnitudes in [1e-3, 1e7); otherwise computerized scientific
    notation with one digit before the point ('1.0E7', '1.2345E-4').  Trailing
    zeros are dropped, so the text is the shortest that reads back exactly.
    """
    mag = F.abs(value)
    plain = mag.cast("string")
    int_part = F.substring_index(plain, ".", 1)
    frac_raw = F.when(F.instr(plain, ".") > 0, F.substring_index(plain, ".", -1)).otherwise(F.lit(""))
    frac = F.regexp_replace(frac_raw, "0+$", "")
    sign = F.when(value < 0, F.lit("-")).otherwise(F.lit(""))

    plain_text = F.concat(int_part, F.lit("."), F.when(frac == "", F.lit("0")).otherwise(frac))

    # large: digits of the integer part, then the fraction, exponent = len(int) - 1
    big_digits = F.regexp_replace(F.concat(int_part, frac), "0+$", "")
    big_text = F.concat(
        F.substring(big_digits, 1, 1),
        F.lit("."),
        F.when(F.length(big_digits) > 1, F.substring(big_digits, 2, 1 << 20)).otherwise(F.lit("0")),
        F.lit("E"),
        (F.length(int_part) - 1).cast("string"),
    )

    # small: skip the leading zeros of the fraction
    lead = F.length(frac) - F.length(F.regexp_replace(frac, "^0+", ""))
    small_digits = F.regexp_replace(frac, "^0+", "")
    small_text = F.concat(
        F.substring(small_digits, 1, 1),
        F.lit("."),
        F.when(F.length(small_digits) > 1, F.substring(small_digits, 2, 1 << 20)).otherwise(F.lit("0")),
        F.lit("E-"),
        (lead + 1).cast("string"),
    )

    body = (
        F.when(mag == 0, F.lit("0.0"))
        .when(mag >= F.lit(10_000_000), big_text)
        .when(mag < F.lit(0.001).cast("decimal(4,3)"), small_text)
        .otherwise(plain_text)
    )
    return F.when(value.isNotNull(), F.concat(F.when(mag == 0, F.lit("")).otherwise(sign), body))


#: decimals are summed and multiplied as BIGINT counts of 10^-4; a rating,
#: preference or weight has four decimal places
UNIT_SCALE = 4


def to_units(value: Column, scale: int = UNIT_SCALE) -> Column:
    """An exact decimal with at most ``scale`` places as a BIGINT count of
    10^-scale, so that sums and products run on longs.

    Exact for values of up to ``scale`` places; an overflow fails the job.
    """
    return (value * F.lit(10 ** scale)).cast("long")


def from_units(units: Column, dtype: DecimalType, scale: int = UNIT_SCALE) -> Column:
    """A BIGINT count of 10^-scale back as an exact decimal of ``dtype``."""
    factor = F.lit("1e-{}".format(scale)).cast(DecimalType(scale, scale))
    return (units.cast(DecimalType(20, 0)) * factor).cast(dtype)
