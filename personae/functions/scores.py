"""Score tests of the payment-message filter."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction such as .9), optional exponent.
NUMBER_PATTERN = r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\z"


def score_above(score: Column, threshold: float) -> Column:
    """True when the score text is a decimal number strictly above ``threshold`` (positive).

    Exact for any number of digits: both sides are written as 0.DIGITS times a
    power of ten, and the powers are compared first, then the digits as text.
    Text that is not a number never passes.
    """
    limit = Decimal(str(threshold)).normalize().as_tuple()
    limit_digits = "".join(map(str, limit.digits))
    limit_power = len(limit.digits) + limit.exponent
    sign, whole, fraction, exponent = (F.regexp_extract(score, NUMBER_PATTERN, i) for i in range(1, 5))
    digits = F.concat(whole, fraction)
    significant = F.ltrim(digits, F.lit("0"))
    shift = F.length(whole) - (F.length(digits) - F.length(significant))
    # An exponent too long for a number is decided by its sign alone.
    power = F.when(exponent == "", F.lit(0)).otherwise(F.coalesce(
        exponent.try_cast("decimal(30,0)"),
        F.when(exponent.startswith("-"), F.lit(-1)).otherwise(1) * F.lit(10).cast("decimal(38,0)") * 10**18)) + shift
    above = (power > limit_power) | ((power == limit_power)
                                     & (F.rtrim(significant, F.lit("0")) > limit_digits))
    return F.coalesce((significant != "") & (sign != "-") & above, F.lit(False))


def score_above_lexical(score: Column, threshold_text: str) -> Column:
    """Score text compared as text, in byte order against ``threshold_text``.

    Kept for reproducing label counts that were produced with a text test:
    0.70, abc and 1e-3 pass it, .9 does not.
    """
    return F.coalesce(score > F.lit(threshold_text), F.lit(False))
