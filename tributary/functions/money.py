"""Exact money arithmetic.

Amounts arrive as doubles. Summing doubles depends on row order, so totals
differ between runs and partitionings. Each amount is instead taken to cents
as a ``decimal(38,2)`` (the double's shortest decimal form, rounded half up),
summed exactly, and only the final total is turned back into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(38,2)"


def to_cents(amount: Column | str) -> Column:
    """The amount as an exact decimal with two places (null for NaN or null)."""
    col = F.col(amount) if isinstance(amount, str) else amount
    return col.try_cast(CENTS)


def exact_total(amount: Column | str) -> Column:
    """Aggregate: exact sum of the non-null amounts in cents, as a double.

    Null when every amount of the group is null.
    """
    return F.sum(to_cents(amount)).cast("double")


def exact_sum_cents(amount: Column | str) -> Column:
    """Aggregate: exact sum in cents, kept as a decimal for further sums."""
    return F.sum(to_cents(amount))


def mean_per_row(total_cents: Column, n_rows: Column) -> Column:
    """Total divided by a row count as a double; null for no rows or no total."""
    return F.try_divide(total_cents.cast("double"), n_rows)


FRACTION_DIGITS = 18
CHUNK_DIGITS = 19  # the integer part is divided in two chunks of 10^19


def _floor_div(x: Column, d: Column) -> Column:
    """Exact floor of ``x / d`` for non-negative decimals whose quotient has at most 32 digits."""
    return F.try_divide(x - F.pmod(x, d), d).cast("decimal(38,0)")


def nearest_double_quotient(total: Column, n: Column) -> Column:
    """``total / n`` rounded once to the nearest double, for a whole-number total.

    Spark's decimal division keeps only six decimal places at this
    precision, and a double division of the rounded operands can be an ulp
    off. Instead the quotient is written out exactly as decimal text - the
    integer part, a point and 18 truncated fraction digits - and that text is
    parsed as a double, which rounds correctly. The integer part is found by
    long division in two base-10^19 chunks, so every intermediate fits
    ``decimal(38,0)`` for any 38-digit total. 18 fraction digits decide the
    rounding unless the divisor exceeds 10^18. ``n`` must be a positive
    count; the result is null for a null total.
    """
    d = n.cast("decimal(38,0)")
    chunk = F.lit(str(10**CHUNK_DIGITS)).cast("decimal(38,0)")
    magnitude = F.abs(total.cast("decimal(38,0)"))
    high, low = _floor_div(magnitude, chunk), F.pmod(magnitude, chunk)
    high_q, high_r = _floor_div(high, d), F.pmod(high, d)
    rest = (high_r * chunk + low).cast("decimal(38,0)")
    low_q, remainder = _floor_div(rest, d), F.pmod(rest, d)
    whole = F.when(
        high_q > 0, F.concat(high_q.cast("string"), F.lpad(low_q.cast("string"), CHUNK_DIGITS, "0"))
    ).otherwise(low_q.cast("string"))
    scaled = (remainder * F.lit(str(10**FRACTION_DIGITS)).cast("decimal(38,0)")).cast("decimal(38,0)")
    text = F.concat(
        F.when(total < 0, F.lit("-")).otherwise(F.lit("")),
        whole,
        F.lit("."),
        F.lpad(_floor_div(scaled, d).cast("string"), FRACTION_DIGITS, "0"),
    )
    return text.cast("double")
