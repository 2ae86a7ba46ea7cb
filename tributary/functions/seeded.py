"""Deterministic pseudo-random values derived from a seed and a row identity.

A value depends only on the seed, the field name and the row's id, never on
partitioning, task order or retries, so a re-run task produces the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_HEX_DIGITS = 8  # 32 bits of the MD5 digest


def uniform_integer(seed: int | str, field: str, row_id: Column, low: int, high: int) -> Column:
    """An integer drawn uniformly from ``[low, high]`` for each row.

    The draw is ``low + h mod (high - low + 1)`` with ``h`` the first eight hex
    digits of ``md5("seed:field:id")``; over 2^32 hash values the modulo bias
    is below one part in a million for ranges of a few thousand values.
    """
    if high < low:
        raise ValueError("high must not be below low")
    key = F.concat_ws(":", F.lit(str(seed)), F.lit(field), row_id.cast("string"))
    h = F.conv(F.substring(F.md5(key), 1, HASH_HEX_DIGITS), 16, 10).cast("bigint")
    return (F.lit(low) + F.pmod(h, F.lit(high - low + 1))).cast("int")
