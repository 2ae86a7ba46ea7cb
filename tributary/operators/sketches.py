"""Approximate aggregates built on mergeable sketches.

Sketches are built per map task and merged after the shuffle, so a group
holding a third of all rows costs one small sketch per task rather than a
large state on one task.

* Distinct counts use the HyperLogLog sketch of ``hll_sketch_agg``. It keeps
  exact coupons until a few hundred distinct values, so small counts are
  exact; with ``lg_config_k = 14`` the relative standard error is about 0.8%.
* Quantiles use ``percentile_approx``; with accuracy 10,000 the rank error is
  at most n / 10,000.
* Heavy hitters use the frequent-items sketch of ``approx_top_k``, whose
  count error is a small fraction of the total (about 3.5 / map size).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_LG_K = 14
QUANTILE_ACCURACY = 10_000
HEAVY_ITEMS_TRACKED = 10_000


def distinct_sketch_estimate(column: str, lg_config_k: int = DISTINCT_LG_K):
    """Aggregate: estimated distinct non-null values of ``column`` (bigint)."""
    # A sketch skips empty strings, so every value is given a first character.
    value = F.concat(F.lit("="), F.col(column).cast("string"))
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_config_k)).cast("bigint")


def distinct_estimate(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    name: str,
    lg_config_k: int = DISTINCT_LG_K,
) -> DataFrame:
    """Per key: estimated number of distinct non-null ``column`` values."""
    return df.groupBy(*keys).agg(distinct_sketch_estimate(column, lg_config_k).alias(name))


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
    count_name: str = "n",
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Per key: exact count of non-null values and approximate quantiles.

    Each quantile is a value of the group; groups without values give nulls.
    """
    names = list(probabilities)
    probs = F.array(*[F.lit(float(probabilities[n])) for n in names])
    approx = F.percentile_approx(F.col(column), probs, accuracy).alias("_q")
    out = df.groupBy(*keys).agg(F.count(F.col(column)).alias(count_name), approx)
    return out.select(
        *keys, count_name, *[F.col("_q").getItem(i).cast("double").alias(n) for i, n in enumerate(names)]
    )


def heavy_hitters(
    df: DataFrame,
    column: str,
    min_share: float,
    report_share: float | None = None,
    items_tracked: int = HEAVY_ITEMS_TRACKED,
    value_name: str = "token",
    count_name: str = "n",
) -> DataFrame:
    """Values making up at least ``min_share`` of all non-null values.

    One global aggregate builds a frequent-items sketch and counts the
    values. Values whose estimated count reaches ``report_share`` of the total
    are reported (default: three quarters of ``min_share``, which keeps every
    value at ``min_share`` and drops those below half of it as long as the
    sketch error stays under a quarter of ``min_share``).
    """
    if report_share is None:
        report_share = 0.75 * min_share
    k = int(1.0 / report_share) + 1
    sketch = df.where(F.col(column).isNotNull()).agg(
        F.count(F.lit(1)).alias("_total"),
        F.expr(f"approx_top_k(`{column}`, {k}, {int(items_tracked)})").alias("_top"),
    )
    return (
        sketch.select("_total", F.explode("_top").alias("_item"))
        .where(F.col("_item.count") >= F.col("_total") * F.lit(report_share))
        .select(F.col("_item.item").alias(value_name), F.col("_item.count").cast("bigint").alias(count_name))
    )
