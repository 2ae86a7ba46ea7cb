"""Grouped totals, period means and rankings over amount records.

The operators take any DataFrame with a group key, a period label and an
amount column, so they serve the investment records and any table of the
same shape. Amounts are summed exactly in cents (see
``tributary.functions.money``). Rankings break ties by ascending key, with a
null key first, so results do not depend on partitioning.

Scale notes: every grouping is a hash aggregate with a map-side partial
step, so a key holding a third of all rows still sends one partial row per
map task through the shuffle. Rankings use ``orderBy(...).limit(k)``, which
Spark plans as a per-partition top-k merged on one task (``TakeOrderedAndProject``)
instead of a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tributary.functions.money import exact_sum_cents, mean_per_row, to_cents
from tributary.streaming.workspace import checkpointed, shared_folder


def group_totals(
    df: DataFrame,
    keys: Sequence[str],
    amount: str,
    total_name: str = "total",
    counts: bool = True,
) -> DataFrame:
    """One row per key combination: exact total of ``amount`` and row counts.

    ``n_records`` counts rows (repeats included), ``n_amounts`` rows with a
    non-null amount; the total is null when ``n_amounts`` is 0. Null keys form
    their own group.
    """
    aggs = []
    if counts:
        aggs += [F.count(F.lit(1)).alias("n_records"), F.count(F.col(amount)).alias("n_amounts")]
    aggs.append(exact_sum_cents(amount).cast("double").alias(total_name))
    return df.groupBy(*keys).agg(*aggs)


def period_mean(df: DataFrame, amount: str, period: str, periods: Sequence[str], name: str = "mean_valor") -> DataFrame:
    """Mean amount per record over rows whose ``period`` is one of ``periods``.

    Periods are compared as stored (no trimming). Rows with a null amount
    count in the divisor. One row; null when no row is selected or every
    selected amount is null.
    """
    selected = df.where(F.col(period).isin(list(periods)))
    return selected.agg(
        mean_per_row(exact_sum_cents(amount), F.count(F.lit(1))).alias(name)
    )


def _ranking_order(total: str, key: str, descending: bool) -> list[Column]:
    if descending:
        return [F.col(total).desc_nulls_last(), F.col(key).asc_nulls_first()]
    return [F.col(total).asc_nulls_first(), F.col(key).asc_nulls_first()]


def _key_cents(df: DataFrame, keys: Sequence[str], amount: str) -> DataFrame:
    return df.groupBy(*keys).agg(exact_sum_cents(amount).alias("_cents"))


def ranked_groups(
    df: DataFrame,
    key: str,
    amount: str,
    k: int,
    descending: bool,
    total_name: str = "total",
    with_total: bool = False,
) -> DataFrame:
    """The first ``k`` groups of ``key`` by exact total, with their position.

    Descending puts null totals last, ascending puts them first; ties go to
    the smaller key with the null key first. Totals are compared as exact
    cents. ``position`` starts at 1.
    """
    order = _ranking_order("_cents", key, descending)
    top = _key_cents(df, [key], amount).orderBy(*order).limit(k)
    # The window only numbers the k rows left after the limit.
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    cols = [F.col("position"), F.col(key)]
    if with_total:
        cols.append(F.col("_cents").cast("double").alias(total_name))
    return numbered.select(*cols)


def top_group(df: DataFrame, key: str, amount: str) -> DataFrame:
    """The key with the largest exact total (one row, or none for no input)."""
    totals = _key_cents(df, [key], amount)
    return totals.orderBy(*_ranking_order("_cents", key, True)).limit(1).select(key)


def top_per_group(
    df: DataFrame,
    group: str,
    key: str,
    amount: str,
    total_name: str = "total",
) -> DataFrame:
    """For each ``group``, the ``key`` with the largest exact total and that total.

    Uses ``max_by`` over an ordering struct instead of a window, so the work
    is a partial/final hash aggregate and a large group never sits in one
    task. The struct orders by: has a total, the total, key is null, minus
    the key - which is "largest total, null totals last, then smallest key
    with the null key first".
    """
    totals = _key_cents(df, [group, key], amount).withColumn(total_name, F.col("_cents").cast("double"))
    rank = F.struct(
        F.col("_cents").isNotNull(),
        F.col("_cents"),
        F.col(key).isNull(),
        -F.col(key),
    )
    best = F.max_by(F.struct(F.col(key), F.col(total_name)), rank).alias("_best")
    return totals.groupBy(group).agg(best).select(
        group, F.col("_best." + key).alias(key), F.col("_best." + total_name).alias(total_name)
    )


def period_summary(df: DataFrame, amount: str, period: str) -> DataFrame:
    """Per period label as stored: record count, exact total and mean per record."""
    return (
        df.groupBy(period)
        .agg(F.count(F.lit(1)).alias("n_records"), exact_sum_cents(amount).alias("_cents"))
        .select(
            period,
            "n_records",
            F.col("_cents").cast("double").alias("total_valor"),
            mean_per_row(F.col("_cents"), F.col("n_records")).alias("mean_valor"),
        )
    )


def prefix_totals(df: DataFrame, key: str, amount: str, divisor: int, name: str) -> DataFrame:
    """Totals per leading digits of an integer code (``floor(code / divisor)``).

    Rows with a null code are left out. ``n_municipalities`` counts distinct
    codes.
    """
    code = F.col(key)
    # Integer division of (code - code mod divisor) is an exact floor, also
    # for negative codes.
    prefix = F.expr(f"(`{key}` - pmod(`{key}`, {int(divisor)})) div {int(divisor)}")
    return (
        df.where(code.isNotNull())
        .withColumn(name, prefix)
        .groupBy(name)
        .agg(
            F.count_distinct(code).alias("n_municipalities"),
            F.count(F.lit(1)).alias("n_records"),
            exact_sum_cents(amount).cast("double").alias("total_valor"),
        )
    )


def one_pass_report(
    df: DataFrame,
    key: str,
    amount: str,
    period: str,
    periods: Sequence[str],
    bottom_k: int = 10,
    mean_name: str = "mean_valor_2010_2011",
    top_name: str = "top_municipio_ibge",
    bottom_name: str = "bottom_municipios",
) -> DataFrame:
    """Period mean, top key and the ``bottom_k`` lowest keys in one row.

    The input is aggregated once per key, carrying the period's sum and row
    count along with the key's total, and that aggregate (one row per key) is
    checkpointed to the session's checkpoint folder. The three answers are
    read from the checkpoint, so the records are scanned once, and the
    lineage is cut there, so a lost executor does not trigger a rescan. The
    answers are stacked with ``unionByName`` and folded into one row by a
    global aggregate over at most ``bottom_k + 2`` rows.

    Unlike the other operators this runs a job when called: the checkpoint
    is written eagerly.
    """
    shared_folder(df.sparkSession)  # checkpoint() needs the folder set
    in_period = F.col(period).isin(list(periods))
    per_key = df.groupBy(key).agg(
        exact_sum_cents(amount).alias("_total_cents"),
        F.sum(F.when(in_period, to_cents(amount))).alias("_period_cents"),
        F.count_if(in_period).alias("_period_rows"),
    ).checkpoint(eager=True)

    mean_part = per_key.agg(
        mean_per_row(F.sum("_period_cents"), F.sum("_period_rows")).alias("mean")
    ).select(
        F.col("mean"),
        F.lit(None).cast("struct<code:bigint>").alias("top"),
        F.lit(None).cast("struct<position:int,code:bigint>").alias("bottom"),
    )
    desc_order = _ranking_order("_total_cents", key, True)
    top_part = per_key.orderBy(*desc_order).limit(1).select(
        F.lit(None).cast("double").alias("mean"),
        F.struct(F.col(key).cast("bigint").alias("code")).alias("top"),
        F.lit(None).cast("struct<position:int,code:bigint>").alias("bottom"),
    )
    asc_order = _ranking_order("_total_cents", key, False)
    bottom_rows = per_key.orderBy(*asc_order).limit(bottom_k)
    bottom_part = bottom_rows.select(
        F.lit(None).cast("double").alias("mean"),
        F.lit(None).cast("struct<code:bigint>").alias("top"),
        F.struct(
            F.row_number().over(Window.orderBy(*asc_order)).cast("int").alias("position"),
            F.col(key).cast("bigint").alias("code"),
        ).alias("bottom"),
    )
    stacked = mean_part.unionByName(top_part).unionByName(bottom_part)
    return stacked.agg(
        F.first("mean", ignorenulls=True).alias("mean"),
        F.first("top", ignorenulls=True).alias("top"),
        F.array_sort(F.collect_list("bottom")).alias("bottom"),
    ).select(
        F.col("mean").alias(mean_name),
        F.col("top.code").alias(top_name),
        F.transform(F.col("bottom"), lambda b: b["code"]).alias(bottom_name),
    )


def concentration(df: DataFrame, key: str, amount: str) -> DataFrame:
    """Every ``key`` in order of its exact total, largest first, with the sum and share reached so far.

    Rows with a null key or without a finite amount are left out; equal
    totals are in order of the key. Returns ``position``, the key, ``total``, ``cumulative`` and ``share``, which is
    null if all amounts add up to 0. Keys are dealt over tasks by ranges of
    their totals. Each task adds up its own range, and only one sum per task has to be added in order.
    """
    usable = df.where(F.col(key).isNotNull() & (F.abs(F.col(amount)) < float("inf")))
    totals = usable.groupBy(key).agg(exact_sum_cents(amount).alias("total"))
    ranges = totals.repartitionByRange(F.desc("total"), F.asc(key)).withColumn("range", F.spark_partition_id())
    ranges = checkpointed(ranges)
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    sums = ranges.groupBy("range").agg(F.count(F.lit(1)).alias("keys"), F.sum("total").alias("part"))
    starts = sums.select("range", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(n) for c, n in (("keys", "keys_before"), ("part", "before"))), F.sum("part").over(whole).alias("all"))
    order = Window.partitionBy("range").orderBy(F.desc("total"), F.asc(key))
    so_far = (F.col("before") + F.sum("total").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))).cast("double")
    return ranges.join(starts, "range").select(
        (F.col("keys_before") + F.row_number().over(order)).alias("position"), key, F.col("total").cast("double").alias("total"),
        so_far.alias("cumulative"), F.when(F.col("all") != 0, so_far / F.col("all").cast("double")).alias("share"),
    )
