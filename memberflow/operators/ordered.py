"""Running aggregates over one order without a single-partition window.

A plain ``Window.orderBy`` (no partition) moves every row into one task, and
``Window.partitionBy(key)`` moves every row of a hot key into one task.
Here rows are cut into ranges of the order column of bounded size
(approximate quantiles); each range is summed or numbered on its own, the
range totals (one row per key and range) are carried across, and a
window partitioned by (key, range) finishes inside each range. On top of
that: running sums, running "last value" per key, row numbers per key and
the next greater value per key.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Upper bound on the rows of one range, but for rows with equal values.
RANGE_ROWS = 500_000


def bounds_at_or_below(value: F.Column, bounds: list[float]) -> F.Column:
    """How many of the sorted ``bounds`` are at most ``value``, by binary
    search: about log2(len(bounds)) comparisons per row. A null value is below
    all bounds."""
    # One constant in the plan, however many bounds there are.
    listed = F.split(F.lit(",".join(map(repr, bounds))), ",").cast("array<double>")
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda found, step: F.when(
        F.get(listed, found + step - 1) <= value, found + step).otherwise(found))


def range_bucket(df: DataFrame, order_col: str, range_rows: int | None = None) -> tuple[F.Column, int]:
    """A column numbering contiguous ranges of ``order_col`` (0-based), and
    their number, which grows with the rows of ``df``."""
    n, size = df.count(), range_rows or RANGE_ROWS
    if n <= size:
        return F.lit(0), 1
    # Quantiles may be off by a quarter of a range at either end.
    ranges = math.ceil(1.5 * n / size)
    probs = [i / ranges for i in range(1, ranges)]
    bounds = sorted({float(b) for b in df.approxQuantile(order_col, probs, 1.0 / (4 * ranges))})
    return bounds_at_or_below(F.col(order_col).cast("double"), bounds), ranges


def running_sum(df: DataFrame, order_col: str, weight_col: str, out: str,
                inclusive: bool = True) -> DataFrame:
    """Adds ``out``: the sum of ``weight_col`` over rows whose ``order_col``
    is <= (inclusive) or < (exclusive) the row's own value. Ties count
    together when inclusive."""
    bucket, _ = range_bucket(df, order_col)
    b = df.withColumn("_rb", bucket)
    totals = b.groupBy("_rb").agg(F.sum(weight_col).alias("_t"))
    # One row per range reaches this window.
    w_all = Window.orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_rb", F.coalesce(F.sum("_t").over(w_all), F.lit(0)).alias("_off"))
    frame = (Window.partitionBy("_rb").orderBy(order_col)
             .rangeBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    inner = F.coalesce(F.sum(weight_col).over(frame), F.lit(0))
    b = b.withColumn("_in", inner)
    return (b.join(F.broadcast(offsets), "_rb")
            .withColumn(out, (F.col("_off") + F.col("_in")).cast("bigint"))
            .drop("_rb", "_in", "_off"))


def running_last(df: DataFrame, keys: list[str], order_col: str, value_cols: list[str],
                 suffix: str = "_last") -> DataFrame:
    """Adds, for each value column, the last non-null value per key over rows
    up to and including the current one in ``order_col`` order.

    Rows of one key are cut into ranges of ``order_col`` (as in
    ``running_sum``), so a key with a huge share of the rows is still spread
    over many tasks: the last value of each (key, range) is carried across
    the key's ranges (one row per key and range), then a window
    partitioned by (key, range) finishes inside each range.
    """
    return _running(df, keys, order_col, value_cols, suffix,
                    over=lambda c: F.last(c, ignorenulls=True),
                    within=lambda c: F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order_col))),
                    joined=F.coalesce)


def running_max(df: DataFrame, keys: list[str], order_col: str, value_cols: list[str],
                suffix: str = "_max") -> DataFrame:
    """As ``running_last``, with the largest value so far instead of the last."""
    return _running(df, keys, order_col, value_cols, suffix, over=F.max, within=F.max, joined=F.greatest)


def _running(df: DataFrame, keys: list[str], order_col: str, value_cols: list[str], suffix: str,
             over: Callable, within: Callable, joined: Callable) -> DataFrame:
    bucket, ranges = range_bucket(df, order_col)
    b = df.withColumn("_rb", bucket)
    inner_w = (Window.partitionBy(*keys, "_rb").orderBy(order_col)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for c in value_cols:
        b = b.withColumn("_in_" + c, over(c).over(inner_w))
    if ranges == 1:
        for c in value_cols:
            b = b.withColumnRenamed("_in_" + c, c + suffix)
        return b.drop("_rb")
    per_range = b.groupBy(*keys, "_rb").agg(*[within(c).alias("_r_" + c) for c in value_cols])
    carry_w = (Window.partitionBy(*keys) if keys else Window).orderBy("_rb").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = per_range.select(*keys, "_rb", *[over("_r_" + c).over(carry_w).alias("_c_" + c) for c in value_cols])
    b = b.join(carry if keys else F.broadcast(carry), keys + ["_rb"], "left")
    for c in value_cols:
        b = b.withColumn(c + suffix, joined("_in_" + c, "_c_" + c)).drop("_in_" + c, "_c_" + c)
    return b.drop("_rb")


def keyed_row_number(df: DataFrame, keys: list[str], range_col: str, order_cols: list, out: str) -> DataFrame:
    """Adds ``out``: the 1-based position of each row within its key, in the
    order of ``order_cols``.

    ``range_col`` is numeric and never decreases along that order, so rows
    cut into ranges of it stay contiguous. Each (key, range) is numbered by
    its own window and offset by the row counts of the key's earlier ranges
    (one row per key and range), so a key holding most of the
    rows is still numbered by many tasks.
    """
    bucket, ranges = range_bucket(df, range_col)
    b = df.withColumn("_rb", bucket)
    inner = F.row_number().over(Window.partitionBy(*keys, "_rb").orderBy(*order_cols))
    if ranges == 1:
        return b.withColumn(out, inner.cast("bigint")).drop("_rb")
    counts = b.groupBy(*keys, "_rb").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_rb", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (b.withColumn("_in", inner).join(offsets, [*keys, "_rb"])
            .withColumn(out, (F.col("_off") + F.col("_in")).cast("bigint"))
            .drop("_rb", "_in", "_off"))


def next_in_order(df: DataFrame, keys: list[str], order_col: str, out: str) -> DataFrame:
    """Adds ``out``: the smallest ``order_col`` (bigint) of the row's key that
    is greater than the row's own, null when there is none.

    The rows' own values are placed at order -2 * v and each row looks up
    the last of them strictly before -2 * v - 1 (that is, the nearest
    greater value) with ``running_last``, so a key holding most of the rows
    is still spread over many tasks.
    """
    v = F.col(order_col).cast("bigint")
    probes = df.withColumn("_o", v * -2 - 1).withColumn("_probe", F.lit(True))
    values = df.select(*keys, (v * -2).alias("_o"), v.alias("_nv"))
    both = probes.unionByName(values, allowMissingColumns=True)
    found = running_last(both, keys, "_o", ["_nv"], suffix="_next")
    return found.filter(F.col("_probe")).withColumn(out, F.col("_nv_next")).drop("_o", "_probe", "_nv", "_nv_next")
