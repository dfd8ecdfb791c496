"""Order-dependent numbering that stays distributed when one group is huge.

A window over a whole group sends it to one task, and a single subject, series or model can
hold a third of all rows.  The order is therefore cut into *slices*: numbers that grow with
the order, such as the minute of a tick or the magnitude of a value.  Rows are numbered and
summed within their slice, and a small table of slice totals, summed in turn, tells what came
before each slice.  The slices of a group are bounded by the range of its values, not by its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

# About a minute of nanosecond ticks.
SLICE_TICKS = 64_000_000_000
# Slices for each factor e in magnitude, from a millionth upwards.
VALUE_SLICES = 256


def tick_slice(column: str | Column) -> Column:
    """The stretch of about a minute that a tick falls into."""
    tick = F.col(column) if isinstance(column, str) else column
    return tick - F.pmod(tick, F.lit(SLICE_TICKS))


def value_slice(column: str | Column) -> Column:
    """A whole number that grows with a numeric value: nulls first, then by magnitude and sign, NaN last."""
    value = (F.col(column) if isinstance(column, str) else column).cast("double")
    size = F.least(F.log1p(F.abs(value) * 1e6) * VALUE_SLICES, F.lit(1e6))
    return F.when(value.isNull(), -2_000_000).when(F.isnan(value), 2_000_000).otherwise(
        (F.signum(value) * size).cast("int"))


def hash_slice(column: str) -> Column:
    """The leading bits of a 64-bit hash."""
    return F.shiftright(column, 52)


def prefix_sums(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column], weights: dict[str, str],
                slices: Column) -> DataFrame:
    """Add, for every weight ``name``, ``<name>_before`` and ``<name>_total``.

    ``<name>_before`` is the sum of the weight over rows of the same group that come
    strictly earlier in ``order_cols`` order (rows with equal order keys are numbered one
    after another, as ``row_number`` would).  ``<name>_total`` is the group's sum.  Groups
    compare null keys as equal.  ``slices`` must never fall along the order.
    """
    # One struct compares nulls as equal and keeps a join on the partitioning that the windows use.
    group = F.struct(*group_cols) if group_cols else F.struct(F.lit(0).alias("all"))
    rows = df.withColumns({**{f"_w_{k}": F.col(v).cast("long") for k, v in weights.items()}, "_group": group, "_slice": slices})
    rows = rows.repartition("_group", "_slice")
    within = Window.partitionBy("_group", "_slice").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumns({f"_local_{k}": F.coalesce(F.sum(f"_w_{k}").over(within), F.lit(0)) for k in weights})

    earlier = Window.partitionBy("_group").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("_group", "_slice").agg(*[F.sum(f"_w_{k}").alias(f"_w_{k}") for k in weights])
    totals = totals.select("_group", "_slice", *[c for k in weights for c in (
        F.coalesce(F.sum(f"_w_{k}").over(earlier), F.lit(0)).alias(f"_offset_{k}"),
        F.sum(f"_w_{k}").over(Window.partitionBy("_group")).alias(f"{k}_total"))])
    return local.join(totals, ["_group", "_slice"]).select(*df.columns, *[c for k in weights for c in (
        (F.col(f"_offset_{k}") + F.col(f"_local_{k}")).alias(f"{k}_before"), F.col(f"{k}_total"))])


def with_group_ranks(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column], slices: Column,
                     name: str = "rank") -> DataFrame:
    """Number rows 0..n-1 within each group in ``order_cols`` order, and add ``<name>_count``."""
    ranked = prefix_sums(df.withColumn("_one", F.lit(1)), group_cols, order_cols, {"_rk": "_one"}, slices).drop("_one")
    return ranked.withColumnsRenamed({"_rk_before": name, "_rk_total": f"{name}_count"})


def with_positions(df: DataFrame, order_cols: Sequence[str | Column], slices: Column, name: str = "position") -> DataFrame:
    """Number all rows 1..n in ``order_cols`` order."""
    ranked = with_group_ranks(df, [], order_cols, slices, "_pos")
    return ranked.withColumn(name, (F.col("_pos") + 1).cast("int")).drop("_pos", "_pos_count")


def number_rows(df: DataFrame, order_cols: Sequence[str | Column], name: str = "position") -> DataFrame:
    """Number rows 1..n in one window: for lists that do not grow with the data, such as codes, devices or models."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order_cols)))


def number_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column, numbered ascending; numbers such as subjects may be very many, names are few."""
    values = df.select(column).distinct()
    if isinstance(values.schema[column].dataType, NumericType):
        return with_positions(values, [column], value_slice(column))
    return number_rows(values, [column])
