"""Exact and approximate medians that scale with the data.

``exact_medians`` never sorts a group in one task.  A mergeable sketch tells two values
between which the middle lies, with a few hundredths of the group between them; this
repeats on what is left, until few enough values remain to be ranked.  A value repeated
by a third of all rows is one row of these counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

#: Values of a group that one task may rank.
FEW_VALUES = 1 << 20
#: Most groups that a call accepts: their bounds are sent to every executor.
MOST_GROUPS = 100_000
#: Quantiles that a sketch is asked for in every round, and its accuracy.
GRID = [i / 50 for i in range(51)]
ACCURACY = 10000


def _within(df: DataFrame, keys: Sequence[str], groups: dict[tuple, dict]) -> DataFrame:
    """Rows of ``groups`` with the bounds of their middle (``_low, _high``) and its
    positions (``_first, _second``).  NULL keys equal each other."""
    kinds = {"_low": DoubleType(), "_high": DoubleType(), "_first": LongType(), "_second": LongType()}
    schema = StructType([*[StructField(f"_g_{k}", df.schema[k].dataType) for k in keys], *[StructField(*kind) for kind in kinds.items()]])
    table = df.sparkSession.createDataFrame([(*key, g["low"], g["high"], *g["middle"]) for key, g in groups.items()], schema)
    same = [F.col(k).eqNullSafe(F.col(f"_g_{k}")) for k in keys]
    return df.join(F.broadcast(table), reduce(lambda a, b: a & b, same, F.lit(True))).drop(*[f"_g_{k}" for k in keys])


def _narrow(group: dict, found: dict) -> bool:
    """Take the grid's values around the middle as new bounds; False if that is no gain."""
    group["below"], inside, grid = found["below"], found["inside"], found["grid"]
    step = inside / (len(GRID) - 1)
    at = [position - group["below"] for position in group["middle"]]
    low = grid[max(0, int(at[0] / step) - 1)]
    high = grid[min(len(GRID) - 1, int(at[1] / step) + 2)]
    gain = (low, high) != (group["low"], group["high"])
    group["low"], group["high"], group["inside"] = low, high, inside
    return gain


def exact_medians(df: DataFrame, keys: Sequence[str], value: str | Column, few: int = FEW_VALUES) -> DataFrame:
    """Exact median of the non-NULL ``value`` per key (mean of the two middle
    values for an even count) with ``n`` (non-NULL values) and ``missing``.

    Returns ``keys, n, missing, median``; a key with only NULL values has
    ``n = 0`` and a NULL median.  ``keys`` may be empty for one global row.  Every
    round reads ``df`` again, so store it first if it is costly.
    """
    keys = list(keys)
    v = value if isinstance(value, Column) else F.col(value)
    base = df.select(*keys, v.cast("double").alias("_v"))
    sketch = F.percentile_approx("_v", GRID, ACCURACY)
    first = base.groupBy(*keys).agg(F.count("_v").alias("n"), F.count_if(F.col("_v").isNull()).alias("missing"), sketch.alias("grid"))
    rows = first.limit(MOST_GROUPS + 1).collect()
    if len(rows) > MOST_GROUPS:
        raise ValueError(f"exact medians are for at most {MOST_GROUPS} groups")
    groups, open_groups = {}, {}
    for r in rows:
        key = tuple(r[k] for k in keys)
        groups[key] = {"n": r["n"], "missing": r["missing"], "low": None, "high": None, "median": None, "middle": ((r["n"] + 1) // 2, r["n"] // 2 + 1)}
        if r["n"]:
            _narrow(groups[key], {"below": 0, "inside": r["n"], "grid": r["grid"]})
            open_groups[key] = groups[key]

    between = F.when(F.col("_v").between(F.col("_low"), F.col("_high")), F.col("_v"))
    share = 4 / (len(GRID) - 1)
    while wide := {k: g for k, g in open_groups.items() if g["low"] < g["high"] and g["inside"] * share > few}:
        found = _within(base, keys, wide).groupBy(*keys).agg(
            F.count_if(F.col("_v") < F.col("_low")).alias("below"), F.count(between).alias("inside"),
            F.percentile_approx(between, GRID, ACCURACY).alias("grid"),
        )
        gains = [_narrow(groups[tuple(r[k] for k in keys)], r.asDict()) for r in found.collect()]
        if not any(gains):
            break

    # Values below the bounds are only counted: they share one row without a value.
    near = _within(base, keys, open_groups).where(F.col("_v") <= F.col("_high"))
    counts = near.groupBy(*keys, "_first", "_second", between.alias("_in")).agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(*keys).orderBy(F.col("_in").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("_end", F.sum("_c").over(upto))

    def at(position: str) -> Column:
        return F.max(F.when((F.col("_end") - F.col("_c") < F.col(position)) & (F.col(position) <= F.col("_end")), F.col("_in")))

    for r in ranked.groupBy(*keys).agg(((at("_first") + at("_second")) / 2).alias("median")).collect():
        groups[tuple(r[k] for k in keys)]["median"] = r["median"]
    schema = StructType([
        *[StructField(k, df.schema[k].dataType) for k in keys],
        StructField("n", LongType()), StructField("missing", LongType()), StructField("median", DoubleType()),
    ])
    return df.sparkSession.createDataFrame([(*key, g["n"], g["missing"], g["median"]) for key, g in groups.items()], schema)


def approx_medians(
    df: DataFrame, keys: Sequence[str], value: str, accuracy: int = 10000
) -> DataFrame:
    """Approximate median per key, rank error at most ``n / accuracy``; the
    counts ``n`` (non-NULL values) and ``missing`` are exact."""
    v = F.col(value)
    return df.groupBy(*keys).agg(
        F.count(v).alias("n"),
        F.count_if(v.isNull()).alias("missing"),
        F.percentile_approx(v, 0.5, accuracy).cast("double").alias("median"),
    )
