"""Mix sources to target weights by repeating and thinning documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlens.llm.staging import staged, without

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: No source, and no document, is repeated more often than this.
MOST_REPEATS = 3.0
#: Seeds that are tried for each source.
SEEDS = 32


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most: float = MOST_REPEATS) -> DataFrame:
    """``source, source_size, weight`` to the same with ``target``.

    The targets share the sum of all sizes by weight.  One stops at ``most`` times
    its source's size, and the rest is shared by weight among the others.  Sources
    fill up in the order of size by weight, so running sums over the sources in
    this order give the common level at which the sharing ends: no repetition is
    needed.  Sources of size 0 get 0.
    """
    room = F.col("source_size") * F.lit(most)
    by_fill = Window.orderBy((room / F.col("weight")), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum(room).over(before), F.lit(0.0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    # The level if this source and all after it stay below their limits: the
    # first source for which that holds sets it for all.
    levels = sizes.select("*", level.alias("own_level"), room.alias("room"), F.row_number().over(by_fill).alias("place"))
    fits = F.col("own_level") * F.col("weight") <= F.col("room")
    common = F.min(F.when(fits, F.struct("place", "own_level"))).over(every)["own_level"]
    target = F.least(F.col("room"), F.coalesce(common * F.col("weight"), F.col("room")))
    return levels.select("source", "source_size", "weight", target.alias("target"))


def _copies(rate: Column, seed: Column) -> Column:
    """floor(rate) copies, and one more with the rate's fraction as probability."""
    drawn = F.shiftrightunsigned(F.xxhash64(seed, F.col("doc_id")), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + F.when(drawn < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def _with_seeds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``rate`` and ``seed``: of ``SEEDS`` seeds, the one that brings the
    words taken nearest to the target.  This matters for sources of few documents."""
    rate = F.least(F.lit(MOST_REPEATS), F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    rated = staged(targets.withColumn("rate", rate).withColumnRenamed("source", "of_source"), "rates")
    drawn = sizes.join(rated.select("of_source", "rate"), sizes["source"].eqNullSafe(rated["of_source"]))
    taken = [F.sum(F.col("size") * _copies(F.col("rate"), F.lit(i))).alias(f"taken_{i}") for i in range(SEEDS)]
    sums = drawn.groupBy("source").agg(*taken).withColumnRenamed("source", "drawn_source")
    off = F.array_min(F.array(*[F.struct(F.abs(F.col(f"taken_{i}") - F.col("target")), F.lit(i).alias("seed")) for i in range(SEEDS)]))
    return rated.join(sums, rated["of_source"].eqNullSafe(sums["drawn_source"])).select(
        "of_source", "source_size", "target", "rate", off["seed"].alias("seed")
    )


def mixing_plan(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """``docs`` with ``size, source_size, target, copies``.

    ``size`` counts the words of ``text`` (null: 0).  Sources weigh ``weights`` in
    turn, by code point, with the null source last.  A document is taken
    floor(rate) times, where the rate is its source's target over its size, and
    once more if a hash of its id and the source's seed falls below the rate's
    fraction.  So reruns agree, and repeated rows are treated alike.  Documents of a
    source without words are not taken.  Columns of these four names are replaced.
    """
    sized = without(docs, "size", "source_size", "target", "copies").withColumn("size", word_count())
    sizes = staged(docs.select("doc_id", "source", word_count().alias("size")), "sizes")
    sums = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    turn = F.get(F.array(*map(F.lit, weights)), (place - 1) % len(weights))
    # One row for each source.  Stored, so that Spark joins by its measured size.
    targets = staged(_with_seeds(sizes, source_targets(sums.withColumn("weight", turn))), "targets")
    joined = sized.join(targets, sized["source"].eqNullSafe(targets["of_source"]))
    return joined.select(*[f"`{c}`" for c in sized.columns], "source_size", "target", _copies(F.col("rate"), F.col("seed")).alias("copies"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Each document as often as the mix takes it, with the columns of ``docs``."""
    plan = mixing_plan(docs, weights).where("copies > 0")
    repeated = plan.select("*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return repeated.select(*[f"`{c}`" for c in docs.columns])
