"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.llm.staging import staged


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point neighbours at the smallest node of each node's neighbourhood.

    With ``larger_only`` a node moves its larger neighbours; without it, the
    smaller ones and itself.  The smallest neighbour is a grouped minimum joined
    back, so a node with very many links is never held by one task.  The result is
    stored: the driver holds the plan and the broadcast tables of one join only.
    """
    if larger_only:
        both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
        around = links.select(F.inline(both))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    joined = around.join(least, "a")
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return staged(moved.where("a <> b").distinct(), "links")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a`` and ``b``, bigint).

    ``root`` is the smallest node reachable.  Large-star and small-star steps
    alternate until the links no longer change; every step is stored, so no
    lineage builds up.  Loops (``a = b``), repeated links and an empty table are
    allowed; links with a null end are ignored.
    """
    links = staged(
        links.where("a <> b").select(F.col("a").cast("long"), F.col("b").cast("long")).distinct(), "links"
    )
    checksum = [F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    before = None
    while True:
        links = _stars(_stars(links, True), False)
        now = tuple(links.agg(*checksum).first())
        if now == before or now[0] == 0:
            break
        before = now
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(links.select(F.col("b"), F.col("b"))).distinct()
