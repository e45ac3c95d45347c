"""Approximate nearest neighbours by NN-descent and greedy graph search.

Vectors are dealt into shards of bounded size by a hash of their id.  In each,
a graph links every vector to near ones.  It starts at random and improves in
rounds: a join brings together the neighbours of each vector's neighbours, and
the nearest of them become its new neighbours.  A query then walks the graph of
every shard towards larger inner products, from entries that lie next to every
vector, and the best finds are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlens.llm.staging import staged

#: Vectors in a shard, about.
SHARD = 4096
#: Links from each vector, and rounds that improve them.
DEGREE = 16
ROUNDS = 5
#: How many vectors each step of a search follows up, and steps.
WIDTH = 4
STEPS = 32
#: Queries that one task answers at a time.
QUERY_BLOCK = 8192


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the rows that can take part: no null, zero or
    non-finite vector, no null id, and one row for each id."""
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    return vectors.where("vec_id is not null").where(good & some).select("vec_id", "embedding").dropDuplicates(["vec_id"])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(len(lists), -1)


def _nearest(candidates: pa.Table, vectors: pa.Table) -> pa.Table:
    """The ``DEGREE`` nearest of each vector's candidates, all within one shard."""
    ids, x = vectors["vec_id"].to_numpy(), _matrix(vectors["embedding"])
    order = np.argsort(ids)
    ids, x = ids[order], x[order]
    nodes = candidates["vec_id"].to_numpy()
    near = []
    for node, around in zip(np.searchsorted(ids, nodes), candidates["near"]):
        others = np.searchsorted(ids, np.asarray(around.values))
        others = others[others != node]
        likeness = x[others] @ x[node]
        if len(others) > DEGREE:
            others = others[np.argpartition(-likeness, DEGREE)[:DEGREE]]
        near.append(ids[others])
    return pa.table({"shard": candidates["shard"], "vec_id": candidates["vec_id"], "near": pa.array(near, pa.list_(pa.int64()))})


def build_graph(vectors: DataFrame) -> DataFrame:
    """``shard, vec_id, near``: the neighbours found by NN-descent for the rows of
    ``shard, vec_id, embedding``."""
    members = vectors.groupBy("shard").agg(F.collect_list("vec_id").alias("members"))
    start = F.transform(
        F.sequence(F.lit(1), F.lit(DEGREE)),
        lambda i: F.element_at("members", (F.pmod(F.xxhash64("vec_id", i), F.size("members")) + 1).cast("int")),
    )
    graph = vectors.select("shard", "vec_id").join(members, "shard").select("shard", "vec_id", start.alias("near"))
    for _ in range(ROUNDS):
        graph = staged(graph, "graph")
        links = graph.select("shard", "vec_id", F.explode("near").alias("middle"))
        either = links.union(links.select("shard", "middle", "vec_id"))
        lists = graph.select("shard", F.col("vec_id").alias("middle"), F.array_append("near", F.col("vec_id")).alias("near"))
        two_steps = either.join(lists, ["shard", "middle"]).groupBy("shard", "vec_id").agg(
            F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")
        )
        graph = two_steps.groupBy("shard").cogroup(vectors.groupBy("shard")).applyInArrow(
            _nearest, "shard int, vec_id bigint, near array<bigint>"
        )
    return staged(graph, "graph")


def _entries(links: np.ndarray) -> np.ndarray:
    """Where searches start: vectors chosen so that every other one is linked to
    one of them.  Groups of like vectors often link only to themselves, and no
    walk from outside would reach them."""
    free, entries = np.ones(len(links), bool), []
    for node in np.random.default_rng(len(links)).permutation(len(links) - 1).tolist():
        if free[node]:
            entries.append(node)
            free[links[node]] = False
    return np.array(entries)


def _walk(x: np.ndarray, links: np.ndarray, entries: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Inner products of the queries with all vectors met on the way, -inf for others.
    Row ``len(x)`` of ``links`` and of the vectors stands for no vector."""
    n, rows = len(x), np.arange(len(queries))[:, None]
    padded = np.vstack([x, np.zeros((1, x.shape[1]), x.dtype)])
    met = np.full((len(queries), n + 1), -np.inf, np.float32)
    open_ = np.full_like(met, -np.inf)  # met, but not yet followed up
    met[:, entries] = open_[:, entries] = queries @ x[entries].T
    for _ in range(STEPS):
        best = np.argpartition(-open_, min(WIDTH, n) - 1, axis=1)[:, :WIDTH]
        best = np.where(np.isfinite(open_[rows, best]), best, n)
        open_[rows, best] = -np.inf
        found = links[best].reshape(len(queries), -1)
        found = np.where(np.isfinite(met[rows, found]), n, found)
        if (found == n).all() and not np.isfinite(open_).any():
            break
        met[rows, found] = open_[rows, found] = np.einsum("qd,qkd->qk", queries, padded[found])
        met[:, n] = open_[:, n] = -np.inf
    return met[:, :n]


def _answers(k: int, queries: pa.Table, index: pa.Table) -> pa.Table:
    """The ``k`` best finds of each query in one shard, scored in double precision."""
    out: dict[str, list[np.ndarray]] = {"query_id": [], "vec_id": [], "score": []}
    if len(index) and len(queries):
        ids, x = index["vec_id"].to_numpy(), _matrix(index["embedding"])
        order = np.argsort(ids)
        ids, x = ids[order], x[order]
        near = index["near"].combine_chunks().take(pa.array(order))
        ends = np.repeat(np.arange(len(ids)), near.value_lengths().to_numpy())
        others = np.searchsorted(ids, near.flatten().to_numpy())
        pairs = np.unique(np.concatenate([np.stack([ends, others], 1), np.stack([others, ends], 1)]), axis=0)
        places = np.arange(len(pairs)) - np.searchsorted(pairs[:, 0], pairs[:, 0])
        links = np.full((len(ids) + 1, int(places.max(initial=0)) + 1), len(ids))
        links[pairs[:, 0], places] = pairs[:, 1]
        entries = _entries(links)
        asked, q = queries["query_id"].to_numpy(), _matrix(queries["embedding"])
        for i in range(0, len(q), 128):
            met = _walk(x, links, entries, q[i : i + 128])
            for query, vector, found in zip(asked[i : i + 128], q[i : i + 128], met):
                # A few more than k, as single precision may order close ones wrongly.
                best = np.argpartition(-found, k + 8)[: k + 9] if len(found) > k + 9 else np.arange(len(found))
                best = best[np.isfinite(found[best]) & (ids[best] != query)]
                exact = (x[best].astype(np.float64) * vector.astype(np.float64)).sum(axis=1)
                best = np.lexsort((ids[best], -exact))[:k], best
                out["vec_id"].append(ids[best[1][best[0]]])
                out["score"].append(exact[best[0]])
                out["query_id"].append(np.full(len(best[0]), query))
    join = lambda parts, kind: pa.array(np.concatenate(parts) if parts else np.empty(0, kind))
    return pa.table({"query_id": join(out["query_id"], np.int64), "vec_id": join(out["vec_id"], np.int64), "score": join(out["score"], np.float64)})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: up to ``k`` rows of ``vectors`` with the
    largest inner product for each row of ``queries``, other than that row itself.

    Both have ``vec_id`` and ``embedding``, and all vectors the same length; see
    ``usable_vectors`` for rows that take no part.  Equal scores are ranked by
    smaller ``vec_id``.  The search is approximate: with the given settings it
    finds over nine in ten of the true neighbours, for vectors without any
    structure as for groups of near copies.  Of equal vectors, only the ``k + 1`` with the smallest ids enter the
    graph, as no others can be among the ``k`` nearest of anything.
    """
    vectors, queries = usable_vectors(vectors), usable_vectors(queries)
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    own = staged(vectors.withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    shards = max(1, -(-own.count() // SHARD))
    dealt = own.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    graph = build_graph(dealt)
    asked = staged(queries, "queries")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    # Every query visits every shard.
    visits = asked.select(
        F.col("vec_id").alias("query_id"), "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
    )
    index = dealt.join(graph, ["shard", "vec_id"]).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = visits.groupBy("shard", "block").cogroup(index.groupBy("shard", "block")).applyInArrow(
        lambda q, x: _answers(k, q, x), "query_id bigint, vec_id bigint, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
