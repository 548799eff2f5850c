"""Approximate nearest neighbours with navigable small-world graphs.

Vectors are dealt to shards of bounded size, and every shard gets a
hierarchical graph, stored as flat arrays of neighbours: one row per shard.
Queries travel in blocks; a block is searched in every shard, and the shards'
results are merged.
"""

from __future__ import annotations

import heapq
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.llm.tables import cut, read

NEAREST = 10
#: Vectors in a shard on average.
SHARD = 4096
#: Links of a node: above the ground level, and on it.
LINKS, GROUND_LINKS = 16, 32
#: Nearest candidates that new links are chosen from, and nodes that a search keeps open.
CANDIDATES, BEAM = 64, 96
#: Queries that meet a shard in one group on average, and those that search it together.
QUERY_BLOCK, TOGETHER = 8192, 256
#: Every so many ids, one is a query.
QUERY_EVERY = 100


class Graph:
    """A hierarchical navigable small-world graph over distinct vectors.

    ``links`` has one array per level with a row of neighbours for each node;
    free places hold the node itself.  Node 0 is on every level and is where
    searches start.
    """

    def __init__(self, vectors: np.ndarray, links: list[np.ndarray]) -> None:
        self.vectors, self.links = vectors, links

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        """Insert the vectors one by one, each linked to near but diverse earlier ones."""
        n = len(vectors)
        square = (vectors**2).sum(axis=1)
        apart = np.maximum(square[:, None] + square - 2 * vectors @ vectors.T, 0).astype(np.float32)
        levels = (-np.log(np.random.default_rng(n).random(n)) / log(LINKS)).astype(int)
        levels[0] = levels.max()
        links = []
        for level in range(levels[0] + 1):
            width = LINKS if level else GROUND_LINKS
            table = np.repeat(np.arange(n, dtype=np.int32)[:, None], width, axis=1)
            used, members = np.zeros(n, int), np.flatnonzero(levels >= level)
            for i, node in enumerate(members[1:], 1):
                earlier = members[:i]
                if i > CANDIDATES:
                    earlier = earlier[np.argpartition(apart[node, earlier], CANDIDATES)[:CANDIDATES]]
                chosen = cls._diverse(apart, node, earlier, LINKS)
                table[node, : len(chosen)], used[node] = chosen, len(chosen)
                for other in chosen:
                    if used[other] < width:
                        table[other, used[other]] = node
                        used[other] += 1
                    else:
                        kept = cls._diverse(apart, other, np.append(table[other], node), width)
                        table[other], used[other] = other, len(kept)
                        table[other, : len(kept)] = kept
            links.append(table)
        return cls(vectors, links)

    @staticmethod
    def _diverse(apart: np.ndarray, node: int, candidates: np.ndarray, most: int) -> np.ndarray:
        """The nearest candidates that are nearer to the node than to one chosen before them."""
        candidates = candidates[np.argsort(apart[node, candidates], kind="stable")]
        own, between = apart[node, candidates], apart[np.ix_(candidates, candidates)]
        free, chosen = np.ones(len(candidates), bool), []
        while len(chosen) < most and free.any():
            best = int(np.argmax(free))
            chosen.append(best)
            free &= between[best] > own
            free[best] = False
        return candidates[chosen]

    def near(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Up to ``beam`` nodes around each query, one row per query; free places hold -1.

        All queries take their next step together.
        """

        def away(rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            gap = self.vectors[nodes] - queries[rows]
            return np.einsum("...j,...j->...", gap, gap)

        every = np.arange(len(queries))
        at = np.zeros(len(queries), int)
        distance = away(every, at)
        for table in self.links[:0:-1]:
            moving = every
            while len(moving):
                nodes = table[at[moving]]
                to = away(moving[:, None], nodes)
                best = to.argmin(axis=1)
                nodes, to = nodes[np.arange(len(best)), best], to[np.arange(len(best)), best]
                nearer = to < distance[moving]
                moving = moving[nearer]
                at[moving], distance[moving] = nodes[nearer], to[nearer]
        seen = np.zeros((len(queries), len(self.vectors)), bool)
        seen[every, at] = True
        found = np.full((len(queries), beam), -1)
        gaps = np.full(found.shape, np.inf)
        found[:, 0], gaps[:, 0] = at, distance
        todo, live = gaps.copy(), every  # todo: the gaps of nodes whose links weren't followed yet
        while True:
            best = todo[live].argmin(axis=1)
            going = todo[live, best] < np.inf
            live, best = live[going], best[going]
            if not len(live):
                return found
            todo[live, best] = np.inf
            nodes = self.links[0][found[live, best]]
            row, place = np.nonzero(~seen[live[:, None], nodes])
            new, to = np.full(nodes.shape, -1), np.full(nodes.shape, np.inf)
            new[row, place] = nodes[row, place]
            to[row, place] = away(live[row], nodes[row, place])
            seen[live[row], nodes[row, place]] = True
            both = np.hstack([gaps[live], to])
            kept = np.argpartition(both, beam - 1, axis=1)[:, :beam]
            gaps[live] = np.take_along_axis(both, kept, axis=1)
            found[live] = np.take_along_axis(np.hstack([found[live], new]), kept, axis=1)
            todo[live] = np.take_along_axis(np.hstack([todo[live], to]), kept, axis=1)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.float64)


def build_index(vectors: DataFrame, shards: int) -> DataFrame:
    """One row per shard (and vector width): its distinct vectors, their ids and the graph.

    ``vectors`` has id, vector and width.  Equal vectors are one node that keeps
    its ``NEAREST`` + 1 smallest ids, since no answer can hold more.
    """

    def build(table: pa.Table) -> pa.Table:
        width = table["width"][0].as_py()
        order = np.argsort(table["id"].to_numpy(), kind="stable")
        ids, values = table["id"].to_numpy()[order], _matrix(table["vector"], width)[order]
        distinct, node = np.unique(values, axis=0, return_inverse=True)
        shuffled = np.random.default_rng(len(distinct)).permutation(len(distinct))
        node = np.argsort(shuffled)[node.ravel()]
        by_node = np.argsort(node, kind="stable")
        heads = np.flatnonzero(np.diff(node[by_node], prepend=-1))
        rank = np.arange(len(node)) - np.repeat(heads, np.diff(np.append(heads, len(node))))
        kept = by_node[rank <= NEAREST]
        graph = Graph.build(distinct[shuffled])
        return pa.table({
            "width": pa.array([width], pa.int32()), "shard": table["shard"][:1].cast(pa.int64()),
            "ids": [ids[kept].tobytes()], "nodes": [node[kept].astype(np.int32).tobytes()],
            "vectors": [graph.vectors.tobytes()], "links": [[x.tobytes() for x in graph.links]],
        })

    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
    return dealt.groupBy("width", "shard").applyInArrow(build, "width int, shard long, ids binary, nodes binary, vectors binary, links array<binary>")


def search_index(index: DataFrame, queries: DataFrame, shards: int, k: int = NEAREST) -> DataFrame:
    """The ``k`` nearest rows found for each query, other than the query's own.

    ``queries`` has id, vector and width; ``k`` is ``NEAREST`` at most.
    """

    def search(shard: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if len(shard) and len(asked):
            one = {name: shard[name][0].as_py() for name in ("width", "ids", "nodes", "vectors", "links")}
            vectors = np.frombuffer(one["vectors"]).reshape(-1, one["width"])
            links = [np.frombuffer(x, np.int32).reshape(len(vectors), -1) for x in one["links"]]
            graph, ids, nodes = Graph(vectors, links), np.frombuffer(one["ids"], np.int64), np.frombuffer(one["nodes"], np.int32)
            first = np.searchsorted(nodes, np.arange(len(vectors) + 1))
            points, names = _matrix(asked["vector"], one["width"]), asked["id"].to_pylist()
            for start in range(0, len(points), TOGETHER):
                for i, near in enumerate(graph.near(points[start : start + TOGETHER], BEAM), start):
                    near = near[near >= 0]
                    score = np.sqrt(((vectors[near] - points[i]) ** 2).sum(axis=1))
                    rows = [(s, int(x)) for s, n in zip(score.tolist(), near) for x in ids[first[n] : first[n + 1]] if x != names[i]]
                    found += [(names[i], x, s) for s, x in heapq.nsmallest(k, rows)]
        columns = zip(*found) if found else [[]] * 3
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))

    blocks = queries.count() // QUERY_BLOCK + 1
    place = ["width", "shard", "block"]
    sent = queries.select("width", "id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), each(shards).alias("shard"))
    # Shards and queries meet by a shuffle: all shards' queries together are far too many to broadcast.
    met = index.withColumn("block", each(blocks)).groupBy(*place).cogroup(sent.groupBy(*place))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = met.applyInArrow(search, "query_id long, vec_id long, score double").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", query_every: int = QUERY_EVERY) -> DataFrame:
    """The ``NEAREST`` nearest rows of every row whose id is divisible by ``query_every``.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance in
    double precision; of equally near rows, smaller ids come first.  Rows with a
    null id, and vectors that are null, empty, zero or hold a null or non-finite
    component take no part.  Vectors of different width are never compared.
    Other columns are not read.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & _usable(F.col("vector"))).withColumn("width", F.size("vector"))
    shards = rows.count() // SHARD + 1
    queries = rows.where(F.col("id") % query_every == 0)
    return search_index(cut(build_index(rows, shards)), queries, shards)


def embeddings_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest neighbours within the whole embeddings table."""
    return nearest(read(spark, folder, "embeddings"))
