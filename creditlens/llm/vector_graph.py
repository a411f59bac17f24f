"""Nearest neighbours by beam search on robust-pruned directed graphs.

The distinct vectors are dealt by hash into shards of bounded size, and each shard
becomes one row of the index: its vectors and a graph over them. A vector joins the
graph by a greedy search for itself; of the nodes on its way, robust pruning keeps
near ones that lie in different directions: a node is dropped if one kept before is
closer to it, by the factor ALPHA, than the vector is. Queries search every shard,
and the best of all shards are their neighbours.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.tables import small_side, sorted_groups, written
from creditlens.session import ship_package

SHARD = 4096
"""Distinct vectors of a shard, on average."""

DEGREE, BEAM, WIDTH, ALPHA = 32, 64, 4, 1.2
"""Links of a node; candidates a search holds; nodes it expands at a time; slack of the pruning."""

BATCH = 512
"""Searches that run side by side in one task."""

INDEX = "dims int, shard int, ids array<array<long>>, vectors binary, links binary"
FOUND = "query_id long, vec_id long, score double"


def build_index(vectors: DataFrame, copies: int = 11, shard_size: int = SHARD) -> DataFrame:
    """Indexes the rows of (vec_id, embedding) and stores the index, one row for each shard.

    Equal vectors are one node with the `copies` smallest of their ids, which is
    enough for searches of copies - 1 neighbours. Rows with a null id and vectors
    that are null, zero or hold null or non-finite components are left out.
    Vectors of different lengths are in different shards. Other columns are ignored.
    """
    ship_package()
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & _usable("vector"))
    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    nodes = written(usable.withColumn("copy", first).where(F.col("copy") <= copies).groupBy("vector")
                    .agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "vector-nodes")
    shards = -(-nodes.count() // shard_size) or 1
    dealt = nodes.select(F.size("vector").alias("dims"), F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"),
                         "ids", "vector")
    return written(dealt.repartition("dims", "shard").sortWithinPartitions("dims", "shard", F.col("ids")[0])
                   .mapInArrow(_build, INDEX), "vector-index")


def nearest(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k rows of the index nearest to each of the queries (query_id, embedding) but itself.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance in
    double precision; equally near rows are in order of their id. Queries that
    build_index() would leave out have no neighbours, and only vectors of the same
    length are compared.
    """
    ship_package()
    asked = queries.select(F.col("query_id").cast("long").alias("query_id"),
                           F.col("embedding").cast("array<double>").alias("vector")).where(_usable("vector"))
    shards = small_side(index.select("dims", "shard"))
    copies = asked.withColumn("dims", F.size("vector")).join(shards, "dims")
    rows = index.unionByName(copies, allowMissingColumns=True)
    found = (rows.repartition("dims", "shard").sortWithinPartitions("dims", "shard", F.col("query_id").asc_nulls_first())
             .mapInArrow(_search(k), FOUND))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _usable(vector: str) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy() for c in column.chunks]).reshape(len(column), -1)


def _build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in sorted_groups(batches, ["dims", "shard"]):
        vectors = _matrix(group["vector"])
        yield pa.RecordBatch.from_arrays(
            [pa.array([group["dims"][0].as_py()], pa.int32()), pa.array([group["shard"][0].as_py()], pa.int32()),
             pa.array([group["ids"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
             pa.array([vectors.tobytes()]), pa.array([Graph.over(vectors).links.tobytes()])],
            ["dims", "shard", "ids", "vectors", "links"])


def _search(k: int) -> Callable:
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = ids = vectors = None
        for batch in batches:
            heads = np.flatnonzero(batch.column("query_id").is_null().to_numpy(zero_copy_only=False))
            for head, following in zip([-1, *heads.tolist()], [*heads.tolist(), batch.num_rows]):
                if head >= 0:
                    vectors = np.frombuffer(batch.column("vectors")[head].as_py()).reshape(-1, batch.column("dims")[head].as_py())
                    graph = Graph(vectors, np.frombuffer(batch.column("links")[head].as_py(), np.int32).reshape(len(vectors), -1))
                    ids = batch.column("ids")[head].as_py()
                for at in range(head + 1, following, BATCH):
                    asked = batch.slice(at, min(BATCH, following - at))
                    yield _best(graph, vectors, ids, asked, k)

    return search


def _best(graph: Graph, vectors: np.ndarray, ids: list[list[int]], asked: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Neighbours within one shard, by exact distances to all that the search still held at its end."""
    queries = _matrix(pa.chunked_array([asked.column("vector")]))
    held, _ = graph.search(queries)
    rows: list[tuple[int, int, float]] = []
    for query_id, query, own in zip(asked.column("query_id").to_pylist(), queries, held):
        own = own[own >= 0]
        scores = np.sqrt(((vectors[own] - query) ** 2).sum(axis=1))
        near = np.argsort(scores, kind="stable")[:k + 1]
        if len(near) and len(own) > k + 1:
            near = np.flatnonzero(scores <= scores[near[-1]])
        others = sorted((score, i) for score, node in zip(scores[near].tolist(), own[near].tolist())
                        for i in ids[node] if i != query_id)
        rows += [(query_id, i, score) for score, i in others[:k]]
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                       pa.array(columns[2], pa.float64())], ["query_id", "vec_id", "score"])


class Graph:
    """A directed graph over the rows of a matrix; links has DEGREE columns, -1 where there is none."""

    def __init__(self, vectors: np.ndarray, links: np.ndarray):
        self.vectors = vectors.astype(np.float32)
        self.norms = (self.vectors ** 2).sum(axis=1)
        self.links = links

    @classmethod
    def over(cls, vectors: np.ndarray) -> Graph:
        """Adds the vectors in batches, each searched for in the graph of those before it."""
        graph = cls(vectors, np.full((len(vectors), DEGREE), -1, np.int32))
        done = min(BEAM, len(vectors))
        first = np.arange(done)
        graph._join(first, np.where(first == first[:, None], -1, first))
        while done < len(vectors):
            new = np.arange(done, min(done + max(BEAM, min(done // 4, BATCH)), len(vectors)))
            graph._join(new, graph.search(graph.vectors[new])[1])
            done = new[-1] + 1
        return graph

    def distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Squared distances of each query to its own row of nodes; infinite for -1."""
        inner = np.matmul(self.vectors[nodes], queries[:, :, None])[:, :, 0]
        return np.where(nodes < 0, np.inf, self.norms[nodes] - 2 * inner + (queries ** 2).sum(axis=1)[:, None])

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Beam search from the first nodes: for each query the nearest nodes found, and all nodes it has expanded."""
        queries = queries.astype(np.float32)
        row = np.arange(len(queries))[:, None]
        held = np.broadcast_to(np.arange(min(BEAM, len(self.vectors))), (len(queries), min(BEAM, len(self.vectors))))
        far = self.distances(queries, held)
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)
        seen[row, held] = True
        seen[:, -1] = True
        opened = np.zeros(held.shape, bool)
        path = []
        while not opened.all():
            rank = np.where(opened, np.inf, far)
            pick = np.argpartition(rank, min(WIDTH, rank.shape[1]) - 1, axis=1)[:, :WIDTH]
            nodes = np.where(np.isinf(rank[row, pick]), -1, held[row, pick])
            opened[row, pick] = True
            path.append(nodes)
            following = np.where(nodes[:, :, None] < 0, -1, self.links[nodes]).reshape(len(queries), -1)
            following = np.sort(following, axis=1)
            following[:, 1:][following[:, 1:] == following[:, :-1]] = -1
            following[seen[row, following]] = -1
            seen[row, following] = True
            held = np.concatenate([held, following], axis=1)
            far = np.concatenate([far, self.distances(queries, following)], axis=1)
            opened = np.concatenate([opened, following < 0], axis=1)
            if held.shape[1] > BEAM:
                best = np.argpartition(far, BEAM - 1, axis=1)[:, :BEAM]
                held, far, opened = held[row, best], far[row, best], opened[row, best]
        return held, np.concatenate(path, axis=1)

    def _join(self, new: np.ndarray, candidates: np.ndarray) -> None:
        """Links new nodes to some of their candidates, and these back to them."""
        self.links[new] = self._pruned(new, candidates)
        targets, sources = self.links[new].ravel(), np.repeat(new, DEGREE)
        order = np.argsort(targets, kind="stable")
        targets, sources = targets[order], sources[order]
        targets, sources = targets[targets >= 0], sources[targets >= 0]
        while len(targets):
            # Nodes that many link to take up DEGREE of them at a time.
            nodes, starts = np.unique(targets, return_index=True)
            place = np.arange(len(targets)) - np.repeat(starts, np.diff(np.r_[starts, len(targets)]))
            now = place < DEGREE
            back = np.full((len(nodes), DEGREE), -1)
            back[np.searchsorted(nodes, targets[now]), place[now]] = sources[now]
            back[(back[:, :, None] == self.links[nodes][:, None, :]).any(axis=2)] = -1
            self.links[nodes] = self._pruned(nodes, np.concatenate([self.links[nodes], back], axis=1))
            targets, sources = targets[~now], sources[~now]

    def _pruned(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Robust pruning: at most DEGREE candidates, none much closer to a kept one than to the node."""
        kept = np.full((len(nodes), DEGREE), -1, np.int32)
        for at in range(0, len(nodes), BATCH):
            own = candidates[at:at + BATCH]
            row = np.arange(len(own))
            far = self.distances(self.vectors[nodes[at:at + BATCH]], own)
            near, norms = self.vectors[own], self.norms[own]
            between = np.matmul(near, near.transpose(0, 2, 1))
            between = ALPHA ** 2 * (norms[:, :, None] + norms[:, None, :] - 2 * between)
            for i in range(DEGREE):
                pick = far.argmin(axis=1)
                some = np.isfinite(far[row, pick])
                if not some.any():
                    break
                kept[at:at + BATCH, i] = np.where(some, own[row, pick], -1)
                far[between[row, pick] <= far] = np.inf
                far[row, pick] = np.inf
        return kept
