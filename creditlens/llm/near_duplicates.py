"""Near-duplicate groups of documents by MinHash with sequential Bayesian checks.

1. Every document becomes a set of word shingles and a MinHash signature.
   Documents with equal sets form a class at once; one member stands for it.
2. Signatures are cut into bands. Class members that share a band are
   candidates and meet in that band's bucket.
3. In a bucket, signatures are compared batch by batch. A pair is pruned as
   soon as the posterior probability that it is similar enough falls below
   the chosen miss probability; survivors are confirmed on their full sets.
4. Buckets report only which members belong together, never their pairs.
   Connected components join these reports over all buckets.

A bucket whose sets exceed a size limit is dealt over several tasks, each of
which also holds the bucket's first member. Members that this one does not
link to are then compared with all parts of the bucket, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.llm.components import connected_components
from creditlens.llm.tables import small_side, sorted_groups, stored
from creditlens.llm.words import mixed, shingles, word_spans
from creditlens.session import ship_package

BANDS, ROWS = 25, 5
"""At a similarity of 0.8 a pair shares none of the bands once in 20,000 times."""

TASK_SHINGLES = 2_000_000
"""Most shingles (8 bytes each) of one bucket that one task holds."""

_rng = np.random.default_rng(20)
_FACTOR = _rng.integers(0, 1 << 32, BANDS * ROWS, np.uint32) | np.uint32(1)
_SHIFT = _rng.integers(0, 1 << 32, BANDS * ROWS, np.uint32)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    miss_probability: float = 1e-4, task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """Groups the rows of (doc_id, text) by similarity of their shingle sets.

    Two documents are linked if they share at least `percent` per cent of the
    union of their shingles. Returns doc_id, n_shingles, component_id (the
    smallest doc_id that links reach) and kept (whether that is the row's own).
    Null, empty and blank texts have no shingles and no links; a null doc_id
    is in no component and stays. Rows that repeat a doc_id are one document
    if their texts are equal. Other columns are ignored.
    """
    ship_package()
    texts = docs.select("doc_id", "text")
    key = texts.schema["doc_id"].dataType
    signed = stored(texts.mapInArrow(_signer(shingle_words), T.StructType([
        T.StructField("doc_id", key), T.StructField("n_shingles", T.LongType()),
        T.StructField("content", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType()))])))
    classes = (signed.where("n_shingles > 0 and doc_id is not null").groupBy("content")
               .agg(F.min("doc_id").alias("first_id"), F.any_value("bands").alias("bands"),
                    F.any_value("n_shingles").alias("n_shingles")))
    links = _links(texts, _candidates(classes, task_shingles), shingle_words, percent, miss_probability,
                   task_shingles)
    groups = connected_components(links)
    named = (classes.join(groups, F.col("first_id") == F.col("node"), "left")
             .select("content", F.coalesce("component", "first_id").alias("component_id")))
    # Hot classes are dealt over many tasks: Spark splits the left side of this join by size.
    found = signed.select("doc_id", "n_shingles", "content").join(named, "content", "left")
    group = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", group.alias("component_id"),
                        F.coalesce(group == F.col("doc_id"), F.lit(True)).alias("kept"))


def _candidates(classes: DataFrame, task_shingles: int) -> DataFrame:
    """Members of the buckets that hold two classes at least, dealt into parts.

    Bands often gather exactly the same members; one bucket of these is kept.
    """
    members = classes.select("first_id", "n_shingles", F.explode("bands").alias("bucket"))
    full = (members.groupBy("bucket").agg(
                F.count("*").alias("size"), F.min("first_id").alias("hub"),
                F.bit_xor(F.xxhash64("first_id")).alias("who"), F.sum("n_shingles").alias("total"))
            .where("size > 1")
            .groupBy("size", "hub", "who").agg(F.min("bucket").alias("bucket"), F.first("total").alias("total"))
            .select("bucket", "hub", F.ceil(F.col("total") / task_shingles).cast("int").alias("parts")))
    own = F.array(F.pmod(F.xxhash64("first_id"), "parts").cast("int"))
    part = F.when(F.col("first_id") == F.col("hub"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(own)
    return stored(members.join(full, "bucket")
                  .select("bucket", "hub", "parts", "first_id", "n_shingles", F.explode(part).alias("part")))


def _links(texts: DataFrame, placed: DataFrame, shingle_words: int, percent: int,
           miss_probability: float, task_shingles: int) -> DataFrame:
    """Edges (a, b) that connect the members of every bucket which belong together."""
    key = texts.schema["doc_id"].dataType
    active = small_side(placed.select(F.col("first_id").alias("doc_id")).distinct())
    sets = (texts.join(active, "doc_id", "left_semi")
            .mapInArrow(_setter(shingle_words), T.StructType([
                T.StructField("first_id", key), T.StructField("signature", T.BinaryType()),
                T.StructField("shingles", T.BinaryType())])))
    edges = T.StructType([T.StructField("bucket", T.LongType()), T.StructField("a", key), T.StructField("b", key)])

    def compared(rows: DataFrame) -> DataFrame:
        return (rows.join(sets, "first_id")
                .repartition("bucket", "part").sortWithinPartitions("bucket", "part", "first_id")
                .mapInArrow(_comparer(percent, miss_probability), edges))

    found = stored(compared(placed.select("bucket", "part", "first_id", F.lit(True).alias("probe"))))
    split = placed.where("parts > 1")
    if split.isEmpty():
        return found.select("a", "b")
    to_hub = found.select("bucket", F.col("a").alias("first_id"), F.col("b").alias("hub"))
    members = split.where("first_id <> hub")
    apart = members.join(to_hub, ["bucket", "first_id", "hub"], "left_anti")
    probes = (apart.groupBy("bucket").agg(F.sum("n_shingles").alias("total"))
              .select("bucket", F.ceil(F.col("total") / task_shingles).cast("int").alias("rounds")))
    own, turn = F.col("part"), F.pmod(F.xxhash64(F.lit(1), "first_id"), "rounds").cast("int")

    def cell(part: Column, turn: Column) -> Column:
        return (part * F.col("rounds") + turn).alias("part")

    every = members.join(probes, "bucket").withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("rounds") - 1)))
    asked = apart.join(probes, "bucket").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    again = compared(
        every.select("bucket", cell(own, F.col("turn")), "first_id", F.lit(False).alias("probe"))
        .unionAll(asked.select("bucket", cell(F.col("other"), turn), "first_id", F.lit(True)))
        .groupBy("bucket", "part", "first_id").agg(F.max("probe").alias("probe")))
    return found.select("a", "b").unionAll(again.select("a", "b"))


def _signature(hashes: np.ndarray) -> np.ndarray:
    """Smallest value of each hash function over the shingles."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    best = np.full(len(_FACTOR), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 4096):
        values = low[at:at + 4096] * _FACTOR[:, None] + _SHIFT[:, None]
        np.minimum(best, values.min(axis=1), out=best)
    return best


def _signer(shingle_words: int) -> Callable:
    number = np.arange(1, BANDS + 1, dtype=np.uint64)

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, contents, bands = [], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                own = shingles(word_spans(text or b"")[0], shingle_words)
                sizes.append(len(own))
                if not len(own):
                    contents.append(None)
                    bands.append(None)
                    continue
                spread = mixed(own ^ np.uint64(0x5851F42D4C957F2D))
                contents.append(own.sum().tobytes() + np.bitwise_xor.reduce(spread).tobytes()
                                + spread.sum().tobytes())
                rows = _signature(own).reshape(BANDS, ROWS).astype(np.uint64)
                value = number
                for i in range(ROWS):
                    value = mixed(value) + rows[:, i]
                bands.append(mixed(value).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "content", "bands"])

    return sign


def _setter(shingle_words: int) -> Callable:
    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(word_spans(text or b"")[0], shingle_words)
                    for text in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([_signature(s).tobytes() for s in sets], pa.binary()),
                 pa.array([s.tobytes() for s in sets], pa.binary())], ["first_id", "signature", "shingles"])

    return build


def matches_needed(compared: int, similarity: float, miss_probability: float) -> int:
    """Fewest equal hashes of `compared` at which a pair stays a candidate.

    With a uniform prior the similarity given m matches has a Beta(m + 1,
    compared - m + 1) posterior; its mass above `similarity` equals the chance
    that at most m of compared + 1 trials of that probability succeed.
    """
    mass, n = 0.0, compared + 1
    for m in range(n):
        mass += comb(n, m) * similarity ** m * (1 - similarity) ** (n - m)
        if mass >= miss_probability:
            return m
    return compared


def _comparer(percent: int, miss_probability: float) -> Callable:
    batches_of = [(at, at + BANDS, matches_needed(at + BANDS, percent / 100, miss_probability))
                  for at in range(0, BANDS * ROWS, BANDS)]

    def group_labels(probe: np.ndarray, signatures: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
        """For each member the first member that it belongs together with."""
        label, sizes = np.arange(len(sets)), np.array([len(s) for s in sets])
        starts = np.r_[0, np.cumsum(sizes)[:-1]]
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        mark = np.zeros(codes.max() + 1, bool)
        for i in np.flatnonzero(probe):
            others = np.flatnonzero((label != label[i]) & (~probe | (np.arange(len(sets)) > i)))
            equal = np.zeros(len(others), np.int64)
            for start, end, needed in batches_of:
                equal += (signatures[others, start:end] == signatures[i, start:end]).sum(axis=1)
                others, equal = others[equal >= needed], equal[equal >= needed]
                if not len(others):
                    break
            if not len(others):
                continue
            own = codes[starts[i]:starts[i] + sizes[i]]
            mark[own] = True
            shared = np.add.reduceat(mark[codes], starts, dtype=np.int64)[others]
            mark[own] = False
            linked = others[100 * shared >= percent * (sizes[i] + sizes[others] - shared)]
            if len(linked):
                merged = np.r_[label[linked], label[i]]
                label[np.isin(label, merged)] = merged.min()
        return label

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["bucket", "part"]):
            label = group_labels(
                group["probe"].to_numpy(),
                np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint32).reshape(len(group), -1),
                [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()])
            moved = np.flatnonzero(label != np.arange(len(label)))
            if len(moved):
                ids = group["first_id"].combine_chunks()
                yield pa.RecordBatch.from_arrays(
                    [group["bucket"].combine_chunks().take(pa.array(moved)), ids.take(pa.array(moved)),
                     ids.take(pa.array(label[moved]))], ["bucket", "a", "b"])

    return compare
