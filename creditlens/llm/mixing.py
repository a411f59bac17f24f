"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a row of slots, each worth one block of words. Slot i looks up the
i-th golden-ratio point among the sources' cumulative weights, which keeps every
stretch of the mix close to the weights. A source's documents lie end to end in
hashed order and are cut into blocks of equal size; the source's slots take these
blocks in turn and start again when all are used. A block may hold the end of one
document and the start of the next; long documents are spread over many slots.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.llm.tables import small_side, stored
from creditlens.session import fresh_dir, ship_package

WEIGHTS = (5, 2, 1)
BLOCK = 32
REPEATS = 3
CELLS = 1024
STRETCH = 1 << 16
GAPS = r"[\x20\x09-\x0D]+"
_IS_GAP = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def n_words(text: str = "text") -> Column:
    """Number of words between white space; 0 for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), GAPS), "")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """Shares the words of all sources out by weight.

    Takes (source, size) rows. Sources in code point order, null last, have the
    given weights in turn. No target exceeds `repeats` times its source; what is
    over goes to the others by weight. That is the level at which the sources,
    filled in order of their limit per weight, hold all words. Returns one row
    per source with number, source_size, target and the share (low, high) of
    the unit interval. Works on one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").cast("double").alias("source_size"))
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    so_far, whole = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    rest = F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(so_far), F.lit(0.0))
    heavier = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = (totals.withColumn("number", F.row_number().over(ordered) - 1)
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                 (F.col("number") % len(weights) + 1).cast("int")))
              .withColumn("limit", repeats * F.col("source_size"))
              .withColumn("level", rest / heavier)
              .withColumn("open", F.col("level") * F.col("weight") <= F.col("limit")))
    level = F.first(F.when(F.col("open"), F.col("level")), ignorenulls=True).over(whole)
    shared = levels.withColumn("target", F.least("limit", level * F.col("weight")))
    ends = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    every = Window.partitionBy()
    return (shared.withColumn("high", F.try_divide(F.sum("target").over(ends), F.sum("target").over(every)))
            .withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("number")), F.lit(0.0)))
            .select("source", "number", F.col("source_size").cast("long").alias("source_size"), "target", "low", "high"))


def schedule(targets: DataFrame, block: int = BLOCK, repeats: int = REPEATS) -> DataFrame:
    """Gives each slot of the mix a source and one of its blocks.

    Returns slot, number (the source's), turn (how often the block was used
    before) and block. Slots past the last allowed turn of a source stay out.
    """
    spark = targets.sparkSession
    slots = targets.agg(F.ceil(F.coalesce(F.sum("target"), F.lit(0.0)) / block)).first()[0]
    ratio = (5 ** 0.5 - 1) / 2
    far = ratio * (1 << 20) % 1
    # Two short products keep the fraction exact to seven digits for 10^15 slots.
    point = F.expr(f"(slot div {1 << 20}) * {far!r}D % 1 + (slot % {1 << 20}) * {ratio!r}D") % 1
    points = spark.range(slots).withColumnRenamed("id", "slot").withColumn("point", point)
    cells = targets.where("high > low").withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))))
    drawn = (points.withColumn("cell", F.floor(F.col("point") * CELLS)).join(small_side(cells), "cell")
             .where("point >= low and point < high")
             .select("slot", "number", "source_size", F.floor(F.col("slot") / STRETCH).alias("stretch")))
    counts = drawn.groupBy("number", "stretch").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("number").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("number", "stretch", F.coalesce(before, F.lit(0)).alias("before"))
    rank = F.col("before") + F.row_number().over(Window.partitionBy("number", "stretch").orderBy("slot")) - 1
    blocks = F.ceil(F.col("source_size") / block)
    return (drawn.join(offsets, ["number", "stretch"]).withColumn("rank", rank)
            .select("slot", "number", F.floor(F.col("rank") / blocks).alias("turn"),
                    F.pmod("rank", blocks).alias("block")).where(F.col("turn") < repeats))


def mixed_blocks(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, block: int = BLOCK,
                 repeats: int = REPEATS, stretches: int = 1024, whole: bool = False,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """The mix itself, from rows of (doc_id, source, text).

    Returns one row for each document in a slot: slot, place (words of the slot
    before it), doc_id, first (words of the document before it), n_words, ends (whether
    the document ends here) and text, with the white space as it was. Read in order of
    (slot, place). With `whole`, a document of up to `block` words stays in the block
    in which it starts, and longer ones are cut every `block` words; blocks are then
    equal on average only, and place just gives the order in a slot. Rows without
    words are not in the mix; null is a source like others. Rows that repeat a
    doc_id are separate documents. Of the other columns, those of `keep` come along.
    `stretches` is the number of parts in which a source's documents are laid out
    side by side.
    """
    laid, targets = _laid(docs, weights, repeats, stretches, keep)
    return _blocks(docs, laid, targets, block, repeats, whole).select(
        "slot", "place", "doc_id", "first", "n_words", "ends", "text", *[F.col("kept")[c].alias(c) for c in keep])


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, block: int = BLOCK,
                repeats: int = REPEATS, stretches: int = 1024) -> DataFrame:
    """Builds the mix and counts how many words it has from each row of (doc_id, source, text).

    Returns doc_id, size, source_size, target and taken. No row is taken more
    than `repeats` times. Rows without words have size and taken 0. Otherwise
    as mixed_blocks().
    """
    laid, targets = _laid(docs, weights, repeats, stretches)
    path = fresh_dir(docs.sparkSession, "source-mix")
    _blocks(docs, laid, targets, block, repeats).write.option("compression", "zstd").parquet(path)
    taken = docs.sparkSession.read.parquet(path).groupBy("number", "start").agg(F.sum("n_words").alias("taken"))
    return laid.join(taken, ["number", "start"], "left").select(
        "doc_id", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long").alias("taken"))


def _laid(docs: DataFrame, weights: tuple[int, ...], repeats: int, stretches: int,
          keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """The rows without their texts, each with `start`, the words of its source before it; and the sources' targets."""
    sizes = stored(docs.select("doc_id", "source", n_words().alias("size"), F.xxhash64("doc_id").alias("hash"),
                               F.xxhash64("text").alias("digest"), (F.struct(*keep) if keep else F.lit(True)).alias("kept")))
    targets = stored(source_targets(sizes, weights, repeats))
    placed = sizes.join(small_side(targets), sizes["source"].eqNullSafe(targets["source"])).select(
        "doc_id", "digest", "size", "source_size", "target", F.col("number").cast("long").alias("number"), "hash", "kept",
        F.pmod("hash", F.lit(stretches)).alias("stretch"))
    sums = placed.groupBy("number", "stretch").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("number").orderBy("stretch")
                                 .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sums.select("number", "stretch", F.coalesce(before, F.lit(0)).alias("before"))
    inside = F.sum("size").over(Window.partitionBy("number", "stretch").orderBy("hash", "doc_id", "digest")
                                .rowsBetween(Window.unboundedPreceding, 0))
    return stored(placed.join(offsets, ["number", "stretch"]).select(
        "doc_id", "digest", "number", "size", "source_size", "target", "kept",
        (F.col("before") + inside - F.col("size")).alias("start"))), targets


def _blocks(docs: DataFrame, laid: DataFrame, targets: DataFrame, block: int, repeats: int,
            whole: bool = False) -> DataFrame:
    """The rows of mixed_blocks() with `number` and `start`, which name the document's row.

    Texts move once: they meet their places in the mix sorted by id and digest.
    """
    ship_package()
    end = F.col("start") + F.col("size")
    # Where the cuts lie: at the ends of blocks, or as far into the block as the document starts.
    shift = F.col("start") % block if whole else F.lit(0)
    first = F.greatest(F.col("block") * block + shift - F.col("start"), F.lit(0))
    last = F.floor((end - shift - 1) / block)
    parts = (laid.where("size > 0")
             .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block), last)))
             .select("doc_id", "digest", "number", "start", "kept", "block", first.alias("first"),
                     (F.least(end, (F.col("block") + 1) * block + shift) - F.col("start") - first).alias("n_words"),
                     (F.col("block") == last).cast("long").alias("ends")))
    slots = schedule(targets, block, repeats).select("slot", F.col("number").cast("long").alias("number"), "block")
    places = parts.join(slots, ["number", "block"]).drop("block")
    texts = docs.select("doc_id", F.xxhash64("text").alias("digest"), "text").where("text is not null")
    names = ["slot", "first", "n_words", "number", "start", "ends"]
    cut = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                        *(T.StructField(n, T.LongType()) for n in names), laid.schema["kept"],
                        T.StructField("text", T.StringType())])
    return (texts.unionByName(places, allowMissingColumns=True).repartition("doc_id", "digest")
            .sortWithinPartitions("doc_id", "digest", F.col("slot").asc_nulls_first())
            .select("doc_id", *names, "kept", "text").mapInArrow(_cut, cut)
            .select("slot", ((F.col("start") + F.col("first")) % block).alias("place"), "doc_id", "first", "n_words",
                    (F.col("ends") == 1).alias("ends"), "text", "number", "start", "kept"))


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fills the text of each row with a slot from the last row without one."""
    text, at = b"", None
    for batch in batches:
        slots, texts = batch.column("slot"), batch.column("text").cast(pa.binary())
        heads = np.flatnonzero(slots.is_null().to_numpy(zero_copy_only=False))
        first = batch.column("first").fill_null(0).to_numpy()
        last = first + batch.column("n_words").fill_null(0).to_numpy()
        pieces: list[bytes] = []
        for head, following in zip([-1, *heads.tolist()], [*heads.tolist(), batch.num_rows]):
            if head >= 0:
                text, at = texts[head].as_py(), None
            if following > head + 1:
                at = _word_starts(text) if at is None else at
                own = slice(head + 1, following)
                pieces += [text[a:b] for a, b in zip(at[first[own]].tolist(), at[last[own]].tolist())]
        filled = batch.filter(slots.is_valid())
        yield pa.RecordBatch.from_arrays([*filled.columns[:-1], pa.array(pieces, pa.binary()).cast(pa.string())],
                                         batch.schema.names)


def _word_starts(text: bytes) -> np.ndarray:
    """Where each word starts, and the end of the text; the first word includes the white space before it."""
    gap = _IS_GAP[np.frombuffer(text, np.uint8)]
    starts = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
    return np.r_[0, starts[int(gap[0]):], len(text)]
