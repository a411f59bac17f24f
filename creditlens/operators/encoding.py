"""Label encoding of text columns, column alignment and zero filling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.operators.ordering import positions
from creditlens.session import work_root

# Text used for a missing value in the code table. Missing is a category of
# its own and sorts among the other values by this spelling.
NULL_TOKEN = "None"

# Vocabularies of at most this many entries per column are broadcast to the
# encoder; larger ones are joined with a shuffle.
BROADCAST_VOCABULARY_ROWS = 1_000_000

# Code tables of at most this many entries per column are applied as literal
# maps inside the projection (no join at all).
LITERAL_VOCABULARY_ROWS = 1_000


def _long_text(df: DataFrame, columns: Sequence[str], null_token: str) -> DataFrame:
    pairs = F.array(*[
        F.struct(F.lit(c).alias("COLUMN_NAME"),
                 F.coalesce(F.col(c).cast("string"), F.lit(null_token)).alias("VALUE"))
        for c in columns])
    return df.select(F.explode(pairs).alias("p")).select("p.COLUMN_NAME", "p.VALUE")


def pooled_vocabulary(frames: Sequence[DataFrame], columns: Sequence[str],
                      null_token: str = NULL_TOKEN, ranges: int | None = None) -> DataFrame:
    """Code table of every text column over several frames together.

    One row per (COLUMN_NAME, VALUE) with CODE = 0-based rank of VALUE among
    the column's distinct values in code-point order (Spark compares strings
    by UTF-8 bytes, which is the same order). Case, spaces and accents keep
    values apart. A frame lacking a column contributes nothing to it.

    Distinct values are found with a partially aggregated group-by, dealt into
    ranges of about equal size and stored. Ranks are counted within a range
    and start where the ranges before it end, so no task holds all values of
    a column, even if they begin alike. Spark chooses the number of ranges by
    the size of the table unless ``ranges`` is given.
    """
    parts = []
    for df in frames:
        present = [c for c in columns if c in df.columns]
        if present:
            parts.append(_long_text(df, present, null_token))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    order = ["COLUMN_NAME", "VALUE"]
    work_root(long.sparkSession)
    ranged = (long.distinct().repartitionByRange(*([ranges] if ranges else []), *order)
              .withColumn("__range", F.spark_partition_id()).checkpoint())
    ranked = positions(ranged, ["COLUMN_NAME"], F.col("__range"), ["VALUE"], "__pos")
    return ranked.select("COLUMN_NAME", "VALUE", (F.col("__pos") - 1).cast("int").alias("CODE"))


def vocabulary_sizes(vocabulary: DataFrame) -> dict[str, int]:
    """Distinct value count per column (one small row per column)."""
    return {r["COLUMN_NAME"]: int(r["n"]) for r in
            vocabulary.groupBy("COLUMN_NAME").agg(F.count(F.lit(1)).alias("n")).collect()}


def label_encode(df: DataFrame, vocabulary: DataFrame, columns: Sequence[str],
                 null_token: str = NULL_TOKEN, sizes: dict[str, int] | None = None,
                 broadcast_rows: int = BROADCAST_VOCABULARY_ROWS,
                 literal_rows: int = LITERAL_VOCABULARY_ROWS) -> DataFrame:
    """Replace each text column by its code; unseen values get the column size.

    The code table sizes are checked first (one row per column). A column
    with at most ``literal_rows`` values is encoded with a literal map in the
    projection itself: its codes are collected (a bounded list) and the
    application rows are neither shuffled nor joined. Larger tables are
    joined on the NULL-token-filled value: broadcast up to
    ``broadcast_rows`` entries, otherwise with a shuffle join, where adaptive
    execution splits a hot value's partition.
    """
    present = [c for c in columns if c in df.columns]
    head = None
    if sizes is None:
        # One bounded collect: if the whole table is small it gives both the
        # sizes and the literal codes; otherwise sizes come from an aggregate.
        cap = literal_rows * max(1, len(present))
        head = vocabulary.where(F.col("COLUMN_NAME").isin(present)).limit(cap + 1).collect()
        if len(head) <= cap:
            sizes = {}
            for r in head:
                sizes[r["COLUMN_NAME"]] = sizes.get(r["COLUMN_NAME"], 0) + 1
        else:
            head = None
            sizes = vocabulary_sizes(vocabulary)
    small = [c for c in present if sizes.get(c, 0) <= literal_rows]
    literal: dict[str, list[tuple[str, int]]] = {c: [] for c in small}
    if small:
        rows = head if head is not None else \
            vocabulary.where(F.col("COLUMN_NAME").isin(small)).collect()
        for r in rows:
            if r["COLUMN_NAME"] in literal:
                literal[r["COLUMN_NAME"]].append((r["VALUE"], int(r["CODE"])))
    out = df
    replaced = {}
    for c in small:
        pairs = [x for value, code in sorted(literal[c]) for x in (F.lit(value), F.lit(code))]
        value = F.coalesce(F.col(c).cast("string"), F.lit(null_token))
        code = F.try_element_at(F.create_map(*pairs), value) if pairs else F.lit(None)
        replaced[c] = F.coalesce(code, F.lit(sizes.get(c, 0))).cast("int")
    if replaced:
        out = out.withColumns(replaced)
    for i, c in enumerate(present):
        if c in literal:
            continue
        codes = vocabulary.where(F.col("COLUMN_NAME") == c).select(
            F.col("VALUE").alias(f"__v{i}"), F.col("CODE").alias(f"__c{i}"))
        if sizes.get(c, 0) <= broadcast_rows:
            codes = F.broadcast(codes)
        value = F.coalesce(F.col(c).cast("string"), F.lit(null_token))
        out = out.join(codes, value == F.col(f"__v{i}"), "left")
        out = out.withColumn(c, F.coalesce(F.col(f"__c{i}"), F.lit(sizes.get(c, 0))).cast("int")) \
            .drop(f"__v{i}", f"__c{i}")
    return out


def align_columns(df: DataFrame, columns: Sequence[str],
                  schema: T.StructType | None = None, fill=0) -> DataFrame:
    """Exactly ``columns`` in that order; absent ones filled, extras dropped.

    With ``schema``, a filled column takes the type it has there.
    """
    types = {f.name: f.dataType for f in schema.fields} if schema is not None else {}
    present = set(df.columns)
    cols = []
    for c in columns:
        if c in present:
            cols.append(F.col(c))
        elif c in types:
            cols.append(F.lit(fill).cast(types[c]).alias(c))
        else:
            cols.append(F.lit(fill).alias(c))
    return df.select(*cols)


def added_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Which of ``columns`` :func:`align_columns` would add to ``df``."""
    present = set(df.columns)
    return [c for c in columns if c not in present]


def fill_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every NULL (and NaN) in ``columns`` becomes 0; infinities stay."""
    return df.fillna(0, subset=list(columns))
