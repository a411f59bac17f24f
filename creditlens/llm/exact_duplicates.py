"""Exact duplicates by a tree merge of digest runs.

Documents are dealt into runs. Each run holds one row for every distinct
digest in it, with the identifier to keep and a count. Rounds of merging
bring `fan_in` runs together at a time until one is left, so a text with any
number of copies shrinks to one row per run before the next exchange. The
result then goes back down: to the runs that hold the digest, and from there
to their documents, which spreads the copies of a text over all runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.tables import lower_ascii, stored

SAME = ["digest", "n_bytes", "proof"]
"""Equal texts agree in all of these: the SHA-256, the length and a second hash that verify it."""


def exact_duplicates(docs: DataFrame, keep: str = "smallest", runs: int = 256, fan_in: int = 16) -> DataFrame:
    """Finds, for every row of (doc_id, text), the row that stays for its text.

    Texts are equal if they are identical after lower-casing A-Z; null counts
    as empty. `keep` says whether the smallest or largest doc_id stays.
    Returns doc_id, keep_id, group_size, kept and text_sha256. Rows that
    repeat a doc_id share its decision. A null doc_id stays only where a text
    has no other. Other columns are ignored.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    text = lower_ascii(F.coalesce("text", F.lit("")))
    rows = stored(docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length("text").alias("n_bytes"),
        F.xxhash64("text").alias("proof"), F.pmod(F.xxhash64("doc_id"), F.lit(runs)).cast("int").alias("run")))

    first = merged = rows.groupBy("run", *SAME).agg(best("doc_id").alias("keep_id"),
                                                    F.count("*").alias("group_size"))
    while runs > 1:
        runs = -(-runs // fan_in)
        merged = (merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
                  .groupBy("run", *SAME).agg(best("keep_id").alias("keep_id"),
                                             F.sum("group_size").alias("group_size")))
    decided = first.select("run", *SAME).join(merged.drop("run"), SAME)
    return rows.join(decided, ["run", *SAME]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
