"""Bounded samples of labelled texts, from which the text models learn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.tables import small_side, stored


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Texts of at most `size` labelled documents: (label, text).

    `labels` has doc_id and label (0 or 1). Documents are taken in the order
    of a hash of their id, so a run can be repeated and the sample is spread
    over the whole table. Null labels and texts are left out.
    """
    chosen = stored(labels.where("label is not null").select("doc_id", F.col("label").cast("int").alias("label"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))
    return (docs.where("text is not null").select("doc_id", "text")
            .join(small_side(chosen), "doc_id").select("label", "text"))
