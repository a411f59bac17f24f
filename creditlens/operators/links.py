"""Rows of history tables whose keys lead nowhere."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.sources.checkpoint import read_checkpoint, write_checkpoint

FAILED = "FAILED_KEYS"


def audit_links(tables: Mapping[str, DataFrame], links: Mapping[str, Sequence[str]],
                known: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Counts the rows that inner joins would drop and sets them aside.

    ``links`` names the key columns of each table, ``known`` has for each key
    column the table that holds its valid values. A row with a key that is null
    or unknown is stored as it is in the checkpoint of its table's name under
    ``root``, with the names of those keys in FAILED_KEYS. Returns one row per
    table and key: TABLE_NAME, KEY_COLUMN, ROW_COUNT, NULL_KEY_ROWS,
    UNMATCHED_ROWS and UNMATCHED_KEYS (distinct). Repeated rows count each time.
    """
    valid = {key: table.select(key).distinct() for key, table in known.items()}
    report = None
    for name, keys in links.items():
        table = marked = tables[name]
        for key in keys:
            marked = marked.join(valid[key].withColumn(f"__has_{key}", F.lit(True)), key, "left")
        failed = F.array_compact(F.array(*(F.when(F.col(f"__has_{key}").isNull(), F.lit(key)) for key in keys)))
        write_checkpoint(marked.select(*table.columns, failed.alias(FAILED)).where(F.size(FAILED) > 0), root, name)
        aside, rows = read_checkpoint(table.sparkSession, root, name), table.count()
        for key in keys:
            unmatched = F.col(key).isNotNull() & F.array_contains(FAILED, key)
            counted = aside.agg(F.count_if(F.col(key).isNull()).alias("NULL_KEY_ROWS"),
                                F.count_if(unmatched).alias("UNMATCHED_ROWS"),
                                F.count_distinct(F.when(unmatched, F.col(key))).alias("UNMATCHED_KEYS"))
            line = counted.select(F.lit(name).alias("TABLE_NAME"), F.lit(key).alias("KEY_COLUMN"),
                                  F.lit(rows).cast("long").alias("ROW_COUNT"), *counted.columns)
            report = line if report is None else report.unionByName(line)
    return report
