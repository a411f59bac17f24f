"""A Merkle tree over the rows of a dataset, and an audit that climbs it.

Every row is a leaf: the SHA-256 of its values. The leaves of a source, in order
of their key, are hashed in runs of 16, the runs' digests again in runs of 16, and
so on until one digest, the source's subroot, remains. The subroots in order of
their source are hashed likewise and give the root of the dataset.

Each run is stored as one row with the digests of its members and a link to the
run that it is itself a member of. The audit is a recursive query over these rows:
every leaf climbs from link to link, and in each run its own digest takes the place
of the stored one. A row is intact if that leads to the stored root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.tables import small_side, written

DIGEST = 64
"""Length of a SHA-256 in hexadecimal digits."""

CLIMBERS = 4
"""Runs above this level are stored in copies, so that no copy meets more than 16^4 leaves."""


@dataclass
class Manifest:
    """leaves: the given columns, place, number (of the source), parent, slot; runs: id, parent, slot,
    members, leafy; subroots: number, subroot. A parent is the id of a run, null for the root."""

    leaves: DataFrame
    runs: DataFrame
    subroots: DataFrame
    root: str | None


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and its text, or - for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def build_manifest(rows: DataFrame, key: str = "doc_id", source: str = "source", leaf: str = "leaf") -> Manifest:
    """Builds and stores the tree over rows of (key, source, leaf digest).

    Sources are in order of their bytes, null first. Null keys come first in
    their source; rows with the same key are in order of their digest. No rows
    make a manifest without a root. The other columns of `rows` stay with the leaves.
    """
    named = rows.withColumn("name", F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")))
    ranked = _ranked(named, "rank", "name", key, leaf)
    sources = _ranked(ranked.groupBy("name").agg(F.min("rank").alias("first"), F.count("*").alias("size")),
                      "number", "name")
    largest, count = sources.agg(F.max("size"), F.count("*")).first()
    levels, above = _height(largest or 0), _height(count)
    top = F.when(F.lit(above > 0), _run(levels + 1, F.shiftright("number", 4)))

    def linked(nodes: DataFrame, level: int) -> DataFrame:
        """Adds the run that each node belongs to, and its slot there."""
        inside = F.col("height") > level
        return (nodes.withColumn("number", F.shiftright("place", 4 * (levels - level)))
                .withColumn("parent", F.when(inside, _run(level + 1, F.shiftright("place", 4))).otherwise(top))
                .withColumn("slot", (F.when(inside, F.col("place")).otherwise(F.col("number")) % 16).cast("int")))

    height = sum((F.col("size") > 16 ** i).cast("int") for i in range(levels)) if levels else F.lit(0)
    places = sources.select("name", height.alias("height"),
                            (F.col("number") * 16 ** levels - F.col("first")).alias("offset"))
    leaves = written(linked(ranked.join(small_side(places), "name").withColumn("place", F.col("rank") + F.col("offset")),
                            0).drop("name", "rank", "offset"), "manifest-leaves")
    nodes = leaves.select("place", "height", F.col(leaf).alias("digest"))
    subroots, runs = [nodes.where("height = 0").withColumn("number", F.shiftright("place", 4 * levels))], []
    for level in range(1, levels + 1):
        nodes = written(_hashed(nodes.where(F.col("height") >= level), F.lit(level == 1), "height"), "manifest-runs")
        runs.append(linked(nodes, level).withColumn("id", _run(level, F.col("place"))))
        subroots.append(runs[-1].where(F.col("height") == level))
    tops = subroots[0].select("number", "digest", F.lit(True).alias("leaf"))
    for part in subroots[1:]:
        tops = tops.unionAll(part.select("number", "digest", F.lit(False)))
    tops = written(tops, "manifest-subroots")
    nodes = tops.select(F.col("number").alias("place"), "digest", "leaf")
    for level in range(levels + 1, levels + above + 1):
        leafy = F.bool_or("leaf") if level == levels + 1 else F.lit(False)
        nodes = written(_hashed(nodes, leafy), "manifest-runs")
        parent = _run(level + 1, F.shiftright("place", 4)) if level < levels + above else F.lit(None).cast("long")
        runs.append(nodes.withColumn("id", _run(level, F.col("place"))).withColumn("parent", parent)
                    .withColumn("slot", (F.col("place") % 16).cast("int")))
    columns = ["id", "parent", "slot", "members", "leafy"]
    stored = rows.sparkSession.createDataFrame([], "id long, parent long, slot int, members string, leafy boolean")
    for part in runs:
        stored = stored.unionAll(part.select(columns))
    root = nodes.first()
    return Manifest(leaves, stored, tops.select("number", F.col("digest").alias("subroot")), root and root["digest"])


def audit(manifest: Manifest, key: str = "doc_id", leaf: str = "leaf", found: str = "found") -> DataFrame:
    """Checks the digests that rows have now, the leaves' column `found`, against the stored tree.

    Returns key, leaf, subroot, root, proof_sha256 (of the digests that a leaf
    needs on its way up, in order), folded_root (the root that `found` leads to)
    and verified (whether that is the stored one).
    """
    spark = manifest.leaves.sparkSession
    level = F.col("id") % 32
    copies = F.sequence(F.lit(0), F.pow(F.lit(16), F.greatest(level - CLIMBERS, F.lit(0))).cast("long") - 1)
    runs = written(manifest.runs.withColumn("copy", F.explode(copies)), "manifest-climb")
    # What lies above a run is the same for all its leaves, so the run itself climbs to gather it.
    start = (manifest.leaves.select(F.col("place").alias("start"), F.lit(True).alias("is_leaf"), "parent", "slot",
                                    F.col(found).alias("folded"), F.lit("").alias("siblings"))
             .unionAll(manifest.runs.where("leafy").select("id", F.lit(False), "parent", "slot", F.lit(None), F.lit(""))))
    climbed = written(spark.sql(f"""
        WITH RECURSIVE climb AS (
            SELECT * FROM {{start}}
            UNION ALL
            SELECT c.start, c.is_leaf, r.parent, r.slot,
                   CASE WHEN c.is_leaf THEN sha2(concat(left(r.members, {DIGEST} * c.slot), c.folded,
                                                        substr(r.members, {DIGEST} * c.slot + {DIGEST + 1})), 256) END,
                   CASE WHEN c.is_leaf THEN '' ELSE concat(c.siblings, left(r.members, {DIGEST} * c.slot),
                                                           substr(r.members, {DIGEST} * c.slot + {DIGEST + 1})) END
            FROM climb c JOIN {{runs}} r
            ON r.id = c.parent
            AND r.copy = pmod(xxhash64(c.start), CAST(pow(16, greatest(c.parent % 32 - {CLIMBERS}, 0)) AS BIGINT)))
        SELECT start, is_leaf, folded, siblings FROM climb WHERE parent IS NULL LIMIT ALL""", start=start, runs=runs),
        "manifest-climbed")
    above = climbed.where("NOT is_leaf").select(F.col("start").alias("id"), "siblings")
    shared = runs.where("leafy AND copy = 0").select("id", "members").join(above, "id").withColumnRenamed("id", "parent")
    own = F.concat(F.expr(f"left(members, {DIGEST} * slot)"), F.expr(f"substr(members, {DIGEST} * slot + {DIGEST + 1})"))
    root = F.lit(manifest.root).cast("string")
    return (manifest.leaves.select(F.col(key).alias("key"), F.col(leaf).alias("leaf"), "place", "number", "parent", "slot")
            .join(climbed.where("is_leaf").select(F.col("start").alias("place"), "folded"), "place")
            .join(small_side(manifest.subroots), "number").join(shared, "parent", "left")
            .select(F.col("key").alias(key), "leaf", "subroot", root.alias("root"),
                    F.sha2(F.coalesce(F.concat(own, "siblings"), F.lit("")), 256).alias("proof_sha256"),
                    F.col("folded").alias("folded_root"), (F.col("folded") == root).alias("verified")))


def _height(nodes: int) -> int:
    """Levels above `nodes` nodes until one remains."""
    height = 0
    while 16 ** height < nodes:
        height += 1
    return height


def _run(level: int, place: Column) -> Column:
    return place * 32 + level


def _hashed(nodes: DataFrame, leafy: Column, *kept: str) -> DataFrame:
    """Hashes every 16 consecutive nodes of (place, digest)."""
    digests = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda n: n["digest"])
    return (nodes.groupBy(F.shiftright("place", 4).alias("up"), *kept)
            .agg(F.array_join(digests, "").alias("members"), leafy.alias("leafy"))
            .select(F.col("up").alias("place"), *kept, F.sha2("members", 256).alias("digest"), "members", "leafy"))


def _ranked(rows: DataFrame, name: str, *order: str) -> DataFrame:
    """Numbers the rows from 0 in the given order, without a window over all of them."""
    at = F.monotonically_increasing_id()
    sorted_rows = written(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", at), "ranked")
    part = F.shiftright("_at", 33)
    sizes = sorted_rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_size")).orderBy("_part").collect()
    before, total = {}, 0
    for number, size in sizes:
        before[number], total = total - (number << 33), total + size
    offsets = F.create_map(*[F.lit(v).cast("long") for pair in before.items() for v in pair]) if before else None
    rank = F.lit(0).cast("long") if offsets is None else F.col("_at") + offsets[part]
    return sorted_rows.withColumn(name, rank).drop("_at")
