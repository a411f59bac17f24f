"""Benchmark passages in documents, found by winnowing.

Every text is cut into words and its k-grams are hashed. In each sliding
window of the length to be found only the smallest hash is kept, so two texts
that share a window share a kept hash. These fingerprints are joined, and
around each meeting point the document's full windows are compared with the
benchmark's. A benchmark item shorter than the window is sought as a whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.tables import lower_ascii, small_side, stored

GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
"""What lies between words: ASCII characters that are no letters and no digits."""


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5) -> DataFrame:
    """Measures how much of each row of (doc_id, text) repeats benchmark items.

    A document word is hit if it lies in `window` consecutive words that also
    follow each other in a row of (item_id, text); items with fewer words
    count as one window. Returns doc_id, n_words, n_hit, n_items, items (their
    sorted ids as strings) and contaminated: at least one word and `percent`
    per cent of all are hit. Null and empty texts have no words. Rows that
    repeat a doc_id count the hits of all these rows, and null is a doc_id like others; items without an id are
    found but not named. Other columns are ignored.
    """
    items = stored(_worded(benchmark.select("item_id", "text"))
                   .withColumn("length", F.least(F.size("words"), F.lit(window))).where("length > 0"))
    lengths = sorted(r.length for r in items.select("length").distinct().collect())  # at most `window` values
    spans = {length: (length + 1) // 2 if length == window else length for length in lengths}
    texts = docs.select("doc_id", "text")
    counts = _worded(texts).select("doc_id", F.size("words").cast("long").alias("n_words"))
    if not lengths:
        return counts.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"),
                             F.lit(0).cast("long").alias("n_items"), F.array().cast("array<string>").alias("items"),
                             F.lit(False).alias("contaminated"))

    known = stored(_fingerprints(items, "length", spans).where("span = length").select("span", "gram").distinct())
    before = F.element_at(F.create_map(*(F.lit(n) for length, k in spans.items() for n in (length, length - k))), F.col("span"))
    places = stored(_fingerprints(_worded(texts), "doc_id", spans).join(small_side(known), ["span", "gram"])
                    .groupBy("doc_id").agg(F.collect_set(F.struct(F.col("span").alias("length"), before.alias("before"), "at"))
                                           .alias("places")))
    hits = (_worded(_same_id(texts, places, "inner"))
            .select("doc_id", "words", F.explode(_starts("places", F.size("words"))).alias("run"))
            .select("doc_id", "run", F.array_join(F.slice("words", F.col("run.start"), F.col("run.length")), " ")
                    .alias("passage")))
    passages = (items.select("item_id", "length", "words", F.explode(
                    F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("start"))
                .select(F.col("item_id").cast("string").alias("item"),
                        F.array_join(F.slice("words", F.col("start"), F.col("length")), " ").alias("passage"))
                .groupBy("passage").agg(F.collect_set("item").alias("items")))
    covered = F.flatten(F.transform(F.collect_set("run"), lambda r: F.sequence(r.start, r.start + r.length - 1)))
    named = F.array_sort(F.array_distinct(F.flatten(F.collect_set("items"))))
    named_bytes = F.octet_length("passage") + F.octet_length(F.array_join("items", ","))
    hit = (hits.join(small_side(stored(passages), size=1 + named_bytes / 64), "passage").groupBy("doc_id")
           .agg(F.size(F.array_distinct(covered)).cast("long").alias("n_hit"), named.alias("items")))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return _same_id(counts, hit, "left", small=False).select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias("contaminated"))


def _same_id(rows: DataFrame, found: DataFrame, how: str, small: bool = True) -> DataFrame:
    """Joins on doc_id, null included."""
    found = found.withColumnRenamed("doc_id", "found_id")
    return rows.join(small_side(found, size=F.size("places")) if small else found, F.col("doc_id").eqNullSafe(F.col("found_id")), how).drop("found_id")


def _worded(rows: DataFrame) -> DataFrame:
    """The same rows with their words instead of the text."""
    words = F.array_remove(F.split(lower_ascii(F.coalesce("text", F.lit(""))), GAPS), "")
    return rows.withColumn("words", words).drop("text")


def _fingerprints(rows: DataFrame, key: str, spans: dict[int, int]) -> DataFrame:
    """The smallest k-gram hash of each window, and its place, for several lengths of windows at once.

    `spans` gives k for each length. Returns key, span (the length), gram and at.
    A value holds 32 bits of the hash above 31 bits of the place, so that the
    smallest value names the leftmost of equal k-grams.
    """
    rows = rows.select(key, F.transform("words", lambda word: F.xxhash64(word)).alias("words"))
    for length, k in spans.items():
        own = f"v{length}"
        rows = _sliding(rows.withColumn(own, F.col("words")), own, k, lambda a, b: F.xxhash64(a, b))
        rows = rows.withColumn(own, F.transform(own, lambda h, i: F.shiftleft(
            h.bitwiseAND(F.lit(0xFFFFFFFF)), 31).bitwiseOR(i.cast("long"))))
        rows = _sliding(rows, own, length - k + 1, lambda a, b: F.least(a, b))
    kept = F.array(*(F.struct(F.lit(length).alias("span"), F.array_distinct(f"v{length}").alias("v")) for length in spans))
    return rows.select(key, F.inline(kept)).select(key, "span", F.explode("v").alias("v")).select(
        key, "span", F.shiftright("v", 31).alias("gram"), (F.col("v").bitwiseAND(F.lit(0x7FFFFFFF)) + 1).cast("int").alias("at"))


def _sliding(rows: DataFrame, name: str, span: int, combine: Callable[[Column, Column], Column]) -> DataFrame:
    """Combines each run of `span` values of an array, doubling the reach in each step; none if there are fewer values."""
    reach = 1
    while reach < span:
        step = min(reach, span - reach)
        size = F.greatest(F.size(name) - step, F.lit(0))
        rows = rows.withColumn(name, F.zip_with(F.slice(name, 1, size), F.slice(name, 1 + step, size), combine))
        reach += step
    return rows


def _starts(places: str, n_words: Column) -> Column:
    """Every run of words (start, length) around the meeting places that fits into the text."""
    around = F.transform(places, lambda p: F.transform(
        F.sequence(p.at - p.before, p.at), lambda start: F.struct(start.alias("start"), p.length.alias("length"))))
    return F.array_distinct(F.filter(F.flatten(around), lambda r: (r.start >= 1) & (r.start + r.length - 1 <= n_words)))
