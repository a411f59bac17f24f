"""Pair and passage operators against brute force, on small rows that the tests build."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from creditlens.llm import near_duplicates as near
from creditlens.llm.components import connected_components
from creditlens.llm.decontamination import decontaminate
from creditlens.llm.exact_duplicates import exact_duplicates
from creditlens.llm.near_duplicates import matches_needed, near_duplicates
from creditlens.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates_query
from tests.oracle import duck

SCHEMA = "doc_id long, text string, component_id string, text_sha256 string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def rows_of(texts):
    """Rows with ids and two more columns whose names clash with those of the results."""
    return [(i, t, "x", "y") for i, t in enumerate(texts)]


def edited(words, changes, rng):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"w{rng.randrange(500)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: originals with lighter and heavier edits, copies in other case, and odd ones."""
    rng = random.Random(5)
    found = [None, "", "  \n\t", "one", "ONE", "É é", "two words", "two  WORDS", "a " * 30_000]
    for _ in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(30, 90))]
        found += [" ".join(words), " ".join(words).upper()]
        found += [edited(words, n, rng) for n in (1, 2, 3, 4, 6, 9)]
    return found


def components(texts, size):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return [(i, len(s), r, r == i) for i, (s, r) in enumerate(zip(sets, root))]


@pytest.mark.parametrize("size, task_shingles", [(2, near.TASK_SHINGLES), (2, 120), (5, near.TASK_SHINGLES)])
def test_near_duplicates_equal_all_pairs(spark, texts, size, task_shingles):
    """Also with buckets dealt over many tasks."""
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    found = near_duplicates(docs, shingle_words=size, task_shingles=task_shingles)
    assert sorted(map(tuple, found.collect())) == components(texts, size)


def test_near_duplicates_of_empty_table_repeated_rows_and_null_ids(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(4, "a b c", "x", "y"), (4, "a b c", "x", "y"), (None, "a b c", "x", "y"), (7, "A b c", "x", "y")]
    found = {tuple(r) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(4, 1, 4, True), (None, 1, None, True), (7, 1, 4, False)}


def test_pruning_bound_is_the_posterior():
    """One hash that differs of 25 leaves a pair in; none that agrees takes it out."""
    assert matches_needed(25, 0.8, 1e-4) < 20 < matches_needed(25, 0.8, 0.9)
    assert matches_needed(125, 0.8, 1e-4) > 0.6 * 125


def test_components_of_a_long_chain(spark):
    order = list(range(60))
    random.Random(1).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(100, 101), (101, 100), (5, 5)], "a long, b long")
    found = dict(map(tuple, connected_components(edges).collect()))
    assert found == {**{n: 0 for n in range(1, 60)}, 101: 100}


@pytest.mark.parametrize("keep, best", [("largest", max), ("smallest", min)])
def test_exact_duplicates_equal_grouping(spark, texts, keep, best):
    plain = [(t or "").translate(LOWER) for t in texts]
    expected = sorted((i, best(j for j, u in enumerate(plain) if u == t), plain.count(t),
                       i == best(j for j, u in enumerate(plain) if u == t), sha256(t.encode()).hexdigest())
                      for i, t in enumerate(plain))
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    assert sorted(map(tuple, exact_duplicates(docs, keep=keep).collect())) == expected
    assert exact_duplicates(docs.limit(0), keep=keep).count() == 0


def test_exact_duplicates_match_sql(spark, sf001):
    con = duck(sf001)
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf001}/documents.parquet')")
    expected = sorted(con.execute(EXACT_DUPLICATES_SQL).fetchall())
    assert sorted(map(tuple, exact_duplicates_query(spark, sf001).collect())) == expected


def hits(text, items, window):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    hit, names = set(), set()
    for name, item in items:
        other = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (item or "").translate(LOWER))
        size = min(window, len(other))
        for at in range(len(other) - size + 1 if other else 0):
            for start in range(len(words) - size + 1):
                if words[start:start + size] == other[at:at + size]:
                    hit |= set(range(start, start + size))
                    names.add(str(name))
    return len(words), len(hit), len(names), sorted(names), bool(hit) and 100 * len(hit) >= 5 * len(words)


def test_decontamination_equals_search_of_every_window(spark):
    """Long and short items, repeated and overlapping passages, and odd rows."""
    rng = random.Random(9)

    def words(n):
        return [f"v{rng.randrange(60)}" for _ in range(n)]

    items = [(i, " ".join(words(n))) for i, n in enumerate([40, 25, 13, 12, 7, 3, 1, 14])]
    items += [(20, items[0][1].upper()), (21, None), (22, "?!"), (23, "x y " * 10)]
    docs = [None, "", "...", "x y " * 40]
    for _ in range(30):
        part = items[rng.randrange(8)][1].split()
        cut = rng.randrange(len(part))
        docs.append(" ".join(words(rng.randrange(60)) + part[cut // 2:] + words(5) + part[:cut]).replace(" v1", ", V1"))
    found = decontaminate(spark.createDataFrame(rows_of(docs), SCHEMA),
                          spark.createDataFrame(items, "item_id long, text string"))
    got = {r["doc_id"]: tuple(r)[1:] for r in found.collect()}
    assert got == {i: hits(text, items, 13) for i, text in enumerate(docs)}


def test_decontamination_without_benchmark(spark):
    docs = spark.createDataFrame([(1, "a b", "", "")], SCHEMA)
    empty = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in decontaminate(docs, empty).collect()] == [(1, 2, 0, 0, [], False)]
    assert decontaminate(docs.where(F.lit(False)), empty).count() == 0


def test_rows_that_share_an_id_or_have_none_are_judged_alone(spark, tmp_path):
    """Made-up texts: one passage of the benchmark, two copies under one id, and clean rows beside them."""
    passage, copy = (" ".join(f"{c}{n}" for n in range(20)) for c in "pc")
    rows = [(None, passage, 0), (None, "clean one", 1), (7, copy, 2), (7, copy, 3), (7, "clean two", 4), (8, passage, 5), (8, "clean three", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_id long")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {r.n_words: r.n_hit for r in decontaminate(docs.where("row_id = 0"), benchmark).collect()} == {20: 20}
    assert sorted(r.row_id for r in corpus_pipeline.unseen_benchmark(spark, docs, str(tmp_path)).collect()) == [1, 2, 3, 4, 6]
    assert sorted(r.row_id for r in corpus_pipeline.one_of_each(spark, docs, str(tmp_path)).collect()) == [0, 1, 2, 4, 6]
