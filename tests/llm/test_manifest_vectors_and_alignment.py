"""The dataset manifest, vector search and token alignment against plain versions."""

import hashlib
import math
import os
import random
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from creditlens.llm.manifest import audit, build_manifest, row_digest
from creditlens.llm.token_alignment import Aligner, align_tokens
from creditlens.llm.vector_graph import build_index, nearest

FOLDER = os.environ.get("TOKENIZER_DIR", "")


def sha(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(digests):
    """Root of the digests, and for each its siblings on the way up."""
    proofs, at, level = [[] for _ in digests], list(range(len(digests))), digests
    while len(level) > 1:
        runs = [level[i:i + 16] for i in range(0, len(level), 16)]
        for proof, i in zip(proofs, at):
            proof += runs[i // 16][:i % 16] + runs[i // 16][i % 16 + 1:]
        at, level = [i // 16 for i in at], [sha(run) for run in runs]
    return level[0], proofs


def test_row_digest_tells_nulls_texts_and_columns_apart(spark):
    rows = spark.createDataFrame([(1, None), (1, "-"), (11, ""), (1, "é")], "a int, b string")
    assert [r[0] for r in rows.select(row_digest(F.col("a"), F.col("b"))).collect()] == [
        sha(["1:1", "-"]), sha(["1:1", "1:-"]), sha(["2:11", "0:"]), sha(["1:1", "2:é"])]


def test_manifest_equals_plain_hashing_and_finds_changed_rows(spark):
    """Made-up leaves: sources of one, 16, 17 and 300 rows, one of them null, with repeated and null keys."""
    sizes = {None: 17, "a": 300, "B": 16, "": 1, "é": 2} | {f"s{i}": 1 for i in range(15)}
    rows = [(i if i != 3 else None, s, sha([str(s), str(i // 2 * 2 if s == "a" else i)]), "z") for s, n in sizes.items() for i in range(n)]
    rows += rows[20:22]
    changed = {rows[i][2] for i in (0, 30, 310, 333, 340)}
    leaves = spark.createDataFrame(rows, "doc_id long, source string, leaf string, parent string").withColumn(
        "found", F.when(F.col("leaf").isin(changed), F.sha2("leaf", 256)).otherwise(F.col("leaf")))
    found = audit(build_manifest(leaves.drop("parent").repartition(7))).collect()
    expected, subroots, proofs = [], [], []
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        subroot, paths = climb([r[2] for r in own])
        subroots.append(subroot)
        proofs.append([(r[0], r[2], subroot, path) for r, path in zip(own, paths)])
    root, tops = climb(subroots)
    for own, top in zip(proofs, tops):
        expected += [(i, leaf, subroot, root, sha(path + top), leaf not in changed) for i, leaf, subroot, path in own]
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found), key=str) == sorted(expected, key=str)
    assert all((r.folded_root == root) == r.verified for r in found)


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(1, None, "ab", "ab")], "doc_id long, source string, leaf string, found string")
    assert [tuple(r) for r in audit(build_manifest(one)).collect()] == [(1, "ab", "ab", "ab", sha([]), "ab", True)]
    assert audit(build_manifest(one.limit(0))).count() == 0


def test_nearest_vectors_are_nearly_all_found(spark):
    """Random vectors in several shards, many of them equal; odd ones take no part."""
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16)).astype("float32")
    vectors[100:400] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [None] + [1.0] * 15), (5003, [math.nan] * 16), (5004, [math.inf] * 16),
           (None, [1.0] * 16), (5005, []), (5006, [1.0, 2.0]), (5007, [1.0, 4.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("score", F.lit("z"))
    asked = table.where("vec_id % 50 = 0 or vec_id > 4999").select(F.col("vec_id").alias("query_id"), "embedding")
    found = {}
    for query, rank, vec_id, score in nearest(build_index(table, shard_size=1000), asked).orderBy("query_id", "rank").collect():
        found.setdefault(query, []).append((score, vec_id))
        assert rank == len(found[query])
    assert found.pop(5006) == [(2.0, 5007)] and found.pop(5007) == [(2.0, 5006)]
    assert set(found) == set(range(0, 3000, 50))
    hits = 0
    for query, own in found.items():
        far = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
        true = sorted((d, i) for i, d in enumerate(far) if i != query)[:10]
        assert own == sorted(own) and all(abs(d - far[i]) < 1e-12 for d, i in own)
        hits += len({i for _, i in true} & {i for _, i in own})
    assert hits >= 0.95 * 10 * len(found)
    assert [i for _, i in found[150]] == [7, *range(100, 109)]


def test_few_vectors_are_all_neighbours(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(4)], "vec_id long, embedding array<double>")
    found = nearest(build_index(table), table.select(F.col("vec_id").alias("query_id"), "embedding"))
    assert sorted((r.query_id, r.vec_id, r.score) for r in found.collect()) == [
        (i, j, float(abs(i - j))) for i in range(4) for j in range(4) if i != j]
    assert build_index(table.limit(0)).count() == 0


def test_alignment_equals_plain_overlap_of_bytes(spark):
    """Texts of random parts, among them white space, split characters and names of special tokens."""
    rng = random.Random(2)
    parts = ["Word", "a", " ", "  ", "\n", "é", "日本", "👍🏽", "　", "<|endoftext|>", "<s>", "12", "'s", "\x1c", "<0x0A>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 15))) for _ in range(400)]
    texts += [None, "", " ", "a▁b", "Word a Word", "Word a Word", "é" * 3000, "some words " * 5000]
    first = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in printable} | {
        chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}

    def aligned(text):
        a = first.encode(" " + text, add_special_tokens=False)
        b = second.encode(text)
        bytes_a = [bytes(letters[c] for c in t) for t in a.tokens]
        bytes_b = [bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            return None
        owner_a = np.repeat(np.arange(len(a.ids)), [len(t) for t in bytes_a])
        owner_b = np.repeat(np.arange(len(b)), [len(t) for t in bytes_b])
        links = [(a.ids[i], b[j]) for i, j in np.unique(np.stack([owner_a, owner_b]), axis=1).T]
        cuts = np.flatnonzero((np.diff(owner_a, append=-1) != 0) & (np.diff(owner_b, append=-1) != 0)) + 1
        groups = [",".join(str(a.ids[i]) for i in range(owner_a[s], owner_a[e - 1] + 1)) + "|"
                  + ",".join(str(b[j]) for j in range(owner_b[s], owner_b[e - 1] + 1)) for s, e in zip([0, *cuts], cuts)]
        return len(a.ids), len(b), groups, links

    plain = [aligned(t) if t else None for t in texts]
    counts = {}
    for own in plain:
        for pair in set(own[3]) if own else ():
            counts[pair] = counts.get(pair, 0) + 1
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    expected = [(i, p[0], p[1], len(p[2]), len(p[3]), sum(counts[k] == highest[k[0]] for k in p[3]), sum(counts[k] for k in p[3]),
                 sha([";".join(p[2])])) if p else (i, 0, 0, 0, 0, 0, 0, "") for i, p in enumerate(plain)]
    aligner = Aligner(Path(f"{FOLDER}/byte_bpe_50k.json").read_text(), Path(f"{FOLDER}/piece_bpe_32k.model").read_bytes())
    aligner.KNOWN = 50  # so that stretches are forgotten and come again
    found = [own for at in range(0, len(texts), 20) for own in aligner.align(texts[at:at + 20])]
    assert [own and own.groups for own in found] == [p and ";".join(p[2]) for p in plain]
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    files = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
    assert sorted(map(tuple, align_tokens(docs, *files).collect())) == expected
    assert align_tokens(docs.limit(0), *files).count() == 0
