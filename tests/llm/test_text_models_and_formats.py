"""Text models by held-out accuracy, formats by exact round trips, rules by plain search."""

import json
import os
import random
import zlib
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creditlens.llm.html_text import main_text, read_page, train_content
from creditlens.llm.labelled_pages import labelled_pages
from creditlens.llm.mixing import mix_sources, mixed_blocks
from creditlens.llm.quality import quality_score, train_quality
from creditlens.llm.token_files import WordEncoder, read_tokens, token_digests, write_tokens
from creditlens.llm.tool_calls import format_tool_calls
from creditlens.llm.toxicity import Chains, toxicity, train_toxicity
from creditlens.llm.url_filter import filter_urls
from creditlens.session import fresh_dir

TOKENIZER = f"{os.environ.get('TOKENIZER_DIR', '')}/word_bpe_49k.json"


def labelled(spark, sf001, name):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", F.col(name).alias("label"))
    return spark.read.parquet(f"{sf001}/documents.parquet"), labels


@pytest.mark.parametrize("name", ["quality", "toxic"])
def test_models_are_right_on_held_out_documents(spark, sf001, name):
    docs, labels = labelled(spark, sf001, name)
    learnt = labels.where("doc_id % 3 <> 1")
    score = quality_score(train_quality(docs, learnt)) if name == "quality" else \
        toxicity(train_toxicity(docs, learnt))["score"]
    held = docs.join(labels.where("doc_id % 3 = 1"), "doc_id").select("label", score.alias("score")).toPandas()
    assert np.mean((held["score"] >= 0.5) == (held["label"] == 1)) > 0.93


def test_models_without_labels_and_with_odd_texts(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "?!"), (4, "ä" * 5000), (5, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, label int")
    scored = rows.select(quality_score(train_quality(rows, none)).alias("q"),
                         toxicity(train_toxicity(rows, none)).alias("t")).collect()
    assert [(r.q, r.t.score, r.t.spans) for r in scored] == [(0.5, 0.5, [])] * 5


def test_toxic_spans_are_character_offsets(spark):
    """Made-up texts in which one invented word marks the toxic ones."""
    rng = random.Random(3)
    rows = []
    for i in range(300):
        words = [f"é{rng.randrange(200)}" for _ in range(30)]
        if i % 3 == 0:
            words[rng.randrange(30)] = "zonk"
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = train_toxicity(docs, docs.select("doc_id", "label"))
    for text, label, found in docs.select("text", "label", toxicity(model)).collect():
        assert (found.score >= 0.5) == (label == 1)
        assert [text[s.start:s.end] for s in found.spans] == ["zonk"] * label


def test_marginals_equal_enumeration():
    """Sums over all 2^n taggings of short sequences give the same probabilities."""
    rng = np.random.default_rng(0)
    lengths, moves = np.array([3, 0, 1, 5]), np.exp(rng.normal(size=(2, 2)))
    odds = np.exp(rng.normal(size=lengths.sum()))
    expected, at = [], 0
    for n in lengths:
        total, toxic = 0.0, np.zeros(n)
        for tags in np.ndindex(*[2] * n):
            weight, last = 1.0, 0
            for i, tag in enumerate(tags):
                weight *= moves[last, tag] * (odds[at + i] if tag else 1)
                last = tag
            total += weight
            toxic += weight * np.array(tags)
        expected += list(toxic / total)
        at += n
    np.testing.assert_allclose(Chains(lengths).marginals(odds, moves), expected)


def test_main_text_of_known_and_new_layouts(spark):
    """Made-up pages; the last ones are cut off, broken or empty."""
    known = labelled_pages()
    new = [("<body><nav><p>Home &gt; News</p></nav><article><h1>A &amp; B</h1><p>One\n two&nbsp;three<p>Four<br>five<script>x</p>"
            "</script></article><section class='comments'><p>Nice!</p></section><footer><p>Us</p></footer>", "A & B\nOne two three\nFour\nfive"),
           ("<article><p>Left <a href='", "Left"), ("<article><p>1 < 2</article>", "1 < 2"), ("", ""), (None, "")]
    pages = spark.createDataFrame([(h, t) for h, t in known + new], "html string, expected string")
    for text, expected in pages.select(main_text(train_content(known)), "expected").collect():
        assert text == expected


TALK = ("The council met on Monday to discuss the bridge, and after four hours of talk it was decided that nothing "
        "could be decided before spring, when the water is lower.")
MENU = "<ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li></ul>"


@pytest.mark.parametrize("html, lines", [
    (f"{MENU}<div class='page'><h1>Bridge</h1><p>{TALK}</p><p>{TALK}</p><p>{TALK}</p></div>", ["Bridge", *[TALK] * 3]),
    (f"<section><h2>Bridge</h2><p>{TALK}</p><p>{TALK}</p></section>", ["Bridge", TALK, TALK]),
    (f"<div role='main'><p>{TALK} {TALK}</p><p>Done.</p></div>", [f"{TALK} {TALK}", "Done."]),
    (TALK, [TALK]), ("Just words.", ["Just words."]), (f"<body>{TALK}<br>{TALK}<p>{TALK}</body>", [TALK] * 3),
    (f"<table><tr><td>{MENU}</td><td><p>{TALK}</p><p>So.</p></td></tr></table>", [TALK, "So."]),
    (f"<body><div class='sidebar'><p>{TALK}</p></div><div><h1>Bridge</h1><p>{TALK}</p><p>Ok</p></div><div id='comments'>{TALK}</div></body>",
     ["Bridge", TALK, "Ok"]),
    (f"{MENU}<p><a href='/x'>All</a></p>", [])])
def test_main_text_needs_no_telling_names(html, lines):
    """Made-up pages in layouts from which the model has not learnt."""
    assert content_model().extract(html).split("\n") == (lines or [""])


@cache
def content_model():
    return train_content(labelled_pages())


@pytest.mark.parametrize("html, expected", [
    ("<div><button>Share</div><p>One</p><p>Two</p>", ["One", "Two"]),
    ("<body><svg><path d='x'><p>One</p><p>Two</p></body>", ["One", "Two"]),
    ("<div><select><option>1</div><p>One</p><select><option>2</select><p>Two</p>", ["One", "Two"]),
    ("<div><object><p>Old</p><script>'</div>'</script></object></div><p>One</p>", ["One"]),
    ("<p>One</p><script>if (a) '<p>'", ["One"]),
    ("""<p class="x"">One</p><p id='y''>Two</p><p title="a > b">Three</p>""", ["One", "Two", "Three"])])
def test_faulty_tags_hide_no_text_after_them(html, expected):
    """Made-up pages with hidden elements left open and doubled quotes."""
    assert [t for t in read_page(html).texts if t] == expected


def test_url_rules_equal_plain_search(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.b", "", "block"), ("a.b", "/x", "allow"), ("", "/", "block")]
    urls = ["http://Example.net/en/1?q#f", "https://x.example.net/de", "http://net", "http://a.b", "http://c.a.b/xy", "ftp://ba.b/x",
            "no scheme", None, "", "http://net?/", "http:///x", "x://y://net/", "http://a.b/x#/y"] * 2
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    for blocks in (1, 1 << 16):
        found = filter_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), blocks=blocks)
        for _, host, path, rule, verdict in found.collect():
            fits = [(len(h + p), h + p, v) for h, p, v in rules
                    if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
            assert (rule, verdict) == (max(fits)[1:] if fits else (None, "allow"))
        assert found.count() == len(urls)


def test_long_hosts_take_no_longer_than_their_length(spark):
    """A made-up host of 40,000 labels."""
    pages = spark.createDataFrame([(1, "http://" + "a." * 40_000 + "net/x")], "page_id long, url string")
    rules = spark.createDataFrame([("net", "/", "block"), ("a.a.net", "", "allow")], "host string, path string, verdict string")
    assert filter_urls(pages, rules).select("rule", "verdict").collect() == [("a.a.net", "allow")]


def test_mix_comes_near_its_targets(spark):
    """Weights 5, 2, 1 for a, b, c and 5 for null; b is small and stops at three times its size."""
    rng = random.Random(4)
    rows = [(i, "w " * rng.randrange(1, 300), source, "z") for i, source in enumerate(["a"] * 60 + ["b"] * 2 + ["c"] * 200 + [None] * 50)]
    rows += [(1000, None, "a", "z"), (1001, "", "d", "z"), (1002, "w " * 50_000, "c", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken string")
    found = mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    assert len(found) == len(rows) and (found["taken"] <= 3 * found["size"]).all()
    sums = found.groupby("source", dropna=False).agg({"size": "sum", "source_size": "first", "target": "first", "taken": "sum"})
    assert (sums["size"] == sums["source_size"]).all() and abs(sums["target"].sum() - sums["size"].sum()) < 1e-3
    assert sums["target"]["b"] == 3 * sums["size"]["b"]
    assert ((sums["taken"] - sums["target"]).abs() <= 0.02 * sums["target"] + 96).all()
    assert mix_sources(docs.limit(0)).count() == 0


def test_mix_interleaves_blocks_of_whole_texts(spark):
    """One long document is all of b; every stretch of slots is near the weights 5, 2, 1, and no word is lost."""
    rng = random.Random(5)
    texts = {i: "".join(f"{i}é{n}" + rng.choice([" ", "\n", " \t"]) for n in range(rng.randrange(1, 200))) for i in range(300)}
    texts |= {300: "  " + " ".join(f"b{n}" for n in range(20_000)), 301: " \n", 302: None}
    rows = [(i, t, "b" if i == 300 else "ac"[i % 2]) for i, t in texts.items()]
    mix = mixed_blocks(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas().sort_values(["slot", "place"])
    assert not mix.duplicated(["slot", "place"]).any() and mix.groupby("slot")["n_words"].sum().max() == 32
    for row in mix.itertuples():
        assert row.text.split() == texts[row.doc_id].split()[row.first:row.first + row.n_words]
    source = mix["doc_id"].map({i: s for i, _, s in rows})
    shares = mix["n_words"].groupby([mix["slot"] // 100, source]).sum().unstack(fill_value=0)[:-1]
    shares = shares.div(shares.sum(axis=1), axis=0)
    assert (shares.max() - shares.min() < 0.06).all()
    whole = mix[source == "a"].drop_duplicates(["doc_id", "first"]).sort_values("first").groupby("doc_id")["text"].sum()
    assert whole.to_dict() == {i: t for i, t, s in rows if s == "a" and i < 300}
    assert 0 < mix.loc[source == "b", "n_words"].sum() < 20_000


def test_whole_documents_stay_together_in_the_mix(spark):
    """Only the documents of more than 100 words are cut, and each part but the last says that more follows."""
    rng = random.Random(6)
    sizes = {i: rng.randrange(1, 100) for i in range(400)} | {400: 1050, 401: 100, 402: 101}
    docs = spark.createDataFrame([(i, " ".join(f"{i}_{w}" for w in range(n)), "ab"[i % 2]) for i, n in sizes.items()],
                                 "doc_id long, text string, source string")
    mix = mixed_blocks(docs, block=100, whole=True).toPandas().sort_values(["slot", "place"])
    assert not mix.duplicated(["slot", "place"]).any()
    for row in mix.itertuples():
        assert row.first % 100 == 0 and row.n_words == min(100, sizes[row.doc_id] - row.first)
        assert row.ends == (row.first + row.n_words == sizes[row.doc_id])
        assert row.text.split() == [f"{row.doc_id}_{w}" for w in range(row.first, row.first + row.n_words)]
    assert set(mix["doc_id"]) >= {i for i in sizes if i % 2 == 0}


def test_token_files_round_trip(spark):
    texts = ["It's A TEST, don't.", "", None, "a<|endoftext|>B <|ENDOFTEXT|> é. “x”.", "ΑΣ ﬁ 1,5 👍🏽! x\x1cy", "w! " * 100_000]
    docs = spark.createDataFrame([(9 - i, t, "z") for i, t in enumerate(texts)] + [(5, "again", "z"), (None, "none", "z")],
                                 "doc_id long, text string, start string")
    path = fresh_dir(spark, "tokens")
    write_tokens(docs, path, TOKENIZER)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ordered = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id, r.text or ""))
    start, expected = 0, []
    for doc_id, text, _ in ordered:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        expected.append((doc_id, start, len(ids) // 4, ids))
        start += len(ids) // 4
    assert sorted(map(tuple, read_tokens(spark, path).collect()), key=lambda r: r[1]) == \
        [(i, s, n, bytearray(ids)) for i, s, n, ids in expected]
    assert sorted(r.ids_crc32 for r in token_digests(spark, path).collect()) == sorted(zlib.crc32(e[3]) for e in expected)
    path = fresh_dir(spark, "tokens")
    write_tokens(docs.withColumn("slot", -F.col("doc_id")), path, TOKENIZER, order=("slot",))
    assert [r.doc_id for r in token_digests(spark, path).orderBy("start").collect()] == [None, 9, 8, 7, 6, 5, 5, 4]


def test_words_that_recur_are_encoded_once(monkeypatch):
    """Made-up texts: rare words fill the memory again and again, the others come back each time."""
    monkeypatch.setattr(WordEncoder, "KNOWN", 60)
    encoder, encoded = WordEncoder(Path(TOKENIZER).read_text()), []
    merges = encoder.merges
    encoder.merges = SimpleNamespace(tokenize=lambda word: encoded.append(word) or merges.tokenize(word))
    often = ["apple", "pear", "\u00c4pfel"]
    texts = [" ".join(often + ["rare" + chr(97 + i // 26) + chr(97 + i % 26) + chr(97 + n) for n in range(20)]) for i in range(30)]
    for text in texts:
        ids = np.frombuffer(next(encoder.encode([text.encode()])), "<u4").tolist()
        assert ids == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert len(encoded) == len(set(encoded)) == 3 + 30 * 20


def test_tool_calls_are_linked_ordered_and_validated(spark):
    """A made-up log in which results come early, calls depend on later ones, and some are faulty."""
    rows = [
        (1, 0, "user", "Hi", None, None, None, None), (1, 1, "assistant", None, "b", "f", '{"y": 1.5, "x": 2}', "a"),
        (1, 2, "tool", "rb", "b", None, None, None), (1, 3, "tool", "ra", "a", None, None, None),
        (1, 4, "assistant", None, "a", "f", '{"x":"no","z":[1]}', None), (1, 5, "assistant", "Bye", None, None, None, None),
        (2, 0, "assistant", None, "p", "g", "{}", "q"), (2, 1, "assistant", None, "q", "h", "nonsense", "p"),
        (2, 2, "tool", None, "r", None, None, None), (None, 1, "tool", None, "b", None, None, None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, content string, call_id string, name string, "
                                           "arguments string, after string").withColumn("place", F.lit("z"))
    tools = spark.createDataFrame([("f", "x", "integer", True), ("f", "y", "number", False), ("g", None, None, None)],
                                  "name string, parameter string, kind string, required boolean")
    found = sorted(format_tool_calls(messages, tools).where("conv_id is not null").collect(),
                   key=lambda r: (r.conv_id, r.place, r.depth, r.part))
    assert [(r.turn, r.problems) for r in found if r.conv_id == 1] == [
        (0, []), (4, ["kind:x", "unknown:z"]), (3, []), (1, []), (2, []), (5, [])]
    assert [(r.turn, r.problems) for r in found if r.conv_id == 2] == [
        (0, ["no result", "circular"]), (1, ["no result", "circular", "arguments"]), (2, ["no call"])]
    call = next(r.message for r in found if r.turn == 1 and r.conv_id == 1)
    assert call == '{"arguments":{"x":2,"y":1.5},"call_id":"b","name":"f","role":"assistant"}'
    assert all(json.loads(r.message)["role"] == r.role for r in found)
    assert format_tool_calls(messages.limit(0), tools).count() == 0


def test_calls_follow_all_that_they_depend_on(spark):
    """Random made-up conversations in which calls use up to three others, logged anywhere."""
    rng = random.Random(7)
    rows, needs = [], {}
    for conv in range(30):
        order = rng.sample(range(12), 12)
        for turn, call in enumerate(order):
            after = [f"c{other}" for other in rng.sample(range(12), 3) if other < call]
            needs[conv, f"c{call}"] = after
            rows.append((conv, turn, "assistant", None, f"c{call}", "f", '{"n": %s}' % rng.choice(["2.0", "12345678901234567890", "-3"]), after))
            rows.append((conv, turn + 100, "tool", "x", f"c{call}", None, None, None))
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, content string, call_id string, name string, "
                                           "arguments string, after array<string>")
    tools = spark.createDataFrame([("f", "n", "integer", True)], "name string, parameter string, kind string, required boolean")
    found = format_tool_calls(messages, tools).orderBy("conv_id", "place", "depth", "turn", "part").collect()
    seen = set()
    for row in found:
        assert row.problems == []
        if row.part == "call":
            assert all((row.conv_id, other) in seen for other in needs[row.conv_id, row.call_id])
            seen.add((row.conv_id, row.call_id))
    assert len(seen) == 360
