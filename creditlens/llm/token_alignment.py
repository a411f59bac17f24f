"""Aligns the tokens that two tokenizers make of the same texts.

Both tokenizers say what a token covers: the one by character offsets, the other by
the spans of its segmented text. That places every token made of whole
characters. Tokens that hold parts of a character, such as single bytes, are placed
by the bytes they stand for. Where tokens of both end, the text is cut into groups;
tokens whose bytes overlap are linked.

No token goes on over a space, so texts are cut into stretches there: a space and
what follows it up to the next one. Stretches come again and again. New ones are
aligned many at a time, as one long text, and remembered.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.llm.tables import small_side, written
from creditlens.session import ship_package

SLICE = 512
"""Documents whose links a task holds at a time."""

_aligners: dict[tuple[str, bytes], Aligner] = {}


_OTHER_SPACE = re.compile(r"[^\S ] |  ")
"""White space in front of a space."""

_SEAM = re.compile(r"(?<=\S)(?= .)", re.DOTALL)


class Aligned(NamedTuple):
    """Number of first tokens, groups of ids as text, and links as 64-bit integers: first id * 2^32 + second id."""

    n_a: int
    groups: str
    links: bytes


class Side:
    """What one tokenizer's ids stand for."""

    def __init__(self, tokens: list[bytes], last: str):
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens])
        self.partial = np.array([not _is_text(t) for t in tokens])
        # Ids as text, followed by another one of the same group or by the end of the side.
        self.inside = np.array([f"{i}," for i in range(len(tokens))], object)
        self.final = np.array([f"{i}{last}" for i in range(len(tokens))], object)

    def ends(self, ids: np.ndarray, characters: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Byte at which each token ends: where its characters end, or by the bytes so far if it holds parts of one."""
        return np.where(self.partial[ids], np.cumsum(self.sizes[ids]), starts[characters])

    def names(self, ids: np.ndarray, group: np.ndarray) -> np.ndarray:
        return np.where(np.diff(group, append=-1) == 0, self.inside[ids], self.final[ids])


class Aligner:
    """Aligns a byte-level tokenizer, A, with a sentencepiece model with byte fallback, B."""

    KNOWN = 1 << 19
    """Stretches to remember."""

    LONG = 64
    """Characters from which on a stretch is not remembered beyond the texts at hand."""

    TOGETHER = 1 << 12
    """New stretches that are aligned as one text."""

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        from tokenizers.processors import ByteLevel

        self.first = Tokenizer.from_str(definition)
        self.first.encode_special_tokens = True
        self.first.post_processor = ByteLevel(trim_offsets=False)
        # Byte-level tokenizers write printable bytes as themselves and the others from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        other = [byte for byte in range(256) if byte not in printable]
        letters = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(other)}
        tokens = [b""] * self.first.get_vocab_size()
        for piece, i in self.first.get_vocab().items():
            tokens[i] = bytes(letters[c] for c in piece) if all(c in letters for c in piece) else piece.encode()
        self.a = Side(tokens, "|")
        self.second = SentencePieceProcessor(model_proto=model)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.b = Side([bytes([int(p[1:-1], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                       for i, p in enumerate(pieces)], ";")
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the sentencepiece model has pieces that go on over a space")
        self.known: dict[str, tuple[int, str, bytes] | None] = {}
        """What Aligned holds of each stretch; None where a tokenizer does not give it back."""

    @classmethod
    def of(cls, definition: str, model: bytes) -> Aligner:
        """One aligner for each worker process and pair of tokenizers."""
        if (definition, model) not in _aligners:
            _aligners[definition, model] = cls(definition, model)
        return _aligners[definition, model]

    def align(self, texts: list[str | None]) -> Iterator[Aligned | None]:
        """The aligned tokens of each text; None where a tokenizer does not give the text back, or there is none."""
        split = [_stretches(t) if t else [] for t in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > self.KNOWN:
            # The stretches that came first are the common ones.
            self.known = dict(islice(self.known.items(), self.KNOWN // 2))
            new = set().union(*split).difference(self.known)
        # White space at the end of a stretch could join the space of the next one.
        joined = [s for s in new if not s[-1].isspace()]
        for at in range(0, len(joined), self.TOGETHER):
            self._learn(joined[at:at + self.TOGETHER])
        for stretch in new.difference(joined):
            self._learn([stretch])
        for own in split:
            parts = list(map(self.known.__getitem__, own))
            if parts and None not in parts:
                n_a, groups, links = zip(*parts)
                yield Aligned(sum(n_a), "".join(groups)[:-1], b"".join(links))
            else:
                yield None
        for stretch in new:
            if len(stretch) >= self.LONG:
                del self.known[stretch]

    def _learn(self, stretches: list[str]) -> None:
        """Aligns the stretches as one text, or in halves where a tokenizer does not give that back."""
        text = " ".join(stretches)
        whole = b" " + text.encode()
        first = self.first.encode(" " + text, add_special_tokens=False)
        second = self.second.encode(text, return_type="offset_mapping")
        a, b = first.ids, second["ids"]
        if not b"".join(map(self.a.tokens.__getitem__, a)) == b"".join(map(self.b.tokens.__getitem__, b)) == whole:
            if len(stretches) == 1:
                self.known[text] = None
            else:
                self._learn(stretches[::2])
                self._learn(stretches[1::2])
            return
        a, b = np.array(a), np.array(b)
        # Bytes other than the second and later ones of a character start one.
        starts = np.r_[np.flatnonzero(np.frombuffer(whole, np.uint8) & 0xC0 != 0x80), len(whole)]
        ends_a = self.a.ends(a, np.fromiter(map(itemgetter(1), first.offsets), int, len(a)), starts)
        # The sentencepiece model does not count the space in front.
        ends_b = self.b.ends(b, np.fromiter(map(itemgetter(1), second["offsets"]), int, len(b)) + 1, starts)
        # Between two neighbouring ends lies one token of each side, and every overlap is one such piece.
        at_a, at_b = np.zeros((2, len(whole) + 1), bool)
        at_a[ends_a] = at_b[ends_b] = True
        ends, groups = np.flatnonzero(at_a | at_b), np.cumsum(at_a & at_b)
        ended_a, ended_b = np.cumsum(at_a), np.cumsum(at_b)
        links = (a[ended_a[ends - 1]] << 32 | b[ended_b[ends - 1]]).tobytes()
        group_a, group_b = groups[ends_a - 1], groups[ends_b - 1]
        order = np.argsort(np.r_[2 * group_a, 2 * group_b + 1], kind="stable")
        names = np.r_[self.a.names(a, group_a), self.b.names(b, group_b)][order].tolist()
        # What has ended where each stretch ends.
        cuts = starts[np.cumsum([len(s) + 1 for s in stretches])]
        n_a, n_b, n_links = ended_a[cuts], ended_b[cuts], np.searchsorted(ends, cuts, "right")
        from_a = from_name = from_link = 0
        for stretch, to_a, to_name, to_link in zip(stretches, n_a.tolist(), (n_a + n_b).tolist(), (8 * n_links).tolist()):
            self.known[stretch] = to_a - from_a, "".join(names[from_name:to_name]), links[from_link:to_link]
            from_a, from_name, from_link = to_a, to_name, to_link


def _stretches(text: str) -> list[str]:
    """Parts of the text that follow a space each, the one put before the text included."""
    if text[0] != " " and text[-1] != " " and not _OTHER_SPACE.search(text):
        return text.split(" ")
    return [part[1:] for part in _SEAM.split(" " + text)]


def _is_text(token: bytes) -> bool:
    """Whether the token holds whole characters only."""
    try:
        token.decode()
    except UnicodeDecodeError:
        return False
    return True


def align_tokens(docs: DataFrame, byte_level_file: str, sentencepiece_file: str) -> DataFrame:
    """Aligns the tokens of every whole text of (doc_id, text).

    The byte-level tokenizer gets the text behind a space, as the sentencepiece
    model puts one there itself. Returns doc_id, n_a, n_b (tokens), n_groups,
    n_links (pairs of overlapping tokens), n_best, count_sum and groups_sha256. A pair
    of ids counts as often as there are documents that hold it linked: count_sum
    adds this up over the links, and n_best are the links whose count no other pair
    of the first id exceeds. The digest is of all groups as decimal ids, `a1,a2|b1;a3|b2,b3`.

    Null and empty texts, and those that a tokenizer does not give back byte for byte,
    have no tokens: zeros and an empty digest. Rows that repeat a doc_id are separate
    documents. Other columns are ignored.
    """
    ship_package()
    schema = T.StructType([
        docs.schema["doc_id"], T.StructField("row", T.LongType()),
        *(T.StructField(n, T.LongType()) for n in ("n_a", "n_b", "n_groups", "n_links")),
        T.StructField("groups_sha256", T.StringType()),
        T.StructField("pairs", T.ArrayType(T.LongType())), T.StructField("times", T.ArrayType(T.LongType()))])
    aligned = written(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text").mapInArrow(
        _align(Path(byte_level_file).read_text(), Path(sentencepiece_file).read_bytes()), schema), "aligned")
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    # At most as many rows as there are ids of the second tokenizer share a first id.
    best = F.max("docs").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = written(links.groupBy("pair").agg(F.count("*").alias("docs")).withColumn("best", F.col("docs") == best),
                     "pair-counts")
    sums = (links.join(small_side(counts), "pair").groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("times") * F.col("docs")).alias("count_sum")))
    return aligned.drop("pairs", "times").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def _align(definition: str, model: bytes) -> Callable:
    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner.of(definition, model)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                rows = [_row(own) for own in aligner.align(part.column("text").to_pylist())]
                *numbers, digests, pairs, times = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("row"), *(pa.array(n, pa.int64()) for n in numbers),
                     pa.array(digests, pa.string()), pa.array(pairs, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int64()))],
                    ["doc_id", "row", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    return align


def _row(own: Aligned | None) -> tuple:
    if own is None:
        return 0, 0, 0, 0, "", [], []
    links = np.sort(np.frombuffer(own.links, np.int64))
    first = np.flatnonzero(np.diff(links, prepend=-1))
    times = np.diff(first, append=len(links))
    n_groups = own.groups.count("|")
    # Going along both rows of tokens, every link ends a token of one side, or of both where a group ends.
    n_b = len(links) + n_groups - own.n_a
    return own.n_a, n_b, n_groups, len(links), hashlib.sha256(own.groups.encode()).hexdigest(), links[first], times
