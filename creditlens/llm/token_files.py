"""Token ids in bit-plane shuffled, compressed chunks.

The format is a Parquet table with one row per chunk of whole documents:

part, chunk   place of the chunk; parts and their chunks follow the order of the documents
start, n_ids  first id, counted from the start of the part, and number of ids
doc_ids, lengths  the documents inside and their numbers of ids
planes        for each block of BLOCK ids in turn four byte planes, the lowest
              bytes of all ids first, each compressed with zstandard

All columns but the last form the index, which reads without the ids.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.llm.words import LOWER
from creditlens.session import ship_package

BLOCK = 1 << 16
CHUNK = 1 << 18
"""Ids after which a chunk ends with the document at hand."""

_encoders: dict[str, WordEncoder] = {}

_SEAM = re.compile(rb"(?=[!-&(-/:-@\[-`{}~])(?:(?<=[a-z])|(?<=\xC3[\x80-\x96\x98-\xB6\xB8-\xBF]))")
"""Between a letter and ASCII punctuation other than an apostrophe."""

_LETTERS = re.compile(rb"(?:[a-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+")
"""Words of Latin letters, accented ones included."""


class WordEncoder:
    """Encodes texts word by word and remembers the words.

    Right for byte-level tokenizers that lower-case, drop white space, and never
    join words across it or letters with the punctuation after them. Words are
    looked up in lower case and without that punctuation, so few are new; those of
    plain letters go straight to the merges. A text that may hold a special token,
    such as <|endoftext|>, is only cut at its white space.

    Once KNOWN words are remembered, they become the older ones, and those older ones
    that haven't been met again are forgotten. So words that recur stay, rare ones go.
    """

    KNOWN = 1 << 17

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(definition)
        self.merges = self.tokenizer.model
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.alphabet = {c: as_bytes(chr(c))[0][0] for c in range(0xC0, 0x100)}
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    @classmethod
    def of(cls, definition: str) -> WordEncoder:
        """One encoder for each worker process and tokenizer."""
        if definition not in _encoders:
            _encoders[definition] = cls(definition)
        return _encoders[definition]

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        for at in range(0, len(texts), 256):
            words = [(text if b"<|" in text else _SEAM.sub(b" ", text.translate(LOWER))).split()
                     for text in texts[at:at + 256]]
            met = set().union(*words)
            new = met.difference(self.known)
            if len(self.known) + len(new) > self.KNOWN:
                self.older, self.known, new = self.known, {}, met
            again = new.intersection(self.older)
            self.known.update((w, self.older[w]) for w in again)
            new -= again
            plain = {w for w in new if w.isalpha() or _LETTERS.fullmatch(w)}
            for word in plain:
                letters = word.decode()
                if not word.isascii():
                    letters = letters.lower().translate(self.alphabet)
                self.known[word] = array("I", [t.id for t in self.merges.tokenize(letters)]).tobytes()
            other = list(new - plain)
            found = self.tokenizer.encode_batch_fast([w.decode() for w in other], add_special_tokens=False)
            self.known.update((w, array("I", e.ids).tobytes()) for w, e in zip(other, found))
            for own in words:
                yield b"".join(map(self.known.__getitem__, own))


def to_planes(ids: bytes) -> list[bytes]:
    """Compressed byte planes of little-endian 32-bit ids, block by block."""
    pack = zstandard.ZstdCompressor(level=3).compress
    values = np.frombuffer(ids, np.uint8).reshape(-1, 4)
    return [pack(np.ascontiguousarray(values[at:at + BLOCK, plane]))
            for at in range(0, len(values), BLOCK) for plane in range(4)]


def from_planes(planes: list[bytes]) -> bytes:
    """The ids that to_planes() was given."""
    unpack = zstandard.ZstdDecompressor().decompress
    columns = [np.frombuffer(unpack(p), np.uint8) for p in planes]
    return b"".join(np.stack(columns[at:at + 4], axis=1).tobytes() for at in range(0, len(columns), 4))


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1,
                 order: tuple[str, ...] = ("doc_id",), ends: str | None = None) -> None:
    """Encodes the whole texts of (doc_id, text) and writes them in ascending order of the columns `order`.

    Every document ends with `end_id`; null and empty texts have no other id. Where
    rows are parts of documents, the column `ends` says which are the last ones, and
    only these get it.
    Nulls come first, rows that are equal in `order` follow each other.
    Other columns are ignored. `path` must not exist.
    """
    ship_package()
    key = docs.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("chunk", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("n_ids", T.LongType()),
        T.StructField("doc_ids", T.ArrayType(key)), T.StructField("lengths", T.ArrayType(T.LongType())),
        T.StructField("planes", T.ArrayType(T.BinaryType()))])
    last = F.lit(True) if ends is None else F.coalesce(ends, F.lit(False))
    (docs.repartitionByRange(*order).sortWithinPartitions(*order, "text").select("doc_id", "text", last.alias("last"))
     .mapInArrow(_chunker(Path(tokenizer_file).read_text(), end_id), schema)
     .write.option("compression", "none").parquet(path))


def _chunker(definition: str, end_id: int) -> Callable:
    end = np.array([end_id], "<u4").tobytes()

    def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = WordEncoder.of(definition), TaskContext.get().partitionId()
        chunk = start = size = 0
        ids: list = []
        texts: list[bytes] = []

        def closed(kind: pa.DataType) -> pa.RecordBatch:
            planes = to_planes(b"".join(texts))
            lengths = [len(t) // 4 for t in texts]
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([chunk], pa.int32()), pa.array([start], pa.int64()),
                 pa.array([size], pa.int64()), pa.array([ids], pa.list_(kind)),
                 pa.array([lengths], pa.list_(pa.int64())), pa.array([planes], pa.list_(pa.binary()))],
                ["part", "chunk", "start", "n_ids", "doc_ids", "lengths", "planes"])

        kind = None
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            whole = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            last = batch.column("last").to_pylist()
            for doc_id, encoded, ends in zip(batch.column("doc_id").to_pylist(), encoder.encode(whole), last):
                ids.append(doc_id)
                texts.append(encoded + end if ends else encoded)
                size += len(texts[-1]) // 4
                if size >= CHUNK:
                    yield closed(kind)
                    chunk, start, size, ids, texts = chunk + 1, start + size, 0, [], []
        if ids:
            yield closed(kind)

    return chunks


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token table: doc_id, start (ids before it), n_tokens and its ids as bytes."""
    return _documents(spark, path, lambda ids: ids, "ids", T.BinaryType())


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """As read_tokens(), with the unsigned CRC-32 of the ids, ids_crc32, in place of the ids."""
    return _documents(spark, path, zlib.crc32, "ids_crc32", T.LongType())


def _documents(spark: SparkSession, path: str, value: Callable, name: str, kind: T.DataType) -> DataFrame:
    ship_package()
    chunks = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (chunks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
             .select("part", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("base")))
    key = chunks.schema["doc_ids"].dataType.elementType
    schema = T.StructType([T.StructField("doc_id", key), T.StructField("start", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField(name, kind)])

    def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                ids = memoryview(from_planes(row.column("planes")[0].as_py()))
                lengths = np.array(row.column("lengths")[0].as_py(), np.int64)
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [row.column("doc_ids").flatten(), pa.array(row.column("start")[0].as_py() + ends - lengths),
                     pa.array(lengths), pa.array([value(ids[4 * (e - n):4 * e]) for e, n in zip(ends, lengths)])],
                    ["doc_id", "start", "n_tokens", name])

    return (chunks.join(F.broadcast(parts), "part")
            .select((F.col("start") + F.col("base")).alias("start"), "doc_ids", "lengths", "planes")
            .mapInArrow(unpacked, schema))
