"""Token ids of a corpus in flat binary files of packed blocks.

Ids are packed by patched frame of reference: a block stores its least id and, for
each id, the difference to it in as many bits as most differences need.  The few
larger ones are patched from a list of exceptions.  Each file ends in an index of
where its blocks start and which documents it holds, so a reader can take any run
of ids without unpacking the rest.

A file is, in little-endian integers:

* blocks of up to 4,096 ids: four 32-bit numbers (ids, least id, bits, exceptions), the packed
  bits, the exceptions' places in 16 bits and their differences in 32 bits, and a line feed;
* the start of each block and the number of ids of each document, in 64 bits, and the
  documents' keys as a JSON list of strings;
* four 64-bit numbers: the file's place in the corpus, blocks, documents, and bytes of keys; and a line feed.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.words import use_small_batches

BLOCK = 4096
# The share of a block's ids that its bit width holds; the others are exceptions.
PERCENTILE = 95
# Texts are encoded in pieces of about this many characters, which bounds the memory of a long text.
PIECE_CHARS = 1 << 20
# Distinct words that a Python worker remembers; with more, it starts anew.
REMEMBERED = 1 << 20

_SPACE = re.compile(r"[ \t\n\r]")
_HEAD, _TAIL = np.dtype("<u4"), np.dtype("<u8")


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, *, end_id: int, word_by_word: bool = False,
                      key: str = "doc_id", text: str = "text") -> None:
    """Encode each whole text and write the ids to ``folder``, in the order of ``key``, ``end_id`` after each document.

    ``tokenizer_file`` describes a tokenizer of the tokenizers library; no special
    ids are added, but special tokens spelled out in a text are recognised.
    ``word_by_word`` encodes each distinct word once, which is several times faster.
    Use it only for tokenizers that drop white space, as others give a word another
    id after a space.

    Null texts count as empty, and have the end id alone.  A null key comes first.
    Documents of the same key are ordered by a hash of their text, and repeated
    rows are each written.  An empty table gives no files.  Other columns are not
    written.  Each shuffle partition becomes one file.
    """
    session = docs.sparkSession
    use_small_batches(session)
    vocabulary = session.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file = _encoder(vocabulary.value, word_by_word), _FileWriter()
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1)
            for ids, sizes, first in encoder.encode(texts, end_id):
                file.add(ids, sizes, keys[first:first + len(sizes)])
                yield from file.full_blocks()
        yield from file.finish(TaskContext.get().partitionId())

    rows = docs.select(F.col(key).cast("string").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                       F.col(key).alias("_order"), F.xxhash64(text).alias("_hash"))
    rows = rows.repartitionByRange("_order", "_hash").sortWithinPartitions("_order", "_hash").select("key", "text")
    # A cast from binary to string keeps the bytes as they are, and the text writer writes them so.
    rows.mapInArrow(pack, "part binary").select(F.col("part").cast("string")).write.option("lineSep", "\n").text(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of token files: ``key``, ``start`` (the ids before it), ``n_tokens``, and ``ids``, 32-bit little-endian."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    sizes = files.mapInArrow(_file_sizes, "file bigint, size bigint")
    before = F.sum("size").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))  # one row for each file
    # Broadcast: a file is a shuffle partition, so this has as many rows as the write had partitions.
    sizes = F.broadcast(sizes.select(F.col("file").alias("_file"), F.coalesce(before, F.lit(0)).alias("_before")))
    docs = files.mapInArrow(_read_documents, "file bigint, key string, start bigint, n_tokens bigint, ids binary")
    return docs.join(sizes, F.col("file") == F.col("_file")).select(
        "key", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids")


def pack_block(ids: np.ndarray) -> bytes:
    """Up to BLOCK ids as one packed block, without the line feed."""
    least = int(ids.min())
    above = ids - np.uint32(least)
    width = int(np.percentile(above, PERCENTILE, method="higher")).bit_length()
    patched = np.flatnonzero(above >> np.uint64(width))
    bits = (above[:, None] >> np.arange(width, dtype=np.uint32)).astype(np.uint8) & 1
    return b"".join([np.array([len(ids), least, width, len(patched)], _HEAD).tobytes(),
                     np.packbits(bits, bitorder="little").tobytes(),
                     patched.astype("<u2").tobytes(), above[patched].astype(_HEAD).tobytes()])


def unpack_block(data: memoryview) -> np.ndarray:
    """The ids of the block at the start of ``data``."""
    n, least, width, n_patched = np.frombuffer(data, _HEAD, 4).tolist()
    size = (n * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(data, np.uint8, size, 16), count=n * width, bitorder="little").reshape(n, width)
    # Whole bytes again, four for each id.
    spread = np.zeros((n, 32), np.uint8)
    spread[:, :width] = bits
    ids = np.packbits(spread, bitorder="little").view(_HEAD)
    places = np.frombuffer(data, "<u2", n_patched, 16 + size)
    ids[places] = np.frombuffer(data, _HEAD, n_patched, 16 + size + 2 * n_patched)
    return ids + np.uint32(least)


class TokenFile:
    """One token file in memory: its documents, and any run of its ids."""

    def __init__(self, content: bytes) -> None:
        self.content = memoryview(content)
        end = len(content) - 1 - 4 * 8
        self.number, blocks, docs, key_bytes = np.frombuffer(content, _TAIL, 4, end).tolist()
        self.keys: list[str | None] = json.loads(content[end - key_bytes:end])
        index = np.frombuffer(content, _TAIL, blocks + docs, end - key_bytes - 8 * (blocks + docs)).astype(np.int64)
        self.block_starts, self.sizes = index[:blocks], index[blocks:]

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids from ``first`` up to ``last``, of which only the blocks that hold them are unpacked."""
        blocks = [unpack_block(self.content[start:]) for start in self.block_starts[first // BLOCK:-(-last // BLOCK)]]
        found = np.concatenate([np.zeros(0, _HEAD), *blocks])
        return found[first % BLOCK:first % BLOCK + last - first]


class _FileWriter:
    """Cuts a stream of documents into blocks, and keeps what the index at the end needs."""

    def __init__(self) -> None:
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0
        self.block_starts, self.written = [], 0
        self.sizes: list[np.ndarray] = []
        self.keys: list[str | None] = []

    def add(self, ids: np.ndarray, sizes: np.ndarray, keys: list[str | None]) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.sizes.append(sizes)
        self.keys += keys

    def full_blocks(self, least: int = BLOCK) -> Iterator[pa.RecordBatch]:
        if self.n_waiting < least:
            return
        ids = np.concatenate(self.waiting)
        end = len(ids) if least == 1 else len(ids) // BLOCK * BLOCK
        parts = [pack_block(ids[i:i + BLOCK]) for i in range(0, end, BLOCK)]
        for part in parts:
            self.block_starts.append(self.written)
            self.written += len(part) + 1
        self.waiting, self.n_waiting = [ids[end:]], len(ids) - end
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary())], ["part"])

    def finish(self, number: int) -> Iterator[pa.RecordBatch]:
        if not self.keys:
            return
        yield from self.full_blocks(1)
        sizes, keys = np.concatenate(self.sizes), json.dumps(self.keys).encode()
        tail = np.array([number, len(self.block_starts), len(sizes), len(keys)], _TAIL)
        part = np.array(self.block_starts, _TAIL).tobytes() + sizes.astype(_TAIL).tobytes() + keys + tail.tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.binary())], ["part"])


class _Encoder:
    """Encodes texts, each distinct word once if ``word_by_word``."""

    def __init__(self, vocabulary: str, word_by_word: bool) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task for each core
        from tokenizers import Tokenizer

        self.tokenizer, self.word_by_word = Tokenizer.from_str(vocabulary), word_by_word
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.of_word, self.flat = np.zeros((2, 0), np.int64), np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """The ids of successive texts, each with its end id, the number of ids of each, and the position of the first text."""
        first, n_chars = 0, np.asarray(pc.utf8_length(texts))
        while first < len(texts):
            last = max(first + int(np.searchsorted(np.cumsum(n_chars[first:]), PIECE_CHARS, "right")), first + 1)
            if last == first + 1:
                ids = [self._encode(pa.array([piece]))[0] for piece in self._pieces(texts[first].as_py())]
                ids = np.concatenate([*ids, np.array([end_id], np.uint32)])
                yield ids, np.array([len(ids)]), first
            else:
                ids, sizes = self._encode(texts[first:last])
                yield np.insert(ids, np.cumsum(sizes), np.uint32(end_id)), sizes + 1, first
            first = last

    def _pieces(self, text: str) -> Iterator[str]:
        """A long text cut at white space, if its words may be encoded apart; else the whole text."""
        start = 0
        while start < len(text):
            cut = _SPACE.search(text, start + PIECE_CHARS) if self.word_by_word else None
            end = cut.start() if cut else len(text)
            yield text[start:end]
            start = end

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each has."""
        if not self.word_by_word:
            return self._by_library(texts.to_pylist())
        lists = pc.ascii_split_whitespace(texts)
        words = lists.flatten().dictionary_encode()
        if len(self.known) > REMEMBERED:
            self._forget()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        place = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(place < 0)
        if len(new):
            ids, sizes = self._by_library(distinct[new].tolist())
            of_new = np.stack([len(self.flat) + np.cumsum(sizes) - sizes, sizes])
            place[new] = np.arange(len(self.known), len(self.known) + len(new))
            self.known.update(zip(distinct[new], place[new].tolist()))
            self.of_word, self.flat = np.concatenate([self.of_word, of_new], 1), np.concatenate([self.flat, ids])
        start, size = self.of_word[:, place[np.asarray(words.indices)]]
        ends = np.cumsum(size)
        ids = self.flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)]
        upto = np.concatenate([[0], ends])[np.cumsum(np.asarray(pc.list_value_length(lists)))]
        return ids, np.diff(upto, prepend=0)

    def _by_library(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [encoded.ids for encoded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes


@lru_cache(maxsize=2)
def _encoder(vocabulary: str, word_by_word: bool) -> _Encoder:
    """The encoder that a Python worker keeps from task to task."""
    return _Encoder(vocabulary, word_by_word)


def _file_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        files = [TokenFile(content.as_py()) for content in batch.column(0)]
        yield pa.RecordBatch.from_arrays([pa.array([file.number for file in files], pa.int64()),
                                          pa.array([int(file.sizes.sum()) for file in files], pa.int64())], ["file", "size"])


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each file, in batches of about PIECE_CHARS ids."""
    for batch in batches:
        for content in batch.column(0):
            file = TokenFile(content.as_py())
            ends, first = np.cumsum(file.sizes), 0
            starts = ends - file.sizes
            while first < len(ends):
                last = max(int(np.searchsorted(ends, starts[first] + PIECE_CHARS, "right")), first + 1)
                data = file.ids(int(starts[first]), int(ends[last - 1]))
                cuts = ((np.append(starts[first:last], ends[last - 1]) - starts[first]) * 4).astype(np.int64)
                ids = pa.Array.from_buffers(pa.large_binary(), last - first, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(last - first, file.number)), pa.array(file.keys[first:last], pa.string()),
                     pa.array(starts[first:last]), pa.array(file.sizes[first:last]), ids.cast(pa.binary())],
                    ["file", "key", "start", "n_tokens", "ids"])
                first = last
