"""Packing of tokenized documents into fixed training windows.

Documents arrive in any order and are placed at once, by the sum-of-squares
rule for online bin packing (Csirik, Johnson, Kenyon, Orlin, Shor and Weber,
"On the Sum-of-Squares Algorithm for Bin Packing", J. ACM 2006): let N(h) be
the number of open windows filled to level h; a document goes to the level for
which the sum of all N(h)^2 afterwards is least.  This keeps the levels varied,
so that a later document nearly always finds a window it fills exactly.

Every task packs the rows of its own partition, so nothing is shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadpulse.llm.tables import read, slices, tokenizer_file

WINDOW = 4096
END_ID = 2
ID_BYTES = 4  # ids are stored as little-endian unsigned 32-bit numbers

# str.split() also cuts at these, which the vocabulary keeps as symbols.
KEPT_SEPARATORS = "\x1c\x1d\x1e\x1f"
PLAIN_WORD = re.compile(r"([A-Za-zß-öø-ÿ]+)([.,]?)")
CACHED_WORDS = 1_000_000


def _words(text: str) -> list[str]:
    if any(c in text for c in KEPT_SEPARATORS):
        return re.split(r"[ \t\n\r]+", text)
    return text.split()


class WordIds:
    """Token ids of whole texts, with the ids of each distinct word remembered.

    The vocabulary drops white space and never merges across it, so a text's ids
    are those of its words in order.  At most ``CACHED_WORDS`` words are kept.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocab = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self.ends_word[[i for t, i in vocab.items() if t.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def _learn(self, words: set[str]) -> None:
        """Plain words are encoded together and cut at their end-of-word tokens."""
        plain, split = set(), {}
        for w in words:
            if m := PLAIN_WORD.fullmatch(w):
                split[w] = m.groups()
                plain.add(m[1])
            else:
                self.known[w] = self._encode(w).tobytes()
        plain = [w for w in plain if w not in self.known]
        ascii_words = [w for w in plain if w.isascii()]
        model = self.tokenizer.model
        for w in ascii_words:
            self.known[w] = np.array([t.id for t in model.tokenize(w.lower())], dtype="<u4").tobytes()
        others = [w for w in plain if not w.isascii()]
        for k in range(0, len(others), 2000):
            part = others[k:k + 2000]
            ids = self._encode(" ".join(part))
            ends = (ID_BYTES * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
            data = ids.tobytes()
            for w, lo, hi in zip(part, [0, *ends], ends, strict=False):
                self.known[w] = data[lo:hi]
        marks = {m: self._encode(m).tobytes() if m else b"" for m in ("", ".", ",")}
        for w, (letters, mark) in split.items():
            if mark:
                self.known[w] = self.known[letters] + marks[mark]

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        words = [_words(t) for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        if new := set().union(*words).difference(self.known):
            self._learn(new)
        for ws in words:
            yield b"".join(map(self.known.__getitem__, ws))


@cache
def word_ids(path: str) -> WordIds:
    """One encoder for each Python worker."""
    return WordIds(path)


class Packer:
    """Windows of ``size`` ids under construction; pieces are (document, start, ids, document's ids)."""

    def __init__(self, size: int):
        self.size = size
        self.count = np.zeros(size + 1, np.int64)  # open windows by level
        self.open: dict[int, list[list]] = defaultdict(list)

    def add(self, doc, ids: bytes) -> Iterator[list]:
        """Place one document and yield the windows this fills."""
        total, full = len(ids) // ID_BYTES, self.size * ID_BYTES
        whole = len(ids) // full * full
        for lo in range(0, whole, full):
            yield [(doc, lo // ID_BYTES, ids[lo:lo + full], total)]
        rest = total - whole // ID_BYTES
        if not rest:
            return
        level = self._best_level(rest)
        window = self.open[level].pop() if level else []
        window.append((doc, whole // ID_BYTES, ids[whole:], total))
        self.count[level] -= level > 0
        if level + rest == self.size:
            yield window
        else:
            self.open[level + rest].append(window)
            self.count[level + rest] += 1

    def _best_level(self, rest: int) -> int:
        """The level to place ``rest`` ids on; 0 opens a window.  Ties go to the fullest."""
        top = self.size - rest
        n = self.count
        change = 2 * (n[rest:] - n[:top + 1]) + 2
        change[n[:top + 1] == 0] = np.iinfo(np.int64).max
        change[0] = 2 * n[rest] + 1
        if rest == self.size:
            change[0] = 0
        elif top and n[top]:
            change[top] = 1 - 2 * n[top]  # a full window is no longer open
        return int(top - np.argmin(change[::-1]))

    def finish(self) -> Iterator[list]:
        """Close what is open: the emptiest windows fill up the fullest ones.

        What remains is less than one window.  It is cut into lengths that are
        powers of two, which need no padding.
        """
        windows = [w for level in sorted(self.open, reverse=True) for w in self.open[level]]
        pieces = [p for w in windows for p in w]
        self.open.clear()
        self.count[:] = 0
        left = sum(len(p[2]) for p in pieces) // ID_BYTES
        pieces.reverse()
        while left:
            want = self.size if left >= self.size else 1 << (left.bit_length() - 1)
            left -= want
            window = []
            while want:
                doc, start, ids, total = pieces.pop()
                if len(ids) > want * ID_BYTES:
                    pieces.append((doc, start + want, ids[want * ID_BYTES:], total))
                    ids = ids[:want * ID_BYTES]
                want -= len(ids) // ID_BYTES
                window.append((doc, start, ids, total))
            yield window


def _batch(windows: list[list], first: int, doc_type: pa.DataType) -> pa.RecordBatch:
    rows = []
    for k, window in enumerate(windows):
        offset = 0
        for doc, start, ids, total in window:
            rows.append((doc, start, len(ids) // ID_BYTES, total, first + k, offset, ids))
            offset += len(ids) // ID_BYTES
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    types = [doc_type, *[pa.int64()] * 5, pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def pack(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A document
    is its token ids followed by ``end_id``, so an empty or null text is one id.
    Repeated rows and rows without a ``doc_id`` are documents of their own.

    Columns: ``doc_id``; ``start`` (ids of the document before this piece),
    ``length``, ``doc_tokens`` (ids of the whole document), ``sequence_id``,
    ``offset`` (place in the sequence) and ``ids`` (little-endian unsigned 32-bit).
    ``window`` must be a power of two; sequences are full windows but for the last
    few of a task, whose lengths are smaller powers of two.
    """
    if window < 1 or window & (window - 1):
        raise ValueError("window must be a power of two")
    doc_type = docs.schema["doc_id"].dataType
    end = np.array([end_id], dtype="<u4").tobytes()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = word_ids(tokenizer_path), Packer(window)
        first, done, arrow_type = TaskContext.get().partitionId() << 33, [], pa.int64()
        for b in batches:
            arrow_type = b.schema.field("doc_id").type
            doc_ids = iter(b.column("doc_id").to_pylist())
            for texts in slices(b.column("text").to_pylist(), 1_000_000):
                for ids in encode(texts):
                    done += packer.add(next(doc_ids), ids + end)
                if done:
                    yield _batch(done, first, arrow_type)
                    first, done = first + len(done), []
        if done := list(packer.finish()):
            yield _batch(done, first, arrow_type)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        work, f"doc_id {doc_type.simpleString()}, start long, length long, doc_tokens long, "
              "sequence_id long, offset long, ids binary")


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into windows of 4096 ids, one row per piece with a checksum of its ids."""
    pieces = pack(read(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """:func:`pack` as the last stage of a corpus pipeline."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"))
