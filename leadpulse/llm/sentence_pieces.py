"""Encoding to, and decoding from, a sentence-piece vocabulary of merged pieces.

All places where a vocabulary piece occurs are found at once: the distinct new
segments of a batch are joined into one text, its suffixes are sorted, and a binary
search gives each piece its range of suffixes.  The occurrences, sorted by
position, are the edges of a graph over character positions.  Relaxing them from
left to right, in all segments side by side, keeps, for each position, the last piece of the encoding that ends
there: of all pieces ending at a position exactly one continues the encoding that
ends where it begins, namely the one that merging would leave beside it.

Pieces hold the space mark only at their front and no line break, so a text's encoding is
that of its segments: line breaks, and runs of marks with what follows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from leadpulse.llm.tables import read, slices, tokenizer_file

SPACE = "▁"
NONE = float("-inf")
CACHED_SEGMENTS = 400_000  # of those used last, and as many of those before
PART = 2_000_000  # bytes of text, or piece ids, that are worked on at a time
LONGEST_INDEXED = 100_000  # characters of new segments in one suffix index
KNOWN_PAIRS = 1 << 20  # neighbouring pieces of which it is kept whether they stay apart
SIDE_BY_SIDE = 16  # with fewer segments left, places are taken one by one


class PieceCodec:
    """Encoder and decoder for one model file."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        self.byte_id = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        normal = [i for i in ids if i not in special and not model.is_byte(i)]
        self.piece = {i: model.id_to_piece(i) for i in normal}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.piece.values()):
            raise ValueError("pieces that continue past a space or line break are not supported")
        self.score = {self.piece[i]: model.get_score(i) for i in normal}
        self.prefix = SPACE if model.encode("a", out_type=str)[0].startswith(SPACE) else ""
        content = {i: p.replace(SPACE, " ").encode() for i, p in self.piece.items()}
        content |= {i: bytes([b]) for b, i in self.byte_id.items()} | {i: b"" for i in special}
        self.bytes = pa.array([content[i] for i in ids], pa.binary())
        # A piece that merging never produces cannot occur in an encoding.
        self.merges = {i: steps for i, p in self.piece.items() if len((steps := self._merges(p))[-1][1]) == len(p)}
        reached = sorted((self.piece[i], i) for i in self.merges)
        self.sorted_ids = np.array([i for _, i in reached])
        self.lengths = np.array([len(p) for p, _ in reached])
        self.depth = int(self.lengths.max())
        self.low = np.array([p for p, _ in reached])
        self.high = np.array([p + "\U0010ffff" for p, _ in reached])
        self.fits = lru_cache(KNOWN_PAIRS // 4)(self._fits)
        self.pairs = np.full(KNOWN_PAIRS, -1)  # each as left << 32 | right << 1 | whether it fits, in a place that depends on it
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def _merges(self, text: str) -> list[tuple[float, str, str]]:
        """Merge neighbours, best score first and leftmost on ties, until no merge is a piece.

        Gives the score of each next merge (none: minus infinity) with the first and the last part before it.
        """
        parts, score, steps = list(text), self.score, []
        while True:
            best, at = NONE, 0
            for k in range(len(parts) - 1):
                s = score.get(parts[k] + parts[k + 1], NONE)
                if s > best:
                    best, at = s, k
            steps.append((best, parts[0], parts[-1]))
            if best == NONE:
                return steps
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging the text of two pieces leaves just these two: no merge across their border comes first."""
        a, b, i, j = self.merges[left], self.merges[right], 0, 0
        while True:
            (next_a, _, tail), (next_b, head, _) = a[i], b[j]
            across = self.score.get(tail + head, NONE)
            if across > next_a and across >= next_b:
                return False
            if next_a == next_b == NONE:
                return True
            if next_a >= next_b:
                i += 1
            else:
                j += 1

    def _fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``fits`` for arrays of pieces."""
        pairs = left << 32 | right << 1
        slot = (left * 40_503 + right) % KNOWN_PAIRS
        kept = self.pairs[slot]
        new = np.flatnonzero(kept & ~1 != pairs)
        if len(new):
            kept[new] = pairs[new] | np.fromiter(map(self.fits, left[new].tolist(), right[new].tolist()), bool, len(new))
            self.pairs[slot[new]] = kept[new]
        return (kept & 1).astype(bool)

    def _suffixes(self, codes: np.ndarray) -> np.ndarray:
        """Start positions of all suffixes, in the order of their first ``depth`` characters."""
        alphabet, rank = np.unique(codes, return_inverse=True)
        bits = len(alphabet).bit_length()
        rank, width = rank.astype(np.int64) + 1, 1
        while 2 * width * bits < 63:  # as many characters as one number holds
            rank[:-width] = rank[:-width] << width * bits | rank[width:]
            rank[-width:] <<= width * bits
            width *= 2
        while width < self.depth:
            rank = np.unique(rank, return_inverse=True)[1]
            after = np.zeros_like(rank)
            after[:-width] = rank[width:] + 1
            rank = rank * (len(rank) + 2) + after
            width *= 2
        return np.argsort(rank)

    def _edges(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, piece id) of every occurrence of a piece in ``text``, by end."""
        codes = np.frombuffer((text + "\0" * self.depth).encode("utf-32-le"), np.uint32)
        order = self._suffixes(codes)
        windows = np.lib.stride_tricks.sliding_window_view(codes, self.depth)
        order = order[order < len(text)]
        heads = np.ascontiguousarray(windows[order]).view(f"<U{self.depth}").ravel()
        first, last = np.searchsorted(heads, self.low), np.searchsorted(heads, self.high)
        n = last - first
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
        start = order[place]
        end = start + np.repeat(self.lengths, n)
        # Of pieces that end together the longest comes first: most often it is the one that stays.
        by_end = np.sort((end * (self.depth + 1) - np.repeat(self.lengths, n)) << 32 | np.arange(len(end))) & 0xFFFFFFFF
        return start[by_end], end[by_end], np.repeat(self.sorted_ids, n)[by_end]

    def _relax(self, text: str, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each position the piece of the encoding that ends there, and where it starts; -1 if there is none."""
        start, end, piece = self._edges(text)
        last, came = np.full(len(text) + 1, -1), np.full(len(text) + 1, -1)
        first = np.flatnonzero(np.diff(end, prepend=-1))  # the longest piece for each place where pieces end
        stop = np.append(first[1:], len(end))
        depth = end[first] - begins[np.searchsorted(begins, end[first], "right") - 1]
        order = np.argsort(depth, kind="stable")
        sizes = np.bincount(depth)
        wide = int(np.argmax(sizes[1:] < SIDE_BY_SIDE)) if (sizes[1:] < SIDE_BY_SIDE).any() else len(sizes) - 1
        cuts = np.cumsum(sizes[:wide + 1])
        for some in np.split(order[:cuts[-1]], cuts[:-1]):  # places equally far into their segments
            at, until = first[some], stop[some]
            while len(at):
                left, right = last[start[at]], piece[at]
                fits = left < 0  # nothing merges across a character that is in no piece
                fits[~fits] = self._fit(left[~fits], right[~fits])
                found = at[fits]
                last[end[found]], came[end[found]] = piece[found], start[found]
                at, until = at[~fits] + 1, until[~fits]
                at, until = at[at < until], until[at < until]
        ends_with, begun = memoryview(last), memoryview(came)
        for group in np.sort(order[cuts[-1]:]).tolist():
            for a, right in zip(start[first[group]:stop[group]].tolist(), piece[first[group]:stop[group]].tolist(), strict=True):
                if ends_with[a] < 0 or self.fits(ends_with[a], right):
                    b = int(end[first[group]])
                    ends_with[b], begun[b] = right, a
                    break
        return last, came

    def _learn(self, segments: list[str]) -> None:
        """Encode new segments; they are joined by a character that no piece holds."""
        text = ("\0".join(segments) + "\0").replace(" ", SPACE)
        sizes = np.fromiter(map(len, segments), np.int64, len(segments))
        begins = np.cumsum(np.append(0, sizes + 1))
        last, came = self._relax(text, begins)
        before = np.where(came < 0, np.arange(-1, len(text)), came)  # where the piece or lone character begins
        used = np.zeros(len(text) + 1, bool)  # whether a piece or lone character of the encoding ends there
        at, begin = begins[:-1] + sizes, begins[:-1]
        while len(at) >= SIDE_BY_SIDE:  # back from the ends of all segments
            used[at] = True
            at = before[at]
            at, begin = at[at > begin], begin[at > begin]
        steps = memoryview(before)
        for k, b in zip(at.tolist(), begin.tolist(), strict=True):
            while k > b:
                used[k] = True
                k = steps[k]
        place = np.flatnonzero(used)
        lone = came[place] < 0
        # Characters in no piece are spelled in bytes.
        spelled = [text[k - 1].encode() for k in place[lone].tolist()]
        n = np.ones(len(place), np.int64)
        n[lone] = np.fromiter(map(len, spelled), np.int64, len(spelled))
        ids = np.repeat(last[place], n).astype("<i4")
        ids[np.repeat(lone, n)] = [self.byte_id[b] for b in b"".join(spelled)]
        cuts = 4 * np.append(0, np.cumsum(n))[np.searchsorted(place, begins, "right")]
        data, cuts = ids.tobytes(), cuts.tolist()
        self.known.update(zip(segments, map(data.__getitem__, map(slice, cuts, cuts[1:])), strict=True))

    def _ids(self, segments: list[str]) -> list[bytes]:
        """The piece ids of distinct segments, as 32-bit numbers."""
        if len(self.known) > CACHED_SEGMENTS:
            self.known, self.earlier = {}, self.known
        new = [s for s in segments if s not in self.known]
        self.known.update((s, self.earlier[s]) for s in new if s in self.earlier)
        for some in slices([s for s in new if s not in self.earlier], LONGEST_INDEXED):
            self._learn(some)
        return list(map(self.known.__getitem__, segments))

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Piece ids of each text; null and empty texts have none."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.string()), ""), SPACE, " ")
        if self.prefix:
            texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        bounds = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
        joined = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[:bounds[-1]]
        space, line = joined == ord(" "), joined == ord("\n")
        begins = line.copy()
        begins[1:] |= line[:-1] | space[1:] & ~space[:-1]
        begins[bounds[:-1][np.diff(bounds) > 0]] = True
        begins = np.append(np.flatnonzero(begins), len(joined)).astype(np.int32)
        segments = pa.StringArray.from_buffers(len(begins) - 1, pa.py_buffer(begins), pa.py_buffer(joined)).dictionary_encode()
        ids = self._ids(segments.dictionary.to_pylist())
        cuts = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
        ids = pa.ListArray.from_arrays(cuts, np.frombuffer(b"".join(ids), "<i4")).take(segments.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(pa.array(np.searchsorted(begins, bounds))), ids.values)

    def decode_all(self, rows: pa.Array) -> pa.Array:
        """The text of each list of ids; bytes that are not UTF-8 become U+FFFD, and null an empty text."""
        bounds = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(rows), 0).to_numpy()))
        content = self.bytes.take(pa.array(rows.flatten().to_numpy()))  # refuses null ids
        cuts = np.frombuffer(content.buffers()[1], np.int32)[bounds]
        data = np.frombuffer(content.buffers()[2] or b"", np.uint8)
        if self.prefix:
            first = cuts[:-1][np.diff(cuts) > 0]
            first = first[data[first] == ord(" ")]
            data, cuts = np.delete(data, first), (cuts - np.searchsorted(first, cuts)).astype(np.int32)
        texts = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(cuts), pa.py_buffer(data)])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Piece ids of each text."""
        return (ids.values.to_numpy() for ids in self.encode_all(pa.array(texts, pa.string())))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are not UTF-8 become U+FFFD."""
        return self.decode_all(pa.array([ids], pa.list_(pa.int32())))[0].as_py()


@cache
def codec(path: str) -> PieceCodec:
    """One codec for each Python worker."""
    return PieceCodec(path)


def _parts(rows: pa.Array, sizes: pa.Array) -> Iterator[pa.Array]:
    """``rows`` in runs of about ``PART`` bytes or ids, so that work arrays stay small."""
    total = np.cumsum(pc.fill_null(sizes, 0).to_numpy(), dtype=np.int64)
    for a, b in pairwise([0, *(np.flatnonzero(np.diff(total // PART)) + 1).tolist(), len(rows)]):
        yield rows.slice(a, b - a)


def encode(text: Column, model_path: str) -> Column:
    """Piece ids of a text column; null and empty texts have no ids."""

    @F.arrow_udf("array<int>")
    def to_ids(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(map(codec(model_path).encode_all, _parts(texts, pc.binary_length(texts))))

    return to_ids(text)


def decode(ids: Column, model_path: str) -> Column:
    """The text of a column of piece ids; null gives an empty text."""

    @F.arrow_udf("string")
    def to_text(rows: pa.Array) -> pa.Array:
        return pa.concat_arrays(map(codec(model_path).decode_all, _parts(rows, pc.list_value_length(rows))))

    return to_text(ids)


def round_trip(text: Column, model_path: str) -> Column:
    """Struct of ``piece_ids``, as from ``encode``, and ``decoded``, the text that ``decode`` makes of them.

    Spark would encode every text twice for a query that returns both ``encode(text)`` and ``decode(encode(text))``.
    """

    @F.arrow_udf("piece_ids array<int>, decoded string")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        c = codec(model_path)
        for texts in batches:
            for part in _parts(texts, pc.binary_length(texts)):
                ids = c.encode_all(part)
                yield pa.StructArray.from_arrays([ids, c.decode_all(ids)], ["piece_ids", "decoded"])

    return there_and_back(text)


def encoded_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as piece ids, with whether decoding them gives the text back.

    Columns: ``doc_id``, ``piece_ids``, ``n_pieces``, ``restored``.
    """
    path = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    docs = read(spark, base_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    coded = docs.withColumn("coded", round_trip(F.col("text"), path))
    return coded.select("doc_id", "coded.piece_ids", F.size("coded.piece_ids").cast("long").alias("n_pieces"),
                        (F.col("coded.decoded") == F.col("text")).alias("restored"))
