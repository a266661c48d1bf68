"""Credentials in texts, by fixed patterns and a linear-chain conditional random field.

The patterns find credentials that are assigned to a telling name or have a known form.
The random field (Lafferty, McCallum and Pereira, ICML 2001) finds others: it tags each
word as the beginning of a secret, inside one or outside, from the word's shape, its
neighbours and how much of the text looks like code, and decodes the best tags with
the Viterbi algorithm.

It is trained when the job starts, on words of a bounded number of documents among which
random credentials are placed.  With its neighbours known, nearly every word of a text is
better outside a secret whatever tags are beside it; decoding is exact and touches only the
stretches between those.
"""

from __future__ import annotations

import random
import re
import string
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse.llm.tables import read, with_text

# Kinds in the order in which spans that begin together are listed.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
KINDS = [*PATTERNS, "tagged"]
# Every match holds one of these in lower case; the empty text is in all texts.
MARKS = {"assign": ("passw", "secret", "token", "api"), "access": ("akia",), "hex": ("",)}
NAMES = re.compile(r"passw|secret|token|key|credential|auth|bearer|pwd", re.IGNORECASE | re.ASCII)

TRAINING_DOCUMENTS = 500
WINDOWS, WINDOW = 4000, 12
FEATURES = 1 << 12
STEPS, RATE, PENALTY = 150, 0.1, 1e-4
CACHED_WORDS = 300_000
OUTSIDE, BEGIN, INSIDE = range(3)
EDGES = "\"'`,;:.!?()[]{}<>#$%&*"


def _shape(word: str) -> tuple[str, ...]:
    """What a word looks like: its length, kinds of characters and how they change."""
    core = word.strip(EDGES)
    if core.isalpha() and not any(a.islower() and b.isupper() for a, b in zip(core, core[1:], strict=False)):
        return ("plain",)
    kinds = "".join("a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "-" for c in core)
    changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False))
    present = "".join(sorted(set(kinds)))
    length = min(len(core).bit_length(), 8)
    return (f"kinds {present}", f"kinds {present} {length}", f"length {length}", f"changes {min(changes // 3, 6)} {length}",
            f"mixed {'0' in present and ('a' in present or 'A' in present)} {length}",
            f"link {core.startswith(('http', 'www.')) or '@' in core or '/' in core[:2]}")


def _hint(word: str) -> str:
    """What a word says about its neighbours."""
    if NAMES.search(word):
        return "name"
    if word in ("=", ":", "=>", ":="):
        return "equals"
    if len(word) >= 8 and any(c.isdigit() for c in word) and sum(c.isalpha() for c in word) >= 3 and "://" not in word:
        return "random"
    return "plain" if word.isalpha() else "other"


@cache  # there are few different features
def _number(text: str) -> int:
    return zlib.crc32(text.encode("utf-8", "replace")) % FEATURES


def _numbered(shape: tuple[str, ...], hint: str) -> tuple[list[int], list[int], list[int]]:
    """Feature numbers that a word gives itself, the next word and the one before."""
    return [_number(s) for s in shape], [_number(f"after {hint}")], [_number(f"before {hint}")]


def _code_share(words: list[str]) -> int:
    """A feature of the whole text: how many of its words look like code."""
    marks = sum(w in ("=", "{", "}", ";", "=>") or w.endswith((";", "{")) for w in words)
    return _number(f"code {min(3, int(10 * marks / max(1, len(words))))}")


class SecretTagger(dict):
    """The random field: weights of feature by tag, and of tag by next tag.

    As a dictionary it gives for a word the number of its scores in ``scores``: what it adds to
    its own tags, to those of the next word and to those of the word before.
    """

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        super().__init__()
        self.weights, self.moves = weights, moves
        m = moves
        # What the tags beside a word can add at most to a tag other than OUTSIDE, compared with OUTSIDE.
        self.most_moves = (m[:, 1:, None] + m[None, 1:, :] - m[:, :1, None] - m[None, :1, :]).max(axis=(0, 2))
        self.scores = np.zeros((0, 3, 3))
        self.kinds: dict[tuple, int] = {}

    def __missing__(self, word: str) -> int:
        core = word.strip(EDGES)
        if core.isalpha() and core[1:].islower() and not NAMES.search(word):
            kind = ("plain",), "plain" if word.isalpha() else "other"
        else:
            kind = _shape(word), _hint(word)
        if kind not in self.kinds:  # words of one kind have the same scores
            own, after, before = (self.weights[i].sum(axis=0) for i in _numbered(*kind))
            self.scores = np.concatenate([self.scores, [[own, after, before]]])
            self.kinds[kind] = len(self.kinds)
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = self.kinds[kind]
        return self[word]

    def tag(self, text: str) -> list[tuple[int, int]]:
        """(start, end) of each secret, without the punctuation around it."""
        words = text.split()
        if not words:
            return []
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        parts, looks_like_code = self.scores[numbers], any(c in text for c in "={};")
        scores = parts[:, 0] + self.weights[_code_share(words if looks_like_code else [])]
        scores[1:] += parts[:-1, 1]
        scores[:-1] += parts[1:, 2]
        maybe = np.flatnonzero((scores[:, 1:] - scores[:, :1] + self.most_moves > 0).any(axis=1))
        found = []
        for some in np.split(maybe, np.flatnonzero(np.diff(maybe) > 1) + 1):
            if len(some):
                found += [(i, t) for i, t in zip(some.tolist(), self._viterbi(scores[some]), strict=True) if t != OUTSIDE]
        if not found:
            return []
        places = [m.span() for m in re.finditer(r"\S+", text)]
        spans: list[list[int]] = []
        before = -1
        for i, t in found:
            if t == BEGIN or not spans or before != i - 1:
                spans.append(list(places[i]))
            else:
                spans[-1][1] = places[i][1]
            before = i
        trimmed = []
        for a, b in spans:
            core = text[a:b].strip(EDGES)
            if core:
                a += text[a:b].index(core)
                trimmed.append((a, a + len(core)))
        return trimmed

    def _viterbi(self, scores: np.ndarray) -> list[int]:
        """The best tags of a stretch with words outside any secret on both sides."""
        best, back = self.moves[OUTSIDE] + scores[0], []
        for s in scores[1:]:
            ways = best[:, None] + self.moves
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + s
        tags = [int((best + self.moves[:, OUTSIDE]).argmax())]
        for b in reversed(back):
            tags.append(int(b[tags[-1]]))
        return tags[::-1]


def _made_up_secret(rng: random.Random) -> list[str]:
    """A random credential as one word."""
    letters = rng.choice([string.ascii_letters + string.digits, string.hexdigits[:16], string.ascii_uppercase + string.digits,
                          string.ascii_letters + string.digits + "+/_-"])
    value = "".join(rng.choices(letters, k=rng.randint(16, 64)))
    value = rng.choice(["", "", "", "sk-", "ghp_", "xoxb-", "AKIA"]) + value + rng.choice(["", "", "=="])
    quote = rng.choice(["", '"', "'"])
    return [f"{quote}{value}{quote}{rng.choice(['', '', ',', ';'])}"]


def _broken(rng: random.Random, secret: str) -> list[str]:
    """``secret`` broken by blanks or line ends: into equal parts and a rest, as wrapped keys are, or anywhere."""
    if rng.random() < 0.5:
        width = rng.randint(len(secret) // 4 + 1, len(secret) - 4)
        return [secret[i:i + width] for i in range(0, len(secret), width)]
    cut = rng.randint(4, len(secret) - 4)
    return [secret[:cut], secret[cut:]]


def windows(text: str, n: int) -> Iterator[tuple[list[list[int]], list[int]]]:
    """``n`` training windows from one text: feature numbers and tag of each word."""
    rng = random.Random(zlib.crc32(text.encode("utf-8", "replace")))
    text = text.split()
    odd = [i for i, w in enumerate(text) if not w.strip(EDGES).isalpha()]
    for k in range(n):
        # Every other window is about a word that is not plain, so that such words are told from secrets.
        at = rng.choice(odd) - WINDOW // 2 if k % 2 and odd else rng.randrange(len(text))
        words = text[max(0, at):max(0, at) + WINDOW]
        found = {i for i, w in enumerate(words) if any(p.search(w) for name, (p, _, _) in PATTERNS.items() if name != "assign")}
        tags = [BEGIN if i in found else OUTSIDE for i in range(len(words))]
        if k % 8 in (0, 3, 4, 7):
            secret, place = _made_up_secret(rng), rng.randint(0, len(words))
            if k % 8 == 0:
                secret = _broken(rng, secret[0])
            name = rng.choice([[], [], ["key", "="], ["token:"], ["password", "="], ["Authorization:", "Bearer"]])
            words[place:place] = [*name, *secret]
            tags[place:place] = [OUTSIDE] * len(name) + [BEGIN] + [INSIDE] * (len(secret) - 1)
        words = [*words, *["end"] * WINDOW][:WINDOW]
        tags = [*tags, *[OUTSIDE] * WINDOW][:WINDOW]
        marks, code = [_numbered(_shape(w), _hint(w)) for w in words], _code_share(text)
        yield [[*marks[i][0], code, *(marks[i - 1][1] if i else []), *(marks[i + 1][2] if i + 1 < WINDOW else [])]
               for i in range(WINDOW)], tags


def windows_each(texts: int) -> int:
    """How many windows to take from each of so many texts: about ``WINDOWS`` in all, and every sort of them."""
    return 8 * -(-WINDOWS // (8 * max(1, texts)))


def train(texts: list[str]) -> SecretTagger:
    """A tagger trained on windows of ``texts``."""
    texts = [t for t in texts if t.strip()]
    return fit([w for t in texts for w in windows(t, windows_each(len(texts)))])


def fit(examples: list[tuple[list[list[int]], list[int]]]) -> SecretTagger:
    """Fit the random field by gradient ascent on the likelihood of the windows' tags."""
    examples = sorted(examples) or list(windows("plain words of no document at all", WINDOWS))
    features, tags = zip(*examples, strict=True)
    tags = np.array(tags)
    n = len(tags)
    flat = [f for w in features for f in w]
    word = np.repeat(np.arange(n * WINDOW), [len(f) for f in flat])
    number = np.concatenate([np.array(f) for f in flat])
    truth = np.eye(3)[tags]
    steps = np.einsum("nis,nit->st", truth[:, :-1], truth[:, 1:])
    size = FEATURES * 3 + 9
    p, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, STEPS + 1):
        w, moves = p[:-9].reshape(FEATURES, 3), p[-9:].reshape(3, 3)
        score = np.stack([np.bincount(word, w[number, t], n * WINDOW) for t in range(3)], axis=1).reshape(n, WINDOW, 3)
        ahead, behind = np.zeros_like(score), np.zeros_like(score)  # log sums over the tags before and after
        for i in range(1, WINDOW):
            ahead[:, i] = np.logaddexp.reduce((ahead[:, i - 1] + score[:, i - 1])[:, :, None] + moves, axis=1)
            j = WINDOW - 1 - i
            behind[:, j] = np.logaddexp.reduce(moves + (behind[:, j + 1] + score[:, j + 1])[:, None, :], axis=2)
        total = np.logaddexp.reduce((ahead + score + behind)[:, 0], axis=1)[:, None, None]
        miss = (truth - np.exp(ahead + score + behind - total)).reshape(-1, 3)
        pairs = np.exp((ahead + score)[:, :-1, :, None] + moves + (score + behind)[:, 1:, None, :] - total[..., None])
        g = np.concatenate([np.stack([np.bincount(number, miss[word, t], FEATURES) for t in range(3)], axis=1).ravel(),
                            (steps - pairs.sum(axis=(0, 1))).ravel()]) / n - PENALTY * p
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        p += RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return SecretTagger(p[:-9].reshape(FEATURES, 3), p[-9:].reshape(3, 3))


def train_on(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> SecretTagger:
    """A tagger from windows of at most ``documents`` documents, drawn by a hash of their ids.

    Texts stay where they are: only the windows' feature numbers come to the driver, at most
    some ``WINDOWS`` of a fixed length.  Of rows that repeat an id the least text counts.
    """
    filled = docs.where(F.col("doc_id").isNotNull() & F.col("text").rlike(r"\S")).select("doc_id", "text")
    drawn = filled.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents).collect()
    if not drawn:
        return fit([])
    each = windows_each(len(drawn))
    chosen = filled.where(F.col("doc_id").isin([r.doc_id for r in drawn])).groupBy("doc_id").agg(F.min("text").alias("text"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [w for t in b.text for w in windows(t, each)] if len(b) else []
            yield pd.DataFrame({"features": [f for f, _ in found], "tags": [t for _, t in found]})

    rows = chosen.mapInPandas(cut, "features array<array<int>>, tags array<int>").collect()
    return fit([(r.features, r.tags) for r in rows])


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of what the fixed patterns match, in order."""
    spans, lower = [], text.lower()
    for kind, (pattern, group, least) in PATTERNS.items():
        if not any(part in lower for part in MARKS[kind]):
            continue
        spans += [(*m.span(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def with_tagged(base: list[tuple[int, int, str]], tagged: list[tuple[int, int]]) -> list[tuple[int, int, str]]:
    """The patterns' spans and those ``tagged`` ones that reach beyond them, in order."""
    more = []
    for a, b in tagged:
        at = a
        for s, e, _ in base:
            if s <= at < e:
                at = e
        if at < b:
            more.append((a, b, "tagged"))
    return sorted([*base, *more], key=lambda s: (s[0], KINDS.index(s[2])))


def find_secrets(spark: SparkSession, tagger: SecretTagger, text: Column) -> Column:
    """Array of ``start``, ``end`` (exclusive, in code points) and ``kind``; null counts as empty.

    Spans of the random field (kind ``tagged``) that the patterns' spans cover are left out.
    """
    sent = spark.sparkContext.broadcast((tagger.weights, tagger.moves))  # a fixed 100 kB
    own: list[SecretTagger] = []

    def spans(text: str) -> list[tuple[int, int, str]]:
        return with_tagged(pattern_spans(text), own[0].tag(text))

    @F.pandas_udf("array<struct<start:int,end:int,kind:string>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own[:] = [SecretTagger(*sent.value)]
        for texts in batches:
            yield pd.Series([[{"start": a, "end": b, "kind": k} for a, b, k in spans(t or "")] for t in texts], dtype=object)

    return find(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    docs = read(spark, base_dir, "documents")
    found = docs.select("doc_id", find_secrets(spark, train_on(docs), F.col("text")).alias("found"))
    kinds = F.col("found.kind")
    count = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in PATTERNS]
    base = F.filter("found", lambda s: s.kind != "tagged")
    return found.select("doc_id", *count, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mark``; spans that overlap become one."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    state = F.aggregate(spans, start, lambda s, x: F.when(x.end <= s.at, s).otherwise(F.struct(
        F.when(x.start < s.at, s.done).otherwise(F.concat(s.done, F.substring(text, s.at + 1, x.start - s.at), F.lit(mark))).alias("done"),
        x.end.alias("at"))))
    return F.when(F.size(spans) == 0, text).otherwise(F.transform(F.array(state), lambda s: F.concat(
        s.done, F.substring(text, s.at + 1, F.length(text))))[0])


def without_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced by a mark; all rows stay."""
    found = docs.withColumn("__found", find_secrets(spark, train_on(docs), F.col("text")))
    return with_text(found, redacted(F.col("text"), F.col("__found"))).select(docs.columns)
