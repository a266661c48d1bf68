"""Removal of lines that recur across documents, by a log-template tree.

Lines are sorted into a tree of fixed depth, first by their number of words and then by
their leading words, with words that hold digits read as variable fields (He, Zhu, Zheng
and Lyu, "Drain: An Online Log Parsing Approach with Fixed Depth Tree", ICWS 2017).  In a
leaf, a line joins the template it agrees with in most places; where they differ, the
template turns variable.  A template found in several documents is kept in the first of
them and dropped from the others.

Equal lines are put together where they are, and all different ones of a leaf meet in one
task in a fixed order, so the result does not depend on how the documents are dealt out.
Words are compared by 16-bit hashes.  What to drop from a document is gathered before its
text is shuffled.

Passages that recur inside otherwise different lines are then cut out of them, see
:mod:`leadpulse.llm.passages`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse.llm.passages import hashed_words, run_hashes, runs_around, seeds, shared_hashes, without_runs
from leadpulse.llm.tables import read, slices, with_text
from leadpulse.session import ensure_checkpoint_dir

LEAST_WORDS = 5  # lines with fewer words, not counting variable ones, recur by chance and always stay
LEADING_WORDS, LEADING_SHARE = 3, 5  # a leaf's lines agree in the first three words, or a fifth of them if that is more
SIMILARITY = 0.8
VARIABLE_WORD = re.compile(r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+")  # words stand between single spaces
DIGIT = re.compile("[0-9]")
MASK = "<*>"
MASKED = -1 << 15  # stands for a masked word in a line
FIELD = -1 << 16  # stands for a variable field in a template
BETWEEN_WORDS = np.array([chr(c) in " \n" for c in range(34)])
CODED_AT_ONCE = 1_000_000  # characters
FEW_DOCUMENTS = 2_000_000  # ids that may be broadcast, some 100 MB; beyond that all texts are shuffled


def _masked(line: str) -> str:
    return VARIABLE_WORD.sub(MASK, line) if DIGIT.search(line) else line


def _hash(text: str | bytes) -> int:
    """A signed 64-bit hash."""
    h = xxhash.xxh64_intdigest(text if isinstance(text, bytes) else text.encode("utf-8", "replace"))
    return h - (h >> 63 << 64)


def form(line: str) -> int:
    """A hash of the line with its variable words masked."""
    return _hash(_masked(line))


def _coded(lines: list[str]) -> Iterator[np.ndarray]:
    """The 16-bit hashes of each line's words."""
    mask = hashed_words(MASK)[0][0]
    for some in slices(lines, CODED_AT_ONCE):
        hashes, start, _ = hashed_words("\n".join(some), BETWEEN_WORDS)
        codes = np.where(hashes == mask, MASKED, (hashes % np.uint64(65_535)).astype(np.int64) - 32_767)  # else never MASKED
        ends = np.cumsum([len(line) + 1 for line in some])
        yield from np.split(codes.astype(np.int16), np.searchsorted(start, ends[:-1]))


def _forms(docs: DataFrame) -> DataFrame:
    """Forms of lines with at least ``LEAST_WORDS`` words that are not masked, each once for a batch of documents.

    Columns: ``leaf``, ``form``, ``words`` (their hashes), ``first`` and ``last`` document.  Blanks
    that indent a line or stand in a row are no words.
    """

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found: dict[str, list] = {}
            for doc, text in zip(b.doc_id.tolist(), b.text, strict=True):
                for line in text.split("\n"):
                    line = _masked(line)
                    if (known := found.get(line)) is None:
                        found[line] = [doc, doc]
                    elif doc < known[0]:
                        known[0] = doc
                    elif doc > known[1]:
                        known[1] = doc
            out = []
            for (line, (first, last)), words in zip(found.items(), _coded(list(found)), strict=True):
                if np.count_nonzero(words != MASKED) >= LEAST_WORDS:
                    leading = words[:max(LEADING_WORDS, len(words) // LEADING_SHARE)]
                    out.append((_hash(leading.tobytes() + len(words).to_bytes(8)), _hash(line), words.tobytes(), first, last))
            yield pd.DataFrame(out, columns=["leaf", "form", "words", "first", "last"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(each, f"leaf long, form long, words binary, first {kind}, last {kind}")


def parse_leaf(lines: list[np.ndarray]) -> list[int]:
    """For each line of one leaf, the number of the line that began its template.

    Places where both have a masked word count neither for nor against a template.
    """
    templates, begun_by, out = np.zeros((0, 0)), [], []
    for k, line in enumerate(lines):
        same, masked = templates == line if begun_by else np.zeros((1, len(line)), bool), line == MASKED
        agree = same[:, ~masked].sum(axis=1)
        wanted = np.maximum(LEAST_WORDS, SIMILARITY * (len(line) - same[:, masked].sum(axis=1)))
        best = int(np.argmax(agree / wanted))
        if agree[best] >= wanted[best]:
            templates[best, templates[best] != line] = FIELD
        else:
            if len(begun_by) == len(templates):  # make room for as many again
                templates = np.vstack([*([templates] if begun_by else []),
                                       np.full((max(4, len(begun_by)), len(line)), FIELD, np.int32)])
            best = len(begun_by)
            templates[best] = line
            begun_by.append(k)
        out.append(begun_by[best])
    return out


def _recurring(leaf: list[tuple]) -> list[tuple]:
    """(form, first document) of the lines of one leaf whose template several documents have.

    ``leaf`` has (form, words, first, last), sorted by form, perhaps several times for one form.
    """
    forms: dict[int, list] = {}
    for f, words, first, last in leaf:
        known = forms.setdefault(f, [words, first, last])
        known[1:] = min(known[1], first), max(known[2], last)
    template = parse_leaf([np.frombuffer(x[0], np.int16) for x in forms.values()]) if len(forms) > 1 else [0]
    spans: dict[int, tuple] = {}
    for t, (_, first, last) in zip(template, forms.values(), strict=True):
        a, b = spans.get(t, (first, last))
        spans[t] = min(a, first), max(b, last)
    return [(f, spans[t][0]) for f, t in zip(forms, template, strict=True) if spans[t][0] != spans[t][1]]


def _parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``form`` and ``keeps`` of recurring lines, for rows sorted by leaf and form."""
    leaf, held = None, []
    for b in batches:
        out: list[tuple] = []
        for next_leaf, *row in b.itertuples(index=False, name=None):
            if next_leaf != leaf:
                out += _recurring(held) if held else []
                leaf, held = next_leaf, []
            held.append(row)
        yield pd.DataFrame(out, columns=["form", "keeps"])
    yield pd.DataFrame(_recurring(held) if held else [], columns=["form", "keeps"])


def recurring_lines(docs: DataFrame) -> DataFrame:
    """Lines to drop: ``doc_id`` and ``form`` of each line whose template an earlier document has."""
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    # Checkpointed, so that the next join can split a line that very many documents have.
    dropped = (_forms(docs).repartition("leaf").sortWithinPartitions("leaf", "form")
               .mapInPandas(_parsed, f"form long, keeps {kind}").distinct().checkpoint())

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [list({form(line) for line in t.split("\n")}) for t in b.text]
            yield pd.DataFrame({"doc_id": np.repeat(b.doc_id.to_numpy(), [len(f) for f in found]),
                                "form": np.array([f for x in found for f in x], np.int64)})

    return docs.mapInPandas(each, f"doc_id {kind}, form long").join(dropped, "form").where(
        F.col("doc_id") != F.col("keeps")).select("doc_id", "form")


def _without_lines(text: str, forms: np.ndarray | None) -> str:
    if forms is None or not len(forms):
        return text
    drop = set(forms.tolist())
    return "\n".join(line for line in text.split("\n") if form(line) not in drop)


def _gathered(**found: DataFrame) -> DataFrame:
    """For each document the sets of numbers that the given tables (document, number) have for it."""
    names, rows = list(found), []
    for name, df in found.items():
        rows.append(df.toDF("__doc_id", "n").select(
            "__doc_id", *[(F.col("n") if c == name else F.lit(None).cast("long")).alias(c) for c in names]))
    together = rows[0]
    for more in rows[1:]:
        together = together.unionByName(more)
    return together.groupBy("__doc_id").agg(*[F.collect_set(c).alias(c) for c in names])


def _with_facts(docs: DataFrame, facts: DataFrame, rest: bool) -> DataFrame:
    """``docs`` joined with what is known of them; with ``rest``, also those of which nothing is.

    Up to ``FEW_DOCUMENTS`` ids are broadcast, so that only the texts they name are shuffled.
    """
    same = F.col("doc_id") == F.col("__doc_id")
    if facts.count() > FEW_DOCUMENTS:
        return docs.join(facts, same, "left" if rest else "inner")
    ids = F.broadcast(facts.select("__doc_id"))
    named = docs.join(ids, same, "left_semi").join(facts, same)
    return named.unionByName(docs.join(ids, same, "left_anti"), allowMissingColumns=True) if rest else named


def _kept(docs: DataFrame) -> DataFrame:
    """``docs`` with ``__kept``, its text without recurring lines and passages."""
    known = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text")
    lines = recurring_lines(known).checkpoint()
    without = _with_facts(known, _gathered(__lines=lines).checkpoint(), rest=True)
    # Checkpointed, so that the joins can split a passage that very many documents have.
    places = run_hashes(without, lambda text, forms: seeds(_without_lines(text, forms)), "text", "__lines").checkpoint()
    near = places.join(shared_hashes(places).select("hash"), "hash").select("doc_id", "hash").checkpoint()
    also = lines.join(near.select("doc_id").distinct(), "doc_id", "left_semi")
    facts = _gathered(__lines=also, __shared=near).checkpoint()
    runs = run_hashes(_with_facts(known, facts, rest=False), lambda text, forms, shared: runs_around(
        _without_lines(text, forms), shared), "text", "__lines", "__shared").checkpoint()
    again = runs.join(shared_hashes(runs), "hash").where(F.col("doc_id") != F.col("keeps")).select("doc_id", "hash")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, lines: pd.Series, runs: pd.Series) -> pd.Series:
        out = []
        for t, forms, r in zip(texts, lines, runs, strict=True):
            rest = None if t is None else _without_lines(t, forms)
            out.append(rest if rest is None or r is None or not len(r) else without_runs(rest, r))
        return pd.Series(out, dtype=object)

    marked = _with_facts(docs, _gathered(__lines=lines, __runs=again).checkpoint(), rest=True)
    found = F.col("__doc_id").isNotNull()  # only texts that lose something are handed to Python
    return marked.withColumn("__kept", F.when(found, cut(F.when(found, F.col("text")), "__lines", "__runs")).otherwise(F.col("text")))


def without_recurring_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with lines dropped whose template an earlier document (by ``doc_id``) has.

    So are runs of ``passages.RUN`` or more words that an earlier document has, wherever they stand.
    All rows stay, even where no text is left, and other columns are untouched but for
    ``n_chars``.  Lines of fewer than ``LEAST_WORDS`` words stay.  Rows with the same
    ``doc_id`` are one document; null texts and rows without a ``doc_id`` stay as they are.
    """
    return with_text(_kept(docs), F.col("__kept")).select(docs.columns)


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's ``text`` without recurring lines, and its numbers of lines before and after."""
    docs = _kept(read(spark, base_dir, "documents").select("doc_id", "text")).withColumnRenamed("__kept", "kept")
    count = {c: F.when(F.length(c) > 0, F.size(F.split(c, "\n"))).otherwise(0).cast("long") for c in ("text", "kept")}
    return docs.select("doc_id", F.col("kept").alias("text"), count["text"].alias("n_lines"), count["kept"].alias("n_kept"))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """:func:`without_recurring_lines` as a stage of a corpus pipeline."""
    return without_recurring_lines(docs)
