"""Properties: decoding agrees with the standard library, results ignore partitioning,
and a repeated upsert changes nothing."""

from __future__ import annotations

from urllib.parse import unquote

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadpulse.functions import last_path_segment, percent_decode, profile_identifier
from leadpulse.operators import engagement as eng
from leadpulse.operators import upsert
from leadpulse.sources import Tables
from tests.conftest import normalized

# Pieces that exercise valid and invalid UTF-8 escapes, stray '%', '+' and slashes.
PIECES = ["%", "%C3", "%A9", "%F0", "%9F", "%9A", "%80", "%28", "%FF", "%2F", "%2B", "%zz", "%4", "+", "a", "é", "/", " "]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=8).map("".join), min_size=1, max_size=200))
def test_percent_decode_matches_unquote(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(percent_decode("s")).collect()]
    assert got == [unquote(t, errors="replace") for t in texts]


def test_identifier_matches_python_rule(spark):
    urls = ["h://x/in/a//", "h://x/in/a/?t=1", "", None, "no-slash", "h://x/in/ren%C3%A9/", "h://x/in/%FF%2Fb"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = [tuple(r) for r in df.select(last_path_segment("u"), profile_identifier("u")).collect()]
    want = [(None, None) if u is None else (u.rstrip("/").split("/")[-1], unquote(u.rstrip("/").split("/")[-1]))
            for u in urls]
    assert got == want


def test_summary_ignores_input_partitioning(spark, sf_small):
    t = Tables(spark, sf_small)
    base = eng.engagement_summary(t.engagements, t.leads).collect()
    shuffled = eng.engagement_summary(t.engagements.repartition(7, F.rand(3)), t.leads.repartition(3)).collect()
    assert normalized(base) == normalized(shuffled)


def test_second_upsert_changes_nothing(spark, sf_small):
    t = Tables(spark, sf_small)
    source = upsert.clean_source(eng.engagement_summary(t.engagements, t.leads))
    once = upsert.merge(t.lead_rows, source)
    twice = upsert.merge(once, source)
    assert normalized(once.drop("updated_on").collect()) == normalized(twice.drop("updated_on").collect())


def test_command_line_lists_the_jobs():
    from leadpulse.__main__ import available_jobs
    jobs = available_jobs()
    for name in ("engagement_summary", "message_summary", "engagement_sync", "identity_resolution", "lead_report"):
        assert name in jobs


# Item pieces with pipes, edge white space of several kinds (tab, no-break and
# ideographic spaces), blanks and non-ASCII text.
ITEM_PIECES = ["|", " | ", "a", "b c", "\t", " ", "　", "é", "", " ", "x y"]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.lists(st.sampled_from(ITEM_PIECES), max_size=10).map("".join)),
                min_size=1, max_size=200))
def test_list_splitting_and_like_counts_match_python(spark, texts):
    from leadpulse.functions import pipe_like_count, split_items
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [(r[0], r[1]) for r in df.select(split_items("s"), pipe_like_count("s")).collect()]
    want = [([p.strip() for p in (t or "").split("|") if p.strip()], 0 if t is None else t.count("|") + 1)
            for t in texts]
    assert got == want


FLOATS = st.one_of(st.none(), st.sampled_from([0.0, 1.5, -2.0, float("nan"), float("inf"), float("-inf")]))


def _bad(v):
    if v is None or v == v and abs(v) != float("inf"):
        return None
    return "nan" if v != v else ("inf" if v > 0 else "-inf")


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(FLOATS, st.one_of(st.none(), st.lists(FLOATS, max_size=5))), min_size=1, max_size=100))
def test_json_safe_and_nan_paths_match_python(spark, rows):
    from leadpulse.functions import bad_path_column, json_safe
    data = [(i, r, w) for i, (r, w) in enumerate(rows)]
    df = spark.createDataFrame(data, "id int, rate double, weekly array<double>")
    cleaned = {r.id: (r.rate, r.weekly) for r in json_safe(df).collect()}
    paths = {r.id: r.p for r in df.select("id", bad_path_column(df).alias("p")).collect()}
    for i, r, w in data:
        clean = lambda v: None if _bad(v) else v
        assert cleaned[i] == (clean(r), None if w is None else [clean(v) for v in w])
        want = None
        if _bad(r):
            want = f"root.rate = {_bad(r)}"
        else:
            for j, v in enumerate(w or []):
                if _bad(v):
                    want = f"root.weekly[{j}] = {_bad(v)}"
                    break
        assert paths[i] == want
