"""Connected components and identity resolution against a Python union-find."""

from __future__ import annotations

import random
from urllib.parse import unquote

from leadpulse.operators.graph import connected_components
from leadpulse.plans import identity


class UnionFind:
    def __init__(self):
        self.parent = {}

    def add(self, x):
        self.parent.setdefault(x, x)

    def find(self, x):
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        self.add(a)
        self.add(b)
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def _components_by_uf(nodes, edges):
    uf = UnionFind()
    for n in nodes:
        uf.add(n)
    for a, b in edges:
        uf.union(a, b)
    groups = {}
    for n in uf.parent:
        groups.setdefault(uf.find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_random_graphs_match_union_find(spark):
    rng = random.Random(7)
    nodes = list(range(300))
    # A long chain (worst case for label propagation) plus random edges and isolated nodes.
    edges = [(i, i + 1) for i in range(0, 120)]
    edges += [(rng.randrange(150, 300), rng.randrange(150, 300)) for _ in range(90)]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"),
        spark.createDataFrame(edges, "src long, dst long"),
    ).collect()
    want = _components_by_uf(nodes, edges)
    assert {r.node: r.component for r in got} == want


def _ident(url):
    if url is None:
        return None
    return unquote(url.rstrip("/").split("/")[-1])


def test_identity_resolution_matches_brute_force(spark, sf_small):
    t = {n: spark.read.parquet(f"{sf_small}/{n}.parquet").collect()
         for n in ("engagements", "leads", "crm_leads", "inbox_messages")}
    profiles = set()
    profiles |= {_ident(r.profileUrl) for r in t["engagements"]}
    profiles |= {unquote(r.linkedinProfileSlug) for r in t["leads"] if r.linkedinProfileSlug is not None}
    profiles |= {_ident(r.linkedin_url) for r in t["crm_leads"]}
    for r in t["inbox_messages"]:
        profiles.add(_ident(r.sender_profile_url))
        for u in (r.recipient_profile_urls.split(",") if r.recipient_profile_urls is not None else []):
            profiles.add(_ident(u))
    profiles.discard(None)
    # First non-null full name per engaged person, in (source rank, seq) order.
    rank = {"company": 0, "personal": 1}
    full = {}
    for r in sorted(t["engagements"], key=lambda r: (rank.get(r.source, 2), r.seq)):
        k = _ident(r.profileUrl)
        if k is not None and r.fullName is not None and k not in full:
            full[k] = r.fullName
    nodes = [(0, p, 0) for p in profiles] + [(1, "", r.id) for r in t["crm_leads"]]
    edges = []
    for r in t["crm_leads"]:
        if _ident(r.linkedin_url) is not None:
            edges.append(((1, "", r.id), (0, _ident(r.linkedin_url), 0)))
        if r.name is not None:
            edges += [((1, "", r.id), (0, k, 0)) for k, n in full.items() if n == r.name]
    # Python orders str by code point, which is Spark's binary UTF-8 order.
    comp = _components_by_uf(nodes, edges)
    want = {}
    for n, c in comp.items():
        kind = "profile" if n[0] == 0 else "crm"
        key = n[1] if n[0] == 0 else str(n[2])
        want[(kind, key)] = c[1] if c[0] == 0 else f"crm:{c[2]}"
    got = {(r.node_kind, r.node_key): r.person_key for r in identity.identity_resolution(spark, sf_small).collect()}
    assert got == want
