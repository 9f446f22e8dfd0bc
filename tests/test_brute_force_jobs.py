"""Jobs with no SQL statement, checked against straightforward pandas
versions on the odd-row extracts (NULLs, repeats, clashing keys)."""

import os

import pandas as pd
import pytest

from innsight import jobs
from innsight.plans.operational import read_operational
from innsight.plans.workspace import loaded


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_identity_clusters_match_union_find(spark, odd):
    guests = pd.read_parquet(os.path.join(odd, "guests.parquet"))
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def link(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    emails = guests.dropna(subset=["email"]).assign(e=lambda d: d.email.str.strip(" ").str.lower())
    for _, grp in emails.groupby("e"):
        codes = sorted(set(grp.guest_code))
        for c in codes[1:]:
            link(codes[0], c)
    for _, grp in guests.dropna(subset=["phone"]).groupby("phone"):
        codes = sorted(set(grp.guest_code))
        for c in codes[1:]:
            link(codes[0], c)
    members = {}
    for code in set(guests.guest_code):
        members.setdefault(find(code), set()).add(code)
    expected = {
        (c, min(ms, key=lambda s: s.encode()), len(ms)) for ms in members.values() if len(ms) >= 2 for c in ms
    }
    got = {tuple(r) for r in jobs.guest_identity_clusters_job(spark, odd).collect()}
    assert got == expected


def _tier(points):
    if points is None or pd.isna(points):
        return "Platinum"
    return "Bronze" if points < 500 else "Silver" if points < 2000 else "Gold" if points < 5000 else "Platinum"


def test_guest_upsert_and_tier_transitions_match_a_direct_merge(spark, odd):
    ws = loaded(spark, odd)
    stored = read_operational(ws.op, "guests").toPandas().set_index("guest_code")
    countries = set(read_operational(ws.op, "countries").toPandas().country_code)
    updates = pd.read_parquet(os.path.join(odd, "guest_updates.parquet"))

    required = ["guest_code", "first_name", "last_name", "email", "loyalty_points", "registered_at"]
    limits = {"guest_code": 20, "first_name": 80, "last_name": 80, "email": 100, "phone": 30, "country_code": 2}
    ok = updates[required].notna().all(axis=1) & (updates.loyalty_points.fillna(0) >= 0)
    for col, n in limits.items():
        ok &= ~(updates[col].str.len() > n).fillna(False)
    latest = updates[ok].groupby("guest_code", sort=False).tail(1).set_index("guest_code")
    latest = latest[latest.country_code.isna() | latest.country_code.isin(countries)]

    accepted = latest
    while True:
        merged = pd.concat([stored.drop(index=accepted.index, errors="ignore"), accepted])
        shared = merged.email.value_counts()
        clashing = accepted[accepted.email.map(shared) > 1]
        if clashing.empty:
            break
        accepted = accepted.drop(index=clashing.index)

    got = jobs.upsert_guest_updates_job(spark, odd).toPandas().set_index("guest_code")
    assert sorted(got.index) == sorted(merged.index)
    assert (got.loc[merged.index, "email"] == merged.email).all()
    assert (got.loc[merged.index, "loyalty_points"] == merged.loyalty_points).all()

    before = {c: _tier(p) for c, p in stored.loyalty_points.items()}
    after = {c: _tier(p) for c, p in merged.loyalty_points.items()}
    expected = {c for c in before if c in after and before[c] != after[c]}
    transitions = {r.guest_code: r for r in jobs.tier_transitions_job(spark, odd).collect()}
    assert set(transitions) == expected
    for code, r in transitions.items():
        assert (r.old_tier, r.new_tier) == (before[code], after[code])
