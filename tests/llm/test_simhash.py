import re
from itertools import combinations

import numpy as np
import xxhash

from pyspark.sql import functions as F

from innsight.llm.simhash import near_duplicate_groups, near_links, simhash, spanning_links


def plain_simhash(text, k=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    grams = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, limit):
    group = {p: p for p in prints}

    def top(x):
        while group[x] != x:
            x = group[x]
        return x

    for a, b in combinations(sorted(prints), 2):
        if bin(a ^ b).count("1") <= limit:
            group[top(b)] = top(a)
    return {frozenset(q for q in prints if top(q) == top(p)) for p in prints}


def test_fingerprint_matches_a_plain_computation():
    for text in ["", "  \t\n", "One", "one TWO", "É é  Straße x y z", "a b c d e f g a b c a b c", "\x1fq w"]:
        assert simhash(text.encode(), 3) & (1 << 64) - 1 == plain_simhash(text)


def near_values(seed, n):
    rng = np.random.default_rng(seed)
    base = rng.integers(0, 1 << 63, n // 4)
    out = {int(x) for x in base}
    while len(out) < n:
        x = int(rng.choice(base))
        for bit in rng.integers(0, 64, rng.integers(1, 6)):
            x ^= 1 << int(bit)
        out.add(x)
    return sorted(out)


def test_bit_sliced_comparison_joins_what_all_pairs_join():
    for limit in (0, 1, 2, 3, 5):
        values = near_values(limit, 300)
        a, b = spanning_links(np.zeros(len(values), np.int64), np.array(values, np.uint64), limit)
        group = {v: {v} for v in values}
        for x, y in zip(a.tolist(), b.tolist(), strict=True):
            merged = group[x] | group[y]
            group |= dict.fromkeys(merged, merged)
        assert {frozenset(g) for g in group.values()} == plain_groups(values, limit)


def test_links_found_through_keys_and_chunks_are_complete(spark):
    values = near_values(7, 400)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    for chunk in (8, 4096):
        group = {v: {v} for v in values}
        for x, y in near_links(frame, 3, chunk).collect():
            merged = group[x & (1 << 64) - 1] | group[y & (1 << 64) - 1]
            group |= dict.fromkeys(merged, merged)
        assert {frozenset(g) for g in group.values()} == plain_groups(values, 3)


def test_groups_of_odd_rows(spark):
    long_text = " ".join(f"w{i}" for i in range(70_000))
    rows = [
        (5, "Alpha beta gamma delta", 1), (3, "alpha  BETA\tgamma delta", 1), (3, "alpha beta gamma delta", 1),
        (9, None, None), (8, "", 2), (None, "alpha beta gamma delta", 1), (7, "other words stand here", 1),
        (2, long_text, 0), (4, long_text + " end", 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component_id int")
    got = sorted(near_duplicate_groups(docs).select("doc_id", "component_id").collect(), key=str)
    assert got == sorted([(5, 3), (3, 3), (3, 3), (9, 8), (8, 8), (None, 3), (7, 7), (2, 2), (4, 2)], key=str)
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_spark_can_split_a_text_that_is_stored_very_often(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "30k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        text = F.when(F.col("id") % 3 == 0, "one text that is stored very often").otherwise(F.sha2(F.col("id").cast("string"), 256))
        docs = spark.range(60_000).repartition(8).select(F.col("id").alias("doc_id"), text.alias("text"))
        groups = near_duplicate_groups(docs)
        assert sum(r["component_id"] == 0 for r in groups.collect()) == 20_000
        assert "skew=true" in groups._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
