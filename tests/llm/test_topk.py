import math
import random

from pyspark.sql import functions as F

from innsight.llm.topk import top_k


def plain(rows, k):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if i is not None and v and None not in v and all(map(math.isfinite, v))}
    out = set()
    for q in (i for i in whole if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=False)), i) for i, v in whole.items() if i != q)
        out |= {(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)}
    return out


def test_results_equal_brute_force_with_ties_and_odd_vectors(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, rng.random()]) for _ in range(6)]) for i in range(300)]
    rows += [(300, None), (305, [1.0, None]), (310, [float("nan")] * 6), (315, [float("inf")] * 6), (None, [1.0] * 6), (320, [0.5]), rows[10]]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").withColumn("score", F.lit("x"))
    for group in (50, 8192):
        got = top_k(frame, F.col("vec_id") % 5 == 0, 5, group=group)
        assert {tuple(r) for r in got.collect()} == plain(rows, 5)


def test_few_or_no_rows(spark):
    frame = spark.createDataFrame([(5, [1.0]), (6, [2.0])], "vec_id bigint, embedding array<float>")
    assert [tuple(r) for r in top_k(frame, F.col("vec_id") % 5 == 0, 5).collect()] == [(5, 1, 6, 256 * 512)]
    assert top_k(frame.limit(0), F.lit(True), 5).count() == 0
    huge = spark.createDataFrame([(5, [3e7]), (6, [2e7]), (7, [2e7 + 1])], "vec_id bigint, embedding array<double>")
    assert [r["vec_id"] for r in top_k(huge, F.col("vec_id") == 5, 2).orderBy("rank").collect()] == [7, 6]
