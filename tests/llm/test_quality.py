import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from innsight.llm.quality import BUCKETS, WIDTH, _buckets, _fixed_vectors, context_sums, fit, score_quality, train_quality
from innsight.llm.queries import document_quality


def test_context_sums_match_a_plain_count():
    places, signs = _fixed_vectors()
    texts = pa.array(["a b, c A", "", "b", "a a a"])
    words, rows = _buckets(texts)
    want = np.zeros((BUCKETS, WIDTH))
    for a, b in zip(rows, rows[1:], strict=False):
        for i in range(a, b):
            for j in range(max(a, i - 2), min(b, i + 3)):
                if i != j:
                    np.add.at(want[words[i]], places[words[j]], signs[words[j]])
    assert (context_sums(texts, places, signs) == want).all()
    assert len(words) == 9 and words[0] != words[4]


def test_network_learns_what_no_line_separates():
    rng = np.random.default_rng(0)
    x = rng.uniform(-1, 1, (1500, 2))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    net = fit(x[:1000], y[:1000])
    assert ((net.score(x[1000:]) > 0.5) == (y[1000:] > 0)).mean() > 0.93


def test_odd_rows(spark):
    rng = random.Random(2)
    good = [" ".join(rng.choice(["the", "cat", "sat", "on", "a", "mat"]) for _ in range(20)) for _ in range(60)]
    bad = [g.upper().replace(" ", "!! ") for g in good]
    rows = [(i, t, i % 2) for i, t in enumerate(x for pair in zip(bad, good, strict=True) for x in pair)]
    rows += [(None, good[0], None), (500, None, 1), (501, "", None), (502, "the cat sat " * 50_000, None), (502, "MAT!! A!! ON!! " * 9, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score int")
    model = train_quality(docs, docs, "text", "score", F.xxhash64("doc_id"))
    got = score_quality(docs, F.col("text"), model).collect()
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got)
    assert all((r["score"] > 0.5) == (r["doc_id"] % 2 == 1) for r in got if r["doc_id"] is not None and r["doc_id"] < 120)
    unlabelled = train_quality(docs.limit(0), docs.limit(0), "text", "score", F.xxhash64("doc_id"))
    assert {r["score"] for r in score_quality(docs, F.col("text"), unlabelled).collect()} == {0.5}
    assert score_quality(docs.limit(0), F.col("text"), model).count() == 0


def test_held_out_quality(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    scored = document_quality(spark, folder).filter("held_out").join(labels, "doc_id").toPandas()
    right = scored["predicted"] == scored["quality"]
    assert len(scored) > 400
    assert right[scored["quality"] == 1].mean() > 0.97 and right[scored["quality"] == 0].mean() > 0.8
