import os
import random

import numpy as np
import pytest

from innsight.llm.packing import best_fit, pack_documents, unpack_documents

END = 50256


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def plain_best_fit(sizes, length):
    rows = []
    for size in sorted(sizes, reverse=True):
        room = min((r for r in rows if r[0] >= size), key=lambda r: r[0], default=None)
        if room is None:
            rows.append(room := [length, []])
        room[0] -= size
        room[1].append(size)
    return sorted(sorted(r[1]) for r in rows)


def test_best_fit_matches_a_plain_search():
    rng = random.Random(2)
    for length in (1, 7, 64, 100):
        sizes = [rng.randint(1, length) for _ in range(300)]
        rows = best_fit(sizes, length)
        assert sorted(i for r in rows for i in r) == list(range(300))
        assert [sum(sizes[i] for i in r) <= length for r in rows].count(False) == 0
        assert sum(map(len, plain_best_fit(sizes, length))) == 300
        assert len(rows) == len(plain_best_fit(sizes, length))


def test_documents_come_back_from_packed_rows(spark, data_root, ranks):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("doc_id", "text")
    odd = [(-1, ""), (-2, "a \n b  c\n\n  d  e é  f\t g"), (-3, "漢字 🙂 é" * 20_000), (-4, " "), (-5, "it's  we'll   go")]
    docs = docs.union(spark.createDataFrame(odd, "doc_id bigint, text string"))
    packed = pack_documents(docs, "doc_id", "text", ranks, END, 512, 50_000)
    back = {r["doc_id"]: r["text"] for r in unpack_documents(packed, ranks, END).collect()}
    assert back == {r["doc_id"]: r["text"] for r in docs.collect()}
    for row in packed.limit(50).collect():
        ids, ends = np.frombuffer(row["ids"], np.uint16), row["segment_ends"]
        assert len(ids) == 512 and row["position_resets"] == [0, *ends[:-1]] and (ids[ends[-1] :] == END).all()


def test_ids_equal_whole_text_encoding(data_root, ranks):
    import pyarrow as pa

    from innsight.llm.packing import encode_batch, load_encoding

    with open(ranks, "rb") as file:
        encoding = load_encoding(file.read())
    rng = random.Random(4)
    texts = ["".join(rng.choice("ab é1'.,s\n \t 　\u0085漢 ") for _ in range(200)) for _ in range(200)]
    ids, bounds = encode_batch(encoding, pa.array(texts), END)
    for i, t in enumerate(texts):
        assert ids[bounds[i] : bounds[i + 1]].tolist() == [*encoding.encode_ordinary(t), END]


def test_null_texts_and_ids(spark, ranks):
    docs = spark.createDataFrame([(1, None, 0), (None, "x", 0), (1, None, 0)], "doc_id bigint, text string, ids int")
    rows = pack_documents(docs, "doc_id", "text", ranks, END, 16).collect()
    assert sorted((d for r in rows for d in r["doc_ids"]), key=str) == [1, 1, None]
    assert pack_documents(docs.limit(0), "doc_id", "text", ranks, END).count() == 0
