import os
import random

import pyarrow as pa
import pyarrow.compute as pc
import pytest
import sentencepiece
from pyspark.sql import functions as F

from innsight.llm.pieces import Pieces, _parts, decode_pieces, encode_pieces

ODD = ["", " ", "  two  blanks ", "a\nb\tc", "é é ﬁ", "x\x00y", "漢字かな 🙂🙃", "Zz" * 700, "ab" * 150 + " c" * 90, "it's 100% (ok)...", "　x", "ё" * 5]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_library(model, data_root, spark):
    with open(model, "rb") as file:
        ours = Pieces(file.read())
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    rng = random.Random(5)
    mixed = ["".join(rng.choice("aabctheé \n 12漢") for _ in range(rng.randrange(400))) for _ in range(60)]
    texts = [r[0] for r in docs.select("text").collect()] + ODD + mixed
    ids = ours.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert ours.decode(ids).to_pylist() == texts


def test_odd_rows_round_trip(spark, model):
    texts = [None, *ODD, "a ▁ mark", "repeat", "repeat", "word " * 50_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, token_ids string")
    coded = encode_pieces(docs, F.col("text"), model)
    back = decode_pieces(coded.withColumnRenamed("text", "was"), F.col("token_ids"), model)
    rows = back.collect()
    assert len(rows) == len(texts) and all(r["was"] == r["text"] for r in rows)
    assert encode_pieces(docs.limit(0), F.col("text"), model).count() == 0


def test_rows_are_cut_into_runs_of_bounded_size():
    ids = pa.array([[1] * 6, None, [], [2] * 30, [3] * 4, [4] * 7, None], pa.list_(pa.int32()))
    parts = _parts(ids, pc.list_value_length(ids), 10)
    assert [row for part in parts for row in part.to_pylist()] == ids.to_pylist()
    assert max(sum(len(row or []) for row in part.to_pylist()) for part in parts if len(part) > 1) <= 20
    assert [len(part) for part in _parts(ids.slice(0, 0), pa.array([], pa.int32()), 10)] == [0]
