"""From raw documents to token ids, in five stages.

Each stage is a function of ``(spark, docs, folder)``: ``docs`` is what the stage
before it kept, ``folder`` holds the other tables (labels, benchmark). All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm.decontaminate import without_contaminated
from innsight.llm.lines import drop_boilerplate_lines
from innsight.llm.pieces import encode_pieces
from innsight.llm.quality import score_quality
from innsight.llm.queries import GOOD, quality_model
from innsight.llm.simhash import one_of_each_group
from innsight.session import checkpoint_root


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier scores below ``GOOD``."""
    model = quality_model(spark, folder, docs, F.lit(True))
    rows = docs.select(F.struct("*").alias("doc"))
    return score_quality(rows, F.col("doc.text"), model).filter(F.col("score") >= GOOD).select("doc.*")


def drop_source_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that stand in over a twentieth of a source's documents."""
    cleaned = drop_boilerplate_lines(docs, F.col("source"), "text")
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint"))


def keep_one_of_each_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return one_of_each_group(docs, "doc_id", "text", 3, 3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return without_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the SentencePiece ids of each text as ``token_ids``."""
    return encode_pieces(docs, F.col("text"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_source_boilerplate),
    ("near_dedup", keep_one_of_each_copy),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``. Each stage's result is
    written to the shared checkpoint folder and read back by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex[:10]}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
