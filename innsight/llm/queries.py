"""Corpus jobs over a folder of tables, one function of ``(spark, folder)`` each.

Every job runs an operator of this package over a whole table and reduces its
output to the columns a report or a check needs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm.decontaminate import contaminated
from innsight.llm.language import identify_language, language_samples
from innsight.llm.lines import drop_boilerplate_lines, page_text
from innsight.llm.manifest import audit_rows
from innsight.llm.packing import pack_documents
from innsight.llm.personal import KINDS, personal_data
from innsight.llm.pieces import decode_pieces, encode_pieces
from innsight.llm.quality import QualityModel, score_quality, train_quality
from innsight.llm.repeats import remove_repeats
from innsight.llm.runs import periodic_runs
from innsight.llm.simhash import near_duplicate_groups
from innsight.llm.topk import top_k

GOOD = 0.3
"""Least quality score of a document worth keeping."""


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(doc_id: str, folds: int) -> Column:
    """A document's fold, fixed by its id: ``crc32`` of the id as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; fold 1 of 3 is never learned from."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(_fold("doc_id", 3) == 1, F.lit(False))
    samples = language_samples(docs.filter(~held_out), "text", "lang", F.xxhash64("doc_id"))
    found = identify_language(docs, "doc_id", "text", samples)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, up to 3 differing bits."""
    groups = near_duplicate_groups(_table(spark, folder, "documents"), "doc_id", "text", 3, 3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest other vectors of every vector whose id is divisible by 50."""
    return top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every web page without the lines that its site repeats on more
    than a twentieth of its pages."""
    pages = _table(spark, folder, "pages").select("page_id", F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"), page_text("html").alias("text"))
    return drop_boilerplate_lines(pages, F.col("host"), "text")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    model = _tokenizer("piece_bpe_32k.model")
    coded = encode_pieces(_table(spark, folder, "documents").select("doc_id", "text"), F.col("text"), model)
    back = decode_pieces(coded.withColumnRenamed("text", "was"), F.col("token_ids"), model)
    return back.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), F.col("text").eqNullSafe(F.col("was")).alias("round_trip"))


def packed_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids in packed rows of 2,048."""
    docs = _table(spark, folder, "documents")
    return pack_documents(docs, "doc_id", "text", _tokenizer("byte_bpe_50k.tiktoken"), 50256)


def quality_model(spark: SparkSession, folder: str, docs: DataFrame, usable: Column) -> QualityModel:
    """Quality model with word vectors from ``docs``, fitted on those of them that
    the folder's labels cover and for which ``usable`` holds."""
    labels = _table(spark, folder, "labels").select("doc_id", "quality").filter("quality IS NOT NULL")
    labelled = docs.select("doc_id", "text").filter(usable).join(labels, "doc_id")
    return train_quality(docs, labelled, "text", "quality", F.xxhash64("doc_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; fold 0 of 5 is never learned from."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(_fold("doc_id", 5) == 0, F.lit(False))
    scored = score_quality(docs.select("doc_id", "text"), F.col("text"), quality_model(spark, folder, docs, ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def documents_with_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and its place."""
    return contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings of 100 bytes that
    already stand earlier in the corpus."""
    found = remove_repeats(_table(spark, folder, "documents"), "doc_id", "text", 100)
    removed = F.col("n_bytes") - F.octet_length("kept")
    return found.select("doc_id", "n_bytes", removed.cast("bigint").alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_proofs(docs: DataFrame) -> DataFrame:
    """Merkle proof of every document of ``docs``, one tree per language, and whether
    its ``received_text`` still gives the root. Proofs are reduced to their digests."""
    own = ["doc_id", "source", "lang", "n_chars"]
    stored, received = ([F.col(c) for c in [*own, text]] for text in ("text", "received_text"))
    proven = audit_rows(docs, "doc_id", "lang", stored, received)
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root", "verified")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and digest of the spans that fit strict
    patterns, and the places of all spans found."""
    found = personal_data(_table(spark, folder, "documents"), "doc_id", "text")
    strict = F.filter("spans", lambda s: s["strict"])

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, KINDS), F.sha2(places(strict), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))


def document_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in every document of ``docs``: their number, the one that
    repeats most often, and digests of all runs and of the text without repetitions."""
    found = periodic_runs(docs, "doc_id", "text")
    repeats = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("repeats"), r["start"], r["period"], r["length"]))
    most = F.get(F.array_sort(repeats), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = found.withColumn("most", most)
    return best.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        *[F.col(f"most.{c}").alias(c) for c in ("start", "length", "period")],
        F.expr("1000 * most.length DIV most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
