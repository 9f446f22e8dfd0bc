import os
import random

import numpy as np
from pyspark.sql import functions as F

from innsight.llm.language import SPAN, Languages, Moves, identify_language, language_samples, suffix_automaton
from innsight.llm.queries import document_languages


def plain_phrases(symbols, sample):
    """Phrases of a greedy longest-match parse, cut every SPAN symbols."""
    total = 0
    for at in range(0, len(symbols), SPAN):
        part, start = symbols[at : at + SPAN], 0
        while start < len(part):
            end = start + 1
            while end < len(part) and part[start : end + 1] in sample:
                end += 1
            total, start = total + 1, end
    return total


def test_automaton_accepts_exactly_the_substrings():
    word = [1, 2, 1, 2, 2, 3, 1, 2, 1]
    moves = suffix_automaton(word)
    parts = {tuple(word[i:j]) for i in range(len(word)) for j in range(i + 1, len(word) + 1)}
    found, open_ = set(), [(0, ())]
    while open_:
        state, path = open_.pop()
        for c, to in moves[state].items():
            found.add((*path, c))
            open_.append((to, (*path, c)))
    assert found == parts


def test_packed_moves_are_the_automaton_whatever_the_alphabet():
    rng = random.Random(2)
    sizes = []
    for width in (5, 3000):
        word = [rng.randrange(width) for _ in range(2000)]
        moves = [*suffix_automaton(word), {}]
        packed = Moves(moves, width)
        for c in [*range(min(width, 50)), *word[:50]]:
            to, known = packed.step(np.arange(len(moves)), np.full(len(moves), c))
            assert [int(t) if k else None for t, k in zip(to, known, strict=True)] == [m.get(c) for m in moves]
        sizes.append(len(packed.owner))
    assert max(sizes) < 4 * 2000 + 2 * 3000


def as_text(symbols):
    return "".join(map(chr, symbols))


def test_phrase_counts_match_a_plain_parse():
    rng = random.Random(1)
    samples = {n: "".join(rng.choice(letters) for _ in range(300)) for n, letters in (("x", "aab "), ("y", "abcd "))}
    known = Languages(samples)
    text = "".join(rng.choice("abcde ") for _ in range(1300))
    symbols = known.symbols(text)
    want = [plain_phrases(as_text(symbols), as_text(known.symbols(samples[n]))) for n in known.names]
    names, scores = known.predict([text])
    assert names == [known.names[want.index(min(want))]]
    assert scores == [1 - min(want) / max(want)]


def test_odd_texts(spark):
    samples = {"en": "the cat and the dog sat on the mat", "fr": "le chat et le chien sur la table"}
    rows = [(1, None, "a"), (2, "", "a"), (3, "12 !!", "a"), (4, "The dog and THE cat", None), (4, "le chien et la table", "b"),
            (None, "the mat " * 40_000, "c"), (7, "漢字", "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score string")
    got = {(r[0], r[1]) for r in identify_language(docs, "doc_id", "text", samples).collect()}
    assert got == {(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "fr"), (None, "en"), (7, "en")}
    assert {r[1] for r in identify_language(docs, "doc_id", "text", {}).collect()} == {"und"}
    assert identify_language(docs.limit(0), "doc_id", "text", samples).count() == 0
    labelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert language_samples(labelled, "text", "lang", F.col("doc_id")) == {}


def test_rare_languages_are_sampled_as_fully_as_common_ones(spark):
    rows = [(i, "common", "same start " * 10 + f"text{i} " * 200) for i in range(900)]
    rows += [(1000 + i, "rare", "same start " * 10 + f"mot{i} " * 4_000) for i in range(2)]
    rows += [(2000 + i, "rare", "12 !!") for i in range(50)] + [(3000, "short", "peu de mots")]
    labelled = spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
    samples = language_samples(labelled, "text", "lang", F.xxhash64("doc_id"))
    assert {lang: len(text) for lang, text in samples.items()} == {"common": 24_000, "rare": 24_000, "short": 11}
    assert all(samples["rare"].count(word) > 1_900 for word in ("mot0", "mot1"))
    assert samples["common"].count("text") > 5 * samples["common"].count("same")


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    scored = document_languages(spark, folder).filter("held_out").join(docs, "doc_id")
    right, total = scored.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 200 and right / total > 0.97
