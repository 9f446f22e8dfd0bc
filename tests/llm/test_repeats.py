import random

from innsight.llm import repeats
from innsight.llm.repeats import remove_repeats


def plain(rows, length):
    first = {}
    texts = [((i is None, i or 0), (t or "").encode()) for i, t in rows]
    for doc, text in texts:
        for at in range(len(text) - length + 1):
            part = text[at : at + length]
            first[part] = min(first.get(part, (doc, at)), (doc, at))
    out = []
    for (i, _), (doc, text) in zip(rows, texts, strict=True):
        gone = [False] * len(text)
        for at in range(len(text) - length + 1):
            if first[text[at : at + length]] < (doc, at):
                gone[at : at + length] = [True] * length
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        out.append((i, len(text), bytes(b for b, g in zip(text, gone, strict=True) if not g), spans))
    return sorted(out, key=str)


def corpus(seed):
    rng = random.Random(seed)
    def words(n):
        return " ".join(rng.choice(["alpha", "be", "çé", "delta", "x", "omega"]) + str(rng.randrange(40)) for _ in range(n))

    passages = [words(n) for n in (12, 15, 18, 25, 60)]
    texts = []
    for i in range(120):
        parts = [words(rng.randrange(30)), rng.choice(passages), words(rng.randrange(9)), rng.choice(passages)]
        texts.append(" ".join(parts[: rng.randint(1, 4)]))
    texts += [texts[5], texts[5], texts[7][3:], "ab" * 300, "z" * 400, "z" * 99, "z" * 100, "", None]
    for i in range(0, 40, 2):
        cut = rng.randrange(len(texts[i]) + 1)
        texts.append(texts[i][:cut] + "!" + texts[i][cut:])
    return list(enumerate(texts))


def found(rows):
    return sorted(((r["doc_id"], r["n_bytes"], bytes(r["kept"]), len(r["spans"])) for r in rows), key=str)


def test_removal_equals_brute_force(spark, monkeypatch):
    rows = corpus(1)
    rows += [(None, rows[3][1]), (None, "own words " * 3), (8, rows[8][1]), (9, rows[4][1] + " other"), (500, rows[0][1] * 3000)]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, text string, id string, start int")
    small = [r for r in rows if r[0] != 500]
    for most in (1000, 3):
        monkeypatch.setattr(repeats, "INDEXED", most)
        got = remove_repeats(frame.filter("doc_id IS NULL OR doc_id <> 500")).collect()
        assert found(got) == plain(small, 100)
        for r in got:
            assert r["n_bytes"] - len(r["kept"]) == sum(s["stop"] - s["start"] for s in r["spans"])


def test_a_line_that_very_many_texts_carry(spark):
    rng = random.Random(4)
    line = " ".join(rng.choice(["press", "terms", "of", "use"]) + str(i) for i in range(18))
    near = ["", "x", "own ", "the same words on either side "]
    def words():
        return " ".join(str(rng.randrange(10**6)) for _ in range(rng.randrange(12)))

    rows = [(i, words() + rng.choice(near) + line + rng.choice(near) + words()) for i in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert found(remove_repeats(frame).collect()) == plain(rows, 100)


def test_one_long_text_that_repeats_itself(spark):
    text = corpus(2)[0][1] + " and more words to pass one hundred bytes in every case whatever the draw, so that it repeats. "
    frame = spark.createDataFrame([(1, text * 6000)], "doc_id bigint, text string")
    kept = remove_repeats(frame).first()["kept"]
    assert len(kept) == len(text.encode())


def test_no_rows(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
