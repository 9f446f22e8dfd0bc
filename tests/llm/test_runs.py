import random

import numpy as np

from innsight.llm.runs import find_runs, periodic_runs


def plain(words):
    """``(start, length, period)`` of all runs, period by period."""
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            stop = start
            while stop + period < n and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            smaller = any(words[start : start + length - p] == words[start + p : start + length] for p in range(1, period))
            if stop > start and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = stop + 1 if stop == start else stop
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping(rng, letters):
    words = []
    for _ in range(rng.randrange(8)):
        part = [rng.choice(letters) for _ in range(rng.randrange(1, 9))]
        words += (part * rng.randrange(1, 9))[: rng.randrange(1, 60)]
    return words


def test_runs_equal_brute_force():
    rng = random.Random(7)
    for _ in range(600):
        texts = [looping(rng, "abcdefghi"[: rng.choice((1, 2, 3, 9))]) for _ in range(rng.randrange(1, 5))]
        rows = np.cumsum([0, *map(len, texts)])
        words = np.array([ord(w) * 0x9E3779B97F4A7C15 % 2**64 for t in texts for w in t], np.uint64)
        start, stop, period = find_runs(words, rows)
        got = list(zip(start.tolist(), (stop - start).tolist(), period.tolist(), strict=True))
        assert got == [(s + first, n, p) for t, first in zip(texts, rows.tolist(), strict=False) for s, n, p in plain(t)]


def test_a_self_similar_sequence_has_no_run():
    words = np.array([i.bit_count() % 2 for i in range(1 << 15)], np.uint64) + np.uint64(1)
    assert not len(find_runs(words, np.array([0, len(words)]))[0])


def test_texts_and_odd_rows(spark):
    rng = random.Random(11)
    texts = [" ".join(looping(rng, ["the", "é", "of", "x1"])) for _ in range(60)]
    texts += ["\n a\t a a\r\na a  a\x0b", "a a a a a a a", "", None, " \t", "one", texts[0], "no no yes " * 20_000]
    frame = spark.createDataFrame([(None if i == 3 else i // 2, t, "x", 1) for i, t in enumerate(texts)], "doc_id int, text string, runs string, start int")
    got = periodic_runs(frame).collect()
    expected = []
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = plain(words) if len(words) < 1000 else [(0, 60_000, 3)] + [(s, n, p) for s, n, p in plain(words[:9]) if p == 1]
        gone = {w for s, n, p in runs for w in range(s + p, s + n)}
        kept = b" ".join(w for j, w in enumerate(words) if j not in gone).decode()
        expected.append((None if i == 3 else i // 2, runs, kept))
    assert sorted(((r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in got), key=repr) == sorted(expected, key=repr)


def test_no_rows(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
