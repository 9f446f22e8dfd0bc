import random
import re
import tracemalloc
from collections import Counter
from functools import partial

import pyarrow as pa

from innsight.llm.decontaminate import Items, _words, contaminated


def count_grams(k, words):
    return Counter(tuple(words[i : i + k]) for i in range(len(words) - k + 1))


def plain(docs, items, least=0.8):
    out = {}
    for doc, text in docs:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        for item, wanted in items:
            target = re.findall(r"[^\W_]+", (wanted or "").lower())
            n, k = len(target), min(5, len(target))
            grams = partial(count_grams, k)
            for at in range(max(1, len(words) - n + 1)) if n and len(words) >= k else ():
                a, b = grams(words[at : at + n]), grams(target)
                similarity = (a & b).total() / (a | b).total()
                if similarity >= least:
                    out[doc, item] = max(out.get((doc, item), 0), similarity)
    return out


def test_matches_equal_brute_force(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "ñu"]

    def prose(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    items = [(i, " ".join(prose(rng.choice([1, 3, 5, 8, 25, 40, 60])))) for i in range(30)]
    items += [(40, None), (41, " ... "), (5, items[5][1])]
    docs = []
    for i in range(150):
        words = prose(rng.randrange(80))
        if i % 2:
            leak = rng.choice(items[:30])[1].split()
            if i % 3 == 0:
                leak[rng.randrange(len(leak))] = "changed"
            words[10:10] = leak
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(words).upper() if i % 5 == 0 else " ".join(words)))
    for i, text in items[:30]:
        words = text.split()
        docs += [(1000 + 10 * i + cut, " ".join(words[cut // 2 : len(words) - cut + cut // 2])) for cut in (1, 2, 5, 9)]
    docs += [(900, None), (901, ""), (902, "x " * 6_000 + items[7][1])]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, item_id int")
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    want = plain(docs, items)
    assert len(want) > 60
    assert sum(doc >= 1000 for doc, _ in want) > 20
    for per_pass in (10, 5000):
        got = contaminated(frame, bench, items_per_pass=per_pass).collect()
        assert {(r["doc_id"], r["item_id"]): round(r["similarity"], 9) for r in got} == {k: round(v, 9) for k, v in want.items()}
    assert contaminated(frame, bench.limit(0)).count() == 0
    assert contaminated(frame.limit(0), bench).count() == 0


def test_a_phrase_that_many_items_share_takes_little_memory():
    """Made-up quiz questions of many lengths that begin alike, and a long text full of them."""
    rng = random.Random(1)

    def words(n):
        return " ".join(f"w{rng.randrange(3000)}" for _ in range(n))

    items = ["which of the following is " + words(10 + i) for i in range(200)]
    text = " ".join("which of the following is " + words(12) for _ in range(12_000)) + " " + items[7]
    hashes, bounds = _words(pa.array(items))
    index = Items([(i, hashes[a:b]) for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))], 5, 0.8)
    found = _words(pa.array([text]))
    tracemalloc.start()
    matches = list(index.matches(*found))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {item for _, item, *_ in matches} == {7} and max(m[-1] for m in matches) == 1.0
    assert peak < 300e6
