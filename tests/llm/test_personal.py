import random
import re

import numpy as np

from innsight.llm import personal
from innsight.llm.personal import KINDS, passes_luhn, personal_data, span_scores, strict_spans

PLAIN = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def plain(text):
    out = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if kind == 1 and any(int(part) > 255 for part in m.group().split(".")):
                continue
            if kind == 2 and not (13 <= len(digits) <= 19 and passes_luhn(digits)):
                continue
            if kind == 3 and not 9 <= len(digits) <= 15:
                continue
            out.append((kind, *m.span()))
    return out


def test_strict_spans_equal_plain_patterns():
    rng = random.Random(3)
    for alphabet in ("a@.", "a@.-é ", "0.1 ", "25.-+ (", "4 -", "+1() .-3", "ab@.12+ -"):
        for _ in range(3000):
            text = "".join(rng.choice(alphabet) for _ in range(rng.randrange(40)))
            assert strict_spans(text) == plain(text), text


def test_long_runs_take_linear_time():
    for text in ("a" * 10**6, "1" * 10**6, "a@" * 10**5, "1." * 10**5, "+1" + "(" * 10**6, "4 " * 10**5):
        strict_spans(text)


def test_luhn():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


# Made-up addresses and numbers; the card numbers are public test numbers.
TEXTS = {
    1: "Write to jo.doe@mail.org or call +1 (212) 555-0100.",
    2: "from 10.0.0.43 4111111111111111 to the till",
    3: "mail: jo.doe (at) mail (dot) org",
    4: "phone (212) 555-0101 after six",
    5: "order 4111111111111112, version 1.2.3",
    6: "",
    7: None,
    8: "client 2a02:8071:22c4:0:1c2:9f:3e1:77 logged in",
}


def spans(rows):
    return {r["doc_id"]: [(s["kind"], s["strict"], TEXTS[r["doc_id"]][s["start"] : s["stop"]]) for s in r["spans"]] for r in rows}


def test_spans_of_both_kinds(spark):
    common = [(1, TEXTS[1], "x", 1)] * 40
    rows = common + [(i, t, "x", 1) for i, t in TEXTS.items() if i > 1]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, found string, spans int")
    found = personal_data(frame).collect()
    assert len(found) == len(rows)
    got = spans(found)
    assert got[1] == [("email", True, "jo.doe@mail.org"), ("phone", True, "+1 (212) 555-0100")]
    assert got[2] == [("ip", True, "10.0.0.43"), ("card", False, "4111111111111111")]
    assert got[3] == [("email", False, "jo.doe (at) mail (dot) org")]
    assert got[4] == [("phone", False, "(212) 555-0101")]
    assert got[5] == got[6] == got[7] == []
    assert got[8] == [("ip", False, "2a02:8071:22c4:0:1c2:9f:3e1:77")]


def test_no_rows_and_null_ids(spark):
    kind = "doc_id string, text string"
    assert personal_data(spark.createDataFrame([], kind)).count() == 0
    assert personal_data(spark.createDataFrame([(None, "a@b.org")], kind)).first()["spans"][0]["kind"] == KINDS[0]


def test_labelers_that_agree_outweigh_one_that_guesses():
    """Draw votes of made-up labelers whose errors are known, and compare with the truth."""
    rng = np.random.default_rng(5)
    n = 20000
    truth = rng.random(n) < 0.3
    right = np.array([0.95, 0.9, 0.85, 0.5])
    votes = np.where(rng.random((n, 4)) < right, truth[:, None], ~truth[:, None]) * 2
    cells = np.array([personal._pattern(2, tuple(v), 16, True) for v in votes])
    scores = span_scores(np.bincount(cells, minlength=personal._CELLS).astype(float))
    assert np.mean((scores[cells] >= 0.5) == truth) > 0.95
    assert np.mean((votes.mean(1) >= 1) == truth) < 0.93
