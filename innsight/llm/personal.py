"""Personal data in texts: email and IP addresses, card and phone numbers.

Spans that fit a strict pattern always count. They miss what runs together with its
surroundings ("... 42 4111111111111111"), or is written otherwise ("jo (at) mail.org",
national phone numbers, IPv6). Wider patterns propose such spans, and weak supervision
decides on them without any labelled text:

1. Four labelers vote for, against or not at all on every span, strict ones included:
   its form (length, brackets, prefix), a gazetteer (card issuers, calling codes, top-level
   domains, reserved networks), the words before it, and other personal data nearby.
2. Expectation-maximisation estimates how reliable each labeler is, from how often they
   agree over the whole table.
3. A logistic classifier learns the resulting probabilities from the votes, the kind, the
   length and the way the span is written, and scores all spans.

A span's votes and features form one of ``_CELLS`` patterns. So the models are fitted on
the counts of all spans by pattern, a table that doesn't grow.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.text import column
from innsight.session import materialize

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_QUAD = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANY = re.compile(r"[0-9@]|[(\[{]at[)\]}]", re.IGNORECASE)

_WIDE = (
    (0, re.compile(r"(?<=[\w.+-]) ?[(\[{]at[)\]}] ?[\w-]{1,63}(?: ?(?:\.|[(\[{]dot[)\]}]) ?[\w-]{1,63}){1,4}", re.IGNORECASE)),
    (1, re.compile(r"(?<![\w:])(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}(?![\w:])")),
    (2, re.compile(r"(?<![\w.-])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![\w-])")),
    (3, re.compile(r"(?<![\w.-])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}(?![\w-])")),
)

# Words that announce each kind, in English, French, German and Spanish.
_CUES = (
    re.compile(r"mail|contact|kontakt|correo|courriel|write to", re.IGNORECASE),
    re.compile(r"\bip\b|address|adresse|dirección|host|server|client|login", re.IGNORECASE),
    re.compile(r"card|carte|karte|tarjeta|visa|amex|payment|paid", re.IGNORECASE),
    re.compile(r"phone|fon\b|\btel|\bcall|fax|mobil|móvil|portable|handy", re.IGNORECASE),
)
# Words before numbers and codes that belong to nobody.
_OTHERS = re.compile(r"isbn|issn|order|invoice|version|serial|token|secret|\bkey|hash|\bsku|part no", re.IGNORECASE)
# First digits of card numbers by issuer.
_ISSUERS = re.compile(r"4|5[1-5]|2[2-7]|3[47]|6011|65|35|30|36|62")
# Country calling codes: those of one and two digits, then the first two digits of the others.
_CALLING = re.compile(
    r"1|7|20|27|3[0-4]|36|39|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
    r"|21|22|23|24|25|26|29|35|37|38|42|50|59|67|68|69|85|88|96|97|99"
)
# Top-level domains of most mail addresses.
_DOMAINS = re.compile(r"(?:com|org|net|edu|gov|info|io|eu|de|fr|es|uk|us|it|nl|ch|at|be|ca|au)$", re.IGNORECASE)
# Networks that name no one on the internet: private, loopback, link-local, multicast, documentation.
_RESERVED = re.compile(r"(?:0|10|127|169\.254|192\.168|22[4-9]|23[0-9]|2[45][0-9])\.|2001:0?db8:|fe80:|(?:0{1,4}:){7}", re.IGNORECASE)

_BEFORE = 48
_NEAR = 80
_CELLS = len(KINDS) * 3**4 * 4 * 2


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, stop)`` of all spans that fit a strict pattern, by kind and
    start. Within a kind spans don't overlap, and the leftmost one counts."""
    found = []
    at = text.find("@")
    free = 0
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        host = _HOST.match(text, at) if start < at else None
        if host:
            found.append((0, start, host.end()))
        free = host.end() if host else at + 1
        at = text.find("@", free)
    for m in _QUAD.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() < 38 and 13 <= len(digits := _digits(m.group())) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m.group())) <= 15:
            found.append((3, *m.span()))
    return found


def _wide_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans of the wider patterns that overlap neither ``taken`` nor each other.
    A number whose check digit is wrong is no card number."""
    spans = sorted((a, b) for _, a, b in taken)
    found = []
    for kind, pattern in _WIDE:
        for m in pattern.finditer(text):
            start, stop = m.span()
            if not kind:
                start -= len(text[max(0, start - 64) : start]) - len(text[max(0, start - 64) : start].rstrip(_LOCAL))
            if kind == 2 and not passes_luhn(_digits(m.group())):
                continue
            if all(stop <= a or b <= start for a, b in spans):
                spans.append((start, stop))
                found.append((kind, start, stop))
    return found


def _votes(text: str, kind: int, start: int, stop: int) -> tuple[int, int, int]:
    """Votes of form, gazetteer and context: 0 against, 1 none, 2 for."""
    span, before = text[start:stop], text[max(0, start - _BEFORE) : start]
    digits = _digits(span)
    if kind == 0:
        form, known = 2 if re.search(r"[.\])}] ?[A-Za-z]{2,}$", span) else 0, 2 if _DOMAINS.search(span) else 1
    elif kind == 1:
        form, known = 2, 0 if _RESERVED.match(span) else 2
    elif kind == 2:
        form, known = 2 if len(digits) in (15, 16) else 1, 2 if _ISSUERS.match(digits) else 0
    else:
        international = span[0] == "+"
        form, known = 2 if international or "(" in span else 1, 1 if not international else 2 if _CALLING.match(digits) else 0
    context = 2 if _CUES[kind].search(before) else 0 if _OTHERS.search(before) else 1
    return form, known, context


def _pattern(kind: int, votes: tuple[int, ...], size: int, plain: bool) -> int:
    cell = kind
    for vote in votes:
        cell = cell * 3 + vote
    return (cell * 4 + min(3, size // 8)) * 2 + plain


def _features() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(kind, votes, columns)`` of every pattern; ``columns`` feed the classifier."""
    cell = np.arange(_CELLS)
    plain, size, rest = cell % 2, cell // 2 % 4, cell // 8
    votes = np.stack([rest // 3**i % 3 for i in (3, 2, 1, 0)], axis=1)
    kind = rest // 81
    parts = [np.eye(4)[kind], *(np.eye(3)[v][:, [0, 2]] for v in votes.T), np.eye(4)[size], plain[:, None]]
    return kind, votes, np.concatenate(parts, axis=1)


def label_probabilities(counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """Probability of each pattern to be personal data, by expectation-maximisation:
    votes are taken to depend only on the truth, and a kind's share of true spans, and
    each labeler's votes on true and on false ones, are those that explain all votes best.

    It starts from the mean vote. One pseudo-count keeps rare votes from being certain."""
    kind, votes, _ = _features()
    true = votes.mean(axis=1) / 2
    for _ in range(steps):
        odds = np.zeros(_CELLS)
        for side, sign in ((true, 1), (1 - true, -1)):
            weight = counts * side
            share = np.bincount(kind, weight, 4) + 1
            odds += sign * np.log(share)[kind]
            for labeler in votes.T:
                seen = np.bincount(labeler, weight, 3) + 1
                odds += sign * np.log(seen / seen.sum())[labeler]
        true = 1 / (1 + np.exp(-odds))
    return true


def span_scores(counts: np.ndarray, steps: int = 50, decay: float = 1.0) -> np.ndarray:
    """Score of each pattern: a logistic classifier fitted to the label probabilities
    of all spans by Newton's method."""
    x = _features()[2]
    target, weights = label_probabilities(counts), np.zeros(x.shape[1])
    for _ in range(steps):
        score = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (score - target)) + decay * weights
        curve = (x.T * (counts * score * (1 - score))) @ x + decay * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


_SPANS = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32()), ("strict", pa.bool_()), ("pattern", pa.int32())]))


def _proposed(text: str) -> list[dict]:
    if not _ANY.search(text):
        return []
    strict = strict_spans(text)
    wide = _wide_spans(text, strict)
    starts = np.sort([a for _, a, _ in strict + wide])
    out = []
    for n, (kind, start, stop) in enumerate(strict + wide):
        low, high = np.searchsorted(starts, (start - _NEAR, stop + _NEAR))
        votes = (*_votes(text, kind, start, stop), 2 if high - low > 1 else 1)
        plain = text[start:stop].isalnum()
        out.append({"kind": kind, "start": start, "stop": stop, "strict": n < len(strict), "pattern": _pattern(kind, votes, stop - start, plain)})
    return out


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """``(id_col, spans)`` for every row. ``spans`` lists ``(kind, start, stop, strict,
    score)`` by kind (in the order of ``KINDS``) and start, in code points; ``strict`` ones
    fit a strict pattern, others reach the score ``least`` and overlap none of those.

    Null and empty texts have no spans. Repeated rows are judged alike, and rows without an
    id keep a null. Other columns are not read."""

    def proposed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([_proposed(text.as_py()) for text in column(batch, "text")], _SPANS)
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["id", "found"])

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    schema = f"id {kind}, found array<struct<kind: int, start: int, stop: int, strict: boolean, pattern: int>>"
    spans = materialize(narrow.mapInArrow(proposed, schema))
    counts = np.zeros(_CELLS)
    for pattern, count in spans.select(F.explode("found.pattern").alias("pattern")).groupBy("pattern").count().collect():
        counts[pattern] = count
    scores = F.lit([float(s) for s in span_scores(counts)])
    scored = F.transform(
        "found",
        lambda s: F.struct(s["kind"], s["start"], s["stop"], s["strict"], F.get(scores, s["pattern"]).alias("score")),
    )
    kept = F.array_sort(F.filter(scored, lambda s: s["strict"] | (s["score"] >= least)))
    named = F.transform(kept, lambda s: s.withField("kind", F.get(F.lit(list(KINDS)), s["kind"])))
    return spans.select(F.col("id").alias(id_col), named.alias("spans"))
