"""Language identification by cross-parsing.

Each language is known by a suffix automaton of some labelled text. A text is
parsed against it into the longest phrases that occur there; a text in that
language needs few, long phrases, a text in another many short ones. The
language that needs the fewest phrases per letter wins.

All texts of a slice are walked at once: they are laid out in rows of
``SPAN`` symbols, and each step moves every row one symbol on through the
automaton. A phrase therefore also ends where a row does,
which adds the same few phrases to every language.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.llm.sizes import broadcast_if_small
from innsight.llm.text import column, slices
from innsight.session import materialize

SPAN = 512
UNKNOWN = "und"
_SPACE, _OTHER = 0, 1


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return moves


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((unicodedata.category(chr(i))[0] == "L" for i in range(0x110000)), bool, 0x110000)


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)


class Moves:
    """An automaton's transitions, packed so that memory follows their number and not
    the alphabet's size.

    Each state has a ``base``, and its move on a symbol stands in slot ``base + symbol``.
    The rows of different states lie over each other where they leave room; ``owner``
    tells whose a slot is. In a slot that isn't the state's own, it has no such move."""

    def __init__(self, moves: list[dict[int, int]], width: int):
        taken = bytearray(2 * width)
        base = np.zeros(len(moves), np.int32)
        slot = 0
        # States with many moves first; single moves then fill the gaps they left.
        for state in sorted(range(len(moves)), key=lambda s: -len(moves[s])):
            symbols = sorted(moves[state])
            if not symbols:
                break
            if len(symbols) == 1:
                slot = taken.find(0)
            slot = taken.find(0, max(slot, symbols[0]))
            while any(taken[slot - symbols[0] + c] for c in symbols):
                slot = taken.find(0, slot + 1)
            base[state] = slot - symbols[0]
            for c in symbols:
                taken[base[state] + c] = 1
            if slot + 2 * width > len(taken):  # the last ``width`` slots are always free
                taken.extend(bytes(len(taken)))
        self.base = base
        self.owner = np.full(int(base.max(initial=0)) + width, -1, np.int32)
        self.target = np.zeros(len(self.owner), np.int32)
        for state, out in enumerate(moves):
            for c, to in out.items():
                self.owner[base[state] + c] = state
                self.target[base[state] + c] = to

    def step(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Next states, and whether each state has such a move at all."""
        slot = self.base[states] + symbols
        return self.target[slot], self.owner[slot] == states


class Languages:
    """The automaton of every language over one shared alphabet."""

    def __init__(self, samples: dict[str, str]):
        self.names = sorted(samples)
        joined = np.concatenate([_points(samples[n]) for n in self.names]) if samples else np.zeros(0, np.uint32)
        alphabet = np.unique(joined[_letters()[joined]])
        self.width = len(alphabet) + 2
        self.symbol = np.full(0x110000, _SPACE, np.uint16)
        self.symbol[_letters()] = _OTHER
        self.symbol[alphabet] = np.arange(2, self.width)
        self.automata = [self._moves(samples[n]) for n in self.names]

    def symbols(self, text: str) -> np.ndarray:
        """Letters as symbols, every run of other characters as one space."""
        found = self.symbol[_points(text)]
        keep = found != _SPACE
        keep[1:] |= found[:-1] != _SPACE
        return found[keep]

    def _moves(self, sample: str) -> tuple[Moves, np.ndarray]:
        """The automaton, and the state after a phrase's first symbol."""
        moves = suffix_automaton(self.symbols(sample).tolist())
        alone = len(moves)  # the state after a symbol that the sample lacks: a phrase of its own
        moves.append({})
        first = np.full(self.width, alone, np.int32)
        first[list(moves[0])] = list(moves[0].values())
        return Moves(moves, self.width), first

    def phrases(self, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Phrases per row and language. Rows are ``(SPAN, n)``, longest first."""
        out = np.zeros((len(self.automata), rows.shape[1]), np.int64)
        active = np.searchsorted(-lengths, -np.arange(rows.shape[0]), "left")
        for (moves, first), count in zip(self.automata, out, strict=True):
            if not len(lengths):
                break
            state = first[rows[0]]
            for step, n in enumerate(active[1:], 1):
                if not n:
                    break
                state = state[:n]
                following, goes_on = moves.step(state, rows[step, :n])
                # The symbol that ends a phrase begins the next.
                state = np.where(goes_on, following, first[rows[step, :n]])
                count[:n] += ~goes_on
            count += lengths > 0
        return out

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Language and score of each text. The score is 1 less the ratio of the
        winner's phrases to the runner-up's; 1 if there is one language only."""
        parsed = [self.symbols(t) for t in texts]
        sizes = np.array([len(p) for p in parsed])
        spans = -(-sizes // SPAN)
        owner = np.repeat(np.arange(len(texts)), spans)
        rows = np.zeros((len(owner), SPAN), np.uint16)
        flat = rows.ravel()
        at = 0
        for p, n in zip(parsed, spans.tolist(), strict=True):
            flat[at : at + len(p)] = p
            at += n * SPAN
        lengths = np.minimum(SPAN, sizes[owner] - SPAN * (np.arange(len(owner)) - (np.cumsum(spans) - spans)[owner]))
        order = np.argsort(-lengths, kind="stable")
        found = self.phrases(np.ascontiguousarray(rows[order].T), lengths[order])
        total = np.stack([np.bincount(owner[order], row, len(texts)) for row in found])
        ranked = np.sort(total, axis=0)
        best = np.argmin(total, axis=0)
        margin = 1 - ranked[0] / np.maximum(1, ranked[1]) if len(ranked) > 1 else np.ones(len(texts))
        some = [bool((p != _SPACE).any()) for p in parsed]
        names = [self.names[b] if s else UNKNOWN for b, s in zip(best.tolist(), some, strict=True)]
        return names, np.where(some, margin, 0.0).tolist()


def language_samples(
    labelled: DataFrame, text_col: str, lang_col: str, order: Column, rows: int = 400, letters: int = 24_000
) -> dict[str, str]:
    """Sample text per language: the ``rows`` first documents by ``order``, a hash of
    the document's id, and an equal share of ``letters`` characters from each. A language
    with fewer documents gives longer shares. Each is cut at a place drawn by ``order``, as
    texts often begin alike. The bound keeps the automata small enough to send to every task."""
    named = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), order.alias("at"))
    named = named.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = materialize(named.groupBy("lang").agg(F.count("*").alias("n")))
    # A draw of some more rows than needed keeps the ranking small at any size.
    drawn = F.pmod("at", F.lit(1 << 30)) * F.col("n").cast("double") < F.lit(16.0 * rows * (1 << 30))
    share = F.greatest(F.lit(1), F.floor(F.lit(letters) / F.least("n", F.lit(rows)))).cast("int")
    start = 1 + F.pmod(F.xxhash64("at"), F.greatest(F.lit(1), F.length("text") - share + 1))
    cut = F.substring(F.col("text"), start.cast("int"), share).alias("text")
    ranked = named.join(broadcast_if_small(sizes, F.lit(1)), "lang").filter(drawn).select("lang", "at", cut).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("at", "text"))
    )
    samples: dict[str, list[str]] = {}
    for row in ranked.filter(F.col("rank") <= rows).orderBy("lang", "rank").collect():
        samples.setdefault(row["lang"], []).append(row["text"])
    return {lang: " ".join(texts)[:letters] for lang, texts in samples.items()}


def identify_language(docs: DataFrame, id_col: str, text_col: str, samples: dict[str, str]) -> DataFrame:
    """``(id_col, lang_pred, score)`` for every row, whole texts read.

    ``und`` with score 0 for a null text, a text without a letter, and for all
    texts when ``samples`` is empty. Ties go to the first language by name.
    Texts in a script that no sample has still get the language that needs the
    fewest phrases, with a score near 0. Repeated rows and null ids stay."""
    spark = docs.sparkSession
    # Some hundred KB for each language, whatever its alphabet: built once and sent to all tasks.
    shared = spark.sparkContext.broadcast(Languages(samples))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = shared.value
        for part in slices(batches, "text"):
            texts = column(part, "text").to_pylist()
            names, scores = languages.predict(texts) if languages.names else ([UNKNOWN] * len(texts), [0.0] * len(texts))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(names), pa.array(scores, pa.float64())], [id_col, "lang_pred", "score"]
            )

    narrow = docs.select(F.col(id_col).cast("bigint").alias(id_col), F.col(text_col).alias("text"))
    return narrow.mapInArrow(predicted, f"`{id_col}` bigint, lang_pred string, score double")
