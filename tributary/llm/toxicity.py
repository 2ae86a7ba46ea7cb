"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Texts are folded first, so that look-alike letters, digits in place of letters
and invisible characters do not hide a word. One Aho-Corasick automaton then
finds all lexicon entries, which are word beginnings, and all exception
phrases, which cancel the entries inside them. The weights found are summed,
divided by a measure of length and turned into a probability.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.storage import stored

#: Letters of other alphabets that look like Latin ones.
HOMOGLYPHS = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "х": "x", "у": "y", "і": "i", "ј": "j", "ѕ": "s", "к": "k", "м": "m", "т": "t",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "ı": "i", "ɑ": "a", "ɡ": "g",
}
#: Digits written in place of letters.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g"}
#: Soft hyphens, zero-width characters and the byte-order mark.
INVISIBLE = dict.fromkeys("­​‌‍⁠﻿")
#: Harmless phrases that contain words a lexicon may hold.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "clownfish", "pond scum", "sore loser")

_FOLDED = str.maketrans(HOMOGLYPHS | DIGITS | INVISIBLE)
_WORD = re.compile(r"[^\W_]+")
_SHORTEST, _LONGEST = 4, 12


def fold(text: str) -> str:
    """``text`` in lower case with look-alikes, digit substitutions and invisible characters undone."""
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
    return text.lower().translate(_FOLDED)


@dataclass(frozen=True)
class Lexicon:
    """Word beginnings with their weights, exception phrases, and the line that turns a sum into log-odds."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.0
    offset: float = -3.0

    def automaton(self) -> ahocorasick.Automaton:
        """Finds every entry and every exception phrase; an exception has no weight."""
        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            found.add_word(folded := fold(phrase), (len(folded), None))
        for stem, weight in self.weights.items():
            found.add_word(stem, (len(stem), weight))
        found.make_automaton()
        return found


def weight_per_length(text: str | None, automaton: ahocorasick.Automaton) -> float:
    """Weights of the entries that begin a word of ``text`` outside exception phrases, over the root of its length."""
    if not text or not automaton:
        return 0.0
    folded = fold(text)
    entries, exempt = [], []
    for end, (length, weight) in automaton.iter(folded):
        start = end + 1 - length
        if start and folded[start - 1].isalnum():
            continue
        if weight is not None:
            entries.append((start, weight))
        elif not folded[end + 1 : end + 2].isalnum():
            exempt.append((start, end))
    if exempt and entries:
        exempt.sort()
        starts, ends = np.array(exempt).T
        places = np.array([at for at, _ in entries])
        before = np.searchsorted(starts, places, side="right")
        inside = np.maximum.accumulate(np.r_[-1, ends])[before] >= places
        entries = [entry for entry, cancelled in zip(entries, inside) if not cancelled]
    return sum(w for _, w in entries) / math.sqrt(1 + len(folded) / 1000)


def _entry_weight(text: Column, lexicon: Lexicon) -> Column:
    @F.pandas_udf("double")
    def weight(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for texts in batches:
            yield pd.Series([weight_per_length(t, automaton) for t in texts], dtype=float)

    return weight(text)


def toxicity_score(text: Column, lexicon: Lexicon) -> Column:
    """Probability from 0 to 1 that a text is toxic; null and empty texts score as texts without any entry."""
    return 1 / (1 + F.exp(-(lexicon.offset + lexicon.slope * _entry_weight(text, lexicon))))


def _beginnings(text: str) -> set[str]:
    """Word beginnings of 4 to 12 letters and whole words of up to 12, over the distinct words of a text."""
    words = {w for w in _WORD.findall(fold(text)) if len(w) >= _SHORTEST}
    return {w[:n] for w in words for n in range(_SHORTEST, min(len(w), _LONGEST) + 1)}


def _count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: in how many toxic and in how many other texts each word beginning occurs."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts[toxic].update(_beginnings(text))
    stems = list(counts[0] | counts[1])
    for at in range(0, len(stems), 50_000):
        part = stems[at : at + 50_000]
        yield pa.RecordBatch.from_pydict({"stem": part, "toxic": [counts[1][s] for s in part], "other": [counts[0][s] for s in part]})


def _distinct_entries(found: dict[str, tuple[int, float]]) -> dict[str, float]:
    """Entries of which none begins another, from toxic texts and weight by word beginning.

    The longest form is taken that still occurs in nearly all texts of the shorter one.
    """
    longer: Counter = Counter()
    for stem, (toxic, _) in found.items():
        longer[stem[:-1]] = max(longer[stem[:-1]], toxic)
    kept: dict[str, float] = {}
    for stem, (toxic, weight) in sorted(found.items(), key=lambda x: (len(x[0]), x[0])):
        if longer[stem] < 0.95 * toxic and not any(stem[:n] in kept for n in range(_SHORTEST, len(stem))):
            kept[stem] = weight
    return kept


def _fit_line(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic regression with a small penalty on the slope, by Newton's method."""
    x, beta = np.column_stack([values, np.ones(len(values))]), np.zeros(2)
    penalty = np.diag([1e-2, 1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (labels - p) - penalty @ beta)
        beta += np.clip(step, -5, 5)
        if abs(step).max() < 1e-8:
            break
    return max(float(beta[0]), 0.0), float(beta[1])


def learn_lexicon(labelled: DataFrame, sample_rows: int = 10_000, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """A lexicon from ``labelled(text, toxic)``, where ``toxic`` is 1 or 0.

    It is fitted on about ``sample_rows`` distinct labelled texts, chosen by a
    hash of the text. A word beginning becomes an entry if it is at least 20
    times as frequent among toxic texts and a likelihood-ratio test rules out
    chance. Those with under a
    twentieth of the evidence of the clearest are left out: they are mostly
    words of a few toxic texts that were copied many times. Rows without a text or a
    label are left out. Without a toxic or a harmless example every text gets
    a score below one half.
    """
    usable = labelled.where("text IS NOT NULL AND toxic IN (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))
    chosen = usable.withColumn("pick", F.pmod(F.xxhash64("text"), F.lit(1_000_000)))
    n = usable.count()
    if n > sample_rows:
        chosen = chosen.where(F.col("pick") < int(1_000_000 * sample_rows / n))
    chosen = stored(chosen.groupBy("text").agg(F.max("toxic").alias("toxic")), "labelled-texts")
    totals = {r["toxic"]: r["n"] for r in chosen.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(totals) < 2:
        return Lexicon({}, exceptions)
    toxic_rate, other_rate = (F.col("toxic") + 0.5) / (totals[1] + 1), (F.col("other") + 0.5) / (totals[0] + 1)
    share = totals[1] / (totals[0] + totals[1])
    seen = F.col("toxic") + F.col("other")
    part = lambda k, expected: F.when(k > 0, k * F.log(k / (seen * expected))).otherwise(0.0)
    rows = (
        chosen.mapInArrow(_count_beginnings, "stem string, toxic long, other long")
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .withColumn("weight", F.log(toxic_rate / other_rate))
        .withColumn("evidence", 2 * (part(F.col("toxic"), share) + part(F.col("other"), 1 - share)))
        .where((F.col("weight") >= math.log(20)) & (F.col("evidence") >= 30))
        .orderBy(F.desc("evidence"), "stem")
        .collect()
    )
    weights = _distinct_entries({r["stem"]: (r["toxic"], r["weight"]) for r in rows if r["evidence"] >= rows[0]["evidence"] / 20})
    points = np.array(chosen.select(_entry_weight(F.col("text"), Lexicon(weights, exceptions)), "toxic").collect(), dtype=float)
    slope, offset = _fit_line(points[:, 0], points[:, 1])
    return Lexicon(weights, exceptions, slope, min(offset, -1e-3))


def without_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    return docs.where(toxicity_score(F.col("text"), lexicon) < threshold)
