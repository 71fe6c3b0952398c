"""Periodic runs of words: stretches in which one passage follows itself at least three times.

Seeds are equal k-grams of words in one document, extended along the diagonal
of their distance (the lag). A run of period q repeats over at least 2q words,
and over 16 at least, on the diagonal of lag q. So k is 16 for lags below 16,
32 for those below 32, and so on: such a k-gram is no shorter than the period,
and therefore the next place where it occurs is exactly one period on. Only
neighbouring occurrences have to be paired, never all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .common import blocks

LEAST_WORDS = 24  # of a run
LEAST_PERIODS = 3
FIRST_GRAM = 16  # words that any run of a shorter period repeats at least
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _codes(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


def _matching(words: np.ndarray, at: int, step: int, lag: int) -> int:
    """How many words from ``at`` on, in the direction of ``step``, equal those ``lag`` further on; the last word equals no other."""
    count, size = 0, 64
    while True:
        here = at + step * np.arange(count, count + size)
        here = here[(here >= 0) & (here + lag < len(words))]
        differing = np.flatnonzero(words[here] != words[here + lag])
        if len(differing):
            return count + int(differing[0])
        count += len(here)
        if len(here) < size:
            return count
        size *= 2


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a sequence of word codes, by start, then period.

    A code that occurs once, as between two documents, is in no run.
    """
    runs, grams, k = [], _codes(words), 1
    while k < FIRST_GRAM and len(grams) > k:
        grams, k = _codes(grams[:-k] * len(words) + grams[k:]), 2 * k
    shortest = 1
    while k >= FIRST_GRAM and len(grams) > 1:
        order = np.argsort(grams, kind="stable")
        same = np.flatnonzero(grams[order][1:] == grams[order][:-1])
        if not len(same):
            break  # longer k-grams do not repeat either
        at, lag = order[same], order[same + 1] - order[same]
        fitting = (lag >= shortest) & (lag < max(k, FIRST_GRAM))
        seeds = np.lexsort((at[fitting], lag[fitting]))
        at, lag = at[fitting][seeds], lag[fitting][seeds]
        head = np.ones(len(at), bool)  # a seed right behind another one lies in the same stretch
        head[1:] = (np.diff(at) != 1) | (np.diff(lag) != 0)
        covered: dict[int, int] = {}  # for each lag, up to where its diagonal is known
        for i, q in zip(at[head].tolist(), lag[head].tolist()):
            if i < covered.get(q, 0):
                continue
            start = i - _matching(words, i - 1, -1, q)
            covered[q] = end = i + _matching(words, i, 1, q)
            if end + q - start >= max(LEAST_WORDS, LEAST_PERIODS * q):
                runs.append((start, end + q - start, q))
        shortest = k
        if len(grams) <= k:
            break
        grams, k = _codes(grams[:-k] * len(words) + grams[k:]), 2 * k
    return sorted(runs, key=lambda r: (r[0], r[2]))


def kept_words(size: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which of ``size`` words stay when every run keeps its first period only."""
    change = np.zeros(size + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return np.cumsum(change[:-1]) == 0


def periodic_runs_column(text: str = "text") -> Column:
    """``runs`` (start word, length and smallest period of each) and ``collapsed``, the text with one period of each left.

    Words are what ASCII white space separates; the collapsed text joins them
    with single spaces. Null, empty and blank texts have no runs and collapse
    to an empty text. The texts of a block are searched as one sequence, with
    a code of its own behind each.
    """

    @F.arrow_udf(f"struct<runs:{RUNS},collapsed:string>")
    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for part in blocks(texts):
            split = [(t.as_py() or "").encode().split() for t in texts[part]]
            table: dict[bytes, int] = {}
            codes = [[table.setdefault(w, len(table)) for w in words] for words in split]
            begins = np.concatenate([[0], np.cumsum([len(c) + 1 for c in codes])])
            sequence = np.concatenate([np.array([*c, -i - 1]) for i, c in enumerate(codes)])
            runs: list[list] = [[] for _ in codes]
            for start, length, period in find_runs(sequence):
                own = int(np.searchsorted(begins, start, side="right")) - 1
                runs[own].append((start - int(begins[own]), length, period))
            for words, own in zip(split, runs):
                kept = [words[i] for i in np.flatnonzero(kept_words(len(words), own))] if own else words
                rows.append({"runs": [dict(zip(("start", "length", "period"), r)) for r in own], "collapsed": b" ".join(kept).decode()})
        run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        return pa.array(rows, pa.struct([("runs", pa.list_(run)), ("collapsed", pa.string())]))

    return found(F.col(text))
