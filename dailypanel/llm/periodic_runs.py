"""Periodic runs of words (a phrase said over and over), found with a suffix automaton and link-cut access.

Only stretches in which every window of words occurs twice can hold a run, so
each text is first narrowed to those. For a stretch:

1. Its suffix automaton is built; the suffix links form a tree.
2. Each word in turn recolours the path from its prefix's state to the root
   with its position. Paths of one colour are kept as splay trees, as link-cut
   trees do, so that all recolouring together takes O(n log n) steps.
3. A segment whose old colour is d words back, and whose longest suffix has m
   words, tells that the last m + d words have period d. Three periods make a
   run; it ends where the text stops telling so.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypanel.llm.common import binary, window_hashes, word_hashes

#: Words and periods in the shortest run.
WORDS, PERIODS = 24, 3
RUNS = "array<struct<start: long, length: long, period: long>>"


def repetitive_stretches(words: np.ndarray, shortest: int, periods: int) -> list[tuple[int, int]]:
    """Stretches (start, end) that hold all runs: every word lies in a window that occurs twice in the text.

    A run of n words with period q repeats its windows of up to n - q words.
    """
    width = -(-shortest * (periods - 1) // periods)
    windows = window_hashes(words, width)
    if len(windows) < 2:
        return []
    order = np.argsort(windows, kind="stable")
    equal = windows[order][1:] == windows[order][:-1]
    if not equal.any():
        return []
    change = np.zeros(len(words) + 1, np.int64)
    repeated = np.unique(np.concatenate([order[1:][equal], order[:-1][equal]]))
    np.add.at(change, repeated, 1)
    np.add.at(change, repeated + width, -1)
    covered = np.r_[False, np.cumsum(change[:-1]) > 0, False]
    edges = np.flatnonzero(covered[1:] != covered[:-1]).tolist()
    return [(a, b) for a, b in zip(edges[::2], edges[1::2]) if b - a >= shortest]


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """(link, length, ends): each state's suffix link and longest word count, and the state of each prefix.

    State 1 is the root; 0 stands for none.
    """
    link, length, follow, ends = [0, 0], [0, 0], [{}, {}], []
    last = 1
    for word in words:
        new = len(link)
        link.append(1)
        length.append(length[last] + 1)
        follow.append({})
        state = last
        while state and word not in follow[state]:
            follow[state][word] = new
            state = link[state]
        if state:
            target = follow[state][word]
            if length[target] > length[state] + 1:
                copy = len(link)
                link.append(link[target])
                length.append(length[state] + 1)
                follow.append(follow[target].copy())
                link[target] = copy
                while state and follow[state].get(word) == target:
                    follow[state][word] = copy
                    state = link[state]
                target = copy
            link[new] = target
        ends.append(new)
        last = new
    return link, length, ends


def periodic_runs(words: list[int], shortest: int = WORDS, periods: int = PERIODS) -> list[tuple[int, int, int]]:
    """Every maximal run (start, length, period) of at least ``shortest`` words and ``periods`` smallest periods."""
    up, length, ends = suffix_automaton(words)
    left, right, colour = [0] * len(up), [0] * len(up), [0] * len(up)

    def rotate(x: int) -> None:
        p = up[x]
        g = up[p]
        if left[g] == p:
            left[g] = x
        elif right[g] == p:
            right[g] = x
        else:
            colour[x] = colour[p]
        if left[p] == x:
            inner = left[p] = right[x]
            right[x] = p
        else:
            inner = right[p] = left[x]
            left[x] = p
        if inner:
            up[inner] = p
        up[p], up[x] = x, g

    def splay(x: int) -> None:
        while True:
            p = up[x]
            if left[p] != x and right[p] != x:
                return
            g = up[p]
            if left[g] == p or right[g] == p:
                rotate(p if (left[g] == p) == (left[p] == x) else x)
            rotate(x)

    found: dict[tuple[int, int], int] = {}
    for end, state in enumerate(ends, 1):
        below, x = 0, state
        while x:
            splay(x)
            before = colour[x]
            if before:
                period, longest = end - before, length[x]
                if longest >= (periods - 1) * period and longest + period >= shortest:
                    found[end - longest - period, period] = end
            colour[right[x]] = before
            right[x] = below
            below, x = x, up[x]
        splay(state)
        colour[state] = end
    return sorted((start, end - start, period) for (start, period), end in found.items())


def _collapsed(shortest: int, periods: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in binary(batch, "text"):
                words = (text or b"").split()
                hashes = word_hashes(text)
                runs = [(a + start, length, period) for a, b in repetitive_stretches(hashes, shortest, periods)
                        for start, length, period in periodic_runs(hashes[a:b].tolist(), shortest, periods)]
                kept = np.ones(len(words), bool)
                for start, length, period in runs:
                    kept[start + period:start + length] = False
                if runs:
                    words = [word for word, stays in zip(words, kept.tolist()) if stays]
                rows.append(([dict(zip(("start", "length", "period"), r)) for r in runs], b" ".join(words).decode()))
            runs_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([r for r, _ in rows], runs_type),
                                              pa.array([k for _, k in rows], pa.string())], names=["doc_id", "runs", "kept"])
    return run


def without_periodic_runs(documents: DataFrame, shortest: int = WORDS, periods: int = PERIODS) -> DataFrame:
    """Each document's periodic runs, and its words with every run cut down to its first period.

    Returns one row per row of ``documents`` (columns ``doc_id`` and ``text``;
    others are ignored): ``doc_id``, ``runs`` (word number, length and smallest
    period, in that order of sorting) and ``kept`` (the words left, joined by
    one space). A null, empty or short text has no runs; an empty table gives no rows. Repeated rows are
    handled each on its own. Memory follows the longest text.
    """
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(_collapsed(shortest, periods), f"doc_id long, runs {RUNS}, kept string")


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document: its number of runs, the run repeated most often, and digests of all runs and of the words kept.

    The run with the greatest length in periods counts as repeated most often
    (ties: the first one, then the shorter period); without runs its columns are null.
    """
    most = F.reduce("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"),
                    lambda best, r: F.when(best.isNull() | (r.length * best.period > best.length * r.period), r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    found = without_periodic_runs(documents).select("*", most.alias("most"), F.array_join(lines, "").alias("lines"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("kept", 256).alias("collapsed_sha256"))
