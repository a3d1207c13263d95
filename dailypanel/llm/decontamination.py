"""Benchmark decontamination by pigeonhole edit matching.

An item that occurs in a text with at most k edits, cut into k + 1 pieces,
leaves at least one piece untouched. All pieces are searched for at once; where
one is found, the bit-parallel algorithm of Myers computes how many edits the
best match of the whole item around that place needs.

Short pieces are often found by chance. Of two halves of an item's pieces, one must match with fewer
edits than it has pieces, or the whole has too many; the same holds for the halves of that half. So ever larger
groups of pieces around a hit are checked, and most chance hits fail at the first one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypanel.llm.common import read

#: Characters of benchmark text that one pass over the documents looks for; a larger benchmark takes several passes.
PASS_CHARS = 4_000_000
#: Characters below which an item is searched without edits.
EXACT_BELOW = 40


def normal(text: str) -> str:
    """Lower case, with each run of white space as one space."""
    return " ".join(text.lower().split())


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``edits`` + 1 pieces of nearly equal length, each with its position."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def fewest_edits(item: str, text: str) -> int:
    """Fewest edits between ``item`` and any part of ``text``."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score, best = full, 0, len(item), len(item)
    for c in text:
        equal = masks.get(c, 0)
        vertical = equal | down
        equal = (((equal & up) + up) ^ up) | equal
        rise, fall = down | (full & ~(equal | up)), up & equal
        score += bool(rise & top) - bool(fall & top)
        best = min(best, score)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = fall | (full & ~(vertical | rise)), rise & vertical
    return best


def groups_around(bounds: Sequence[int], piece: int) -> list[tuple[int, int, int]]:
    """The halves, quarters and so on of the pieces that hold ``piece``: (start, end, edits allowed), smallest first, with the piece itself."""
    low, high, found = 0, len(bounds) - 1, []
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (low, middle) if piece < middle else (middle, high)
        found.append((bounds[low], bounds[high], high - low - 1))
    return found[::-1]


class _Surroundings:
    """What must stand around a piece of an item for the hit to count."""

    def __init__(self, item: str, bounds: Sequence[int], piece: int):
        (start, end, _), *groups = groups_around(bounds, piece) or [(0, len(item), 0)]
        self.groups = [(a, b, edits, item[a:b]) for a, b, edits in groups]
        self.beside = None
        if groups:
            a, b, edits = groups[0]
            a, b = (end, b) if a == start else (a, start)
            self.beside = a - edits, b + edits, [part for _, part in pieces(item[a:b], edits)]

    def near(self, text: str, at: int) -> bool:
        """Whether the groups match in ``text``, where the item would begin at ``at``."""
        if self.beside:
            begin, end, parts = self.beside
            window = text[max(0, at + begin):max(0, at + end)]
            if not any(part in window for part in parts):
                return False
        return all(fewest_edits(group, text[max(0, at + a - edits):max(0, at + b + edits)]) <= edits for a, b, edits, group in self.groups)


def whole_words(text: str, begin: int, end: int) -> bool:
    """Whether no word of ``text`` goes on across either end of the part."""
    return not (text[max(0, begin - 1):begin + 1].isalnum() and begin) and not (text[end - 1:end + 1].isalnum() and end < len(text))


class _Finder:
    """Items and the automaton of their pieces."""

    def __init__(self, items: Sequence[tuple[int, str]], edit_share: float):
        self.items = [(item_id, text, int(len(text) * edit_share) if len(text) >= EXACT_BELOW else 0) for item_id, text in items]
        places: dict[str, list[tuple[int, int, _Surroundings]]] = {}
        for n, (_, text, edits) in enumerate(self.items):
            cut = pieces(text, edits)
            bounds = [start for start, _ in cut] + [len(text)]
            for i, (start, piece) in enumerate(cut):
                places.setdefault(piece, []).append((n, start, _Surroundings(text, bounds, i)))
        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, (len(piece), where))
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int, int]]:
        """(item id, fewest edits) for every item found within its error budget."""
        windows: dict[int, list[list[int]]] = {}
        for last, (length, where) in self.automaton.iter(text):
            for n, start, around in where:
                if not around.near(text, last + 1 - length - start):
                    continue
                _, item, edits = self.items[n]
                begin = max(0, last + 1 - length - start - edits)
                end = last + 1 - length - start + len(item) + edits
                known = windows.setdefault(n, [])
                if edits and known and begin <= known[-1][1]:
                    known[-1][1] = max(known[-1][1], end)
                    known[-1][0] = min(known[-1][0], begin)
                else:
                    known.append([begin, end])
        found = []
        for n, spans in windows.items():
            item_id, item, edits = self.items[n]
            if not edits:
                if any(whole_words(text, begin, end) for begin, end in spans):
                    found.append((item_id, 0))
                continue
            distance = min(fewest_edits(item, text[begin:end]) for begin, end in spans)
            if distance <= edits:
                found.append((item_id, distance))
        return found


@lru_cache(maxsize=2)
def _finder(items: tuple[tuple[int, str], ...], edit_share: float) -> _Finder:
    return _Finder(items, edit_share)


def _scan(items: tuple[tuple[int, str], ...], edit_share: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _finder(items, edit_share)
        for batch in batches:
            rows = [(doc_id, item_id, distance) for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                    if text for item_id, distance in finder.find(normal(text))]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(3)],
                                             names=["doc_id", "item_id", "edits"])
    return run


def find_leaks(documents: DataFrame, benchmark: DataFrame, edit_share: float = 0.1) -> DataFrame:
    """Documents that contain a benchmark item with edits for at most ``edit_share`` of its characters.

    Returns (doc_id, item_id, edits) for each document and item; case and white
    space do not count. Items shorter than ``EXACT_BELOW``, which ordinary text comes close to
    by chance, must occur unchanged and as whole words. Null and empty texts are ignored; repeated rows are reported as often as they
    occur, and an empty table on either side gives no rows. The benchmark is sent to all tasks in passes of ``PASS_CHARS`` characters.
    """
    items = (benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null").distinct()
             .orderBy("item_id", "text"))
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found, block, size = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, edits long"), [], 0
    for row in items.toLocalIterator():
        text = normal(row.text)
        if text:
            block.append((row.item_id, text))
            size += len(text)
        if size >= PASS_CHARS:
            found = found.union(docs.mapInArrow(_scan(tuple(block), edit_share), found.schema))
            block, size = [], 0
    return found.union(docs.mapInArrow(_scan(tuple(block), edit_share), found.schema)) if block else found


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document and the benchmark items found in it, with the number of edits."""
    return find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
