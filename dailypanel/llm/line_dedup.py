"""Line deduplication by aligning pairs of overlapping documents.

A block of lines is deleted if an earlier document has the same lines in a row.
Every such block is made up of short runs: for each of its lines, the
shortest run from there on, or else the shortest run up to the block's end, that has enough
characters. Such a run depends on its own lines only, so both documents have it.

1. Runs are compared by hash. A document is paired with the earliest document of each run that it shares.
2. The shared lines of a pair are aligned by patience diff, and common blocks leave the later document.
   What is left (blocks in another order) is aligned again, until no common block remains.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypanel.llm.common import MULTIPLIER, binary, read, stored
from dailypanel.llm.patience import aligned

#: Undoes a multiplication by ``MULTIPLIER`` (modulo 2**64).
INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 2**64))


def shortest_runs(text: bytes, least_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, first lines and ends (exclusive) of the shortest runs of lines with ``least_chars`` characters.

    They are the shortest ones from each line on and up to each line. Hashes come from
    running sums, so a run's length does not matter.
    """
    lines = text.split(b"\n")
    n = len(lines)
    chars = np.zeros(n + 1, np.int64)
    np.cumsum(np.fromiter(map(len, text.decode(errors="replace").split("\n")), np.int64, n), out=chars[1:])
    at = np.arange(n)
    end = np.maximum(np.searchsorted(chars, chars[:-1] + least_chars), at + 1)
    start = np.minimum(np.searchsorted(chars, chars[1:] - least_chars, "right") - 1, at)
    forward, backward = end <= n, start >= 0
    backward[backward] = end[start[backward]] != at[backward] + 1
    first, last = np.concatenate([at[forward], start[backward]]), np.concatenate([end[forward], at[backward] + 1])
    powers, inverses = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, m)])) for m in (MULTIPLIER, INVERSE))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(np.fromiter(map(xxhash.xxh3_64_intdigest, lines), np.uint64, n) * powers, out=sums[1:])
    return ((sums[last] - sums[first]) * inverses[first]).view(np.int64), first, last


def _runs(least_chars: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [shortest_runs(text, least_chars) for text in binary(batch, "text")]
                owner = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).take(owner) for k in ("doc_id", "version")), *(pa.array(np.concatenate(c)) for c in zip(*found))],
                    names=["doc_id", "version", "run", "start", "end"])
    return run


def common_lines(runs: Iterable[tuple[int, int, int]]) -> set[int]:
    """Lines of a document in blocks that an earlier one has too, by aligning the two.

    A run (start, end, at) says that lines ``start`` to ``end`` (exclusive) equal the earlier document's lines from ``at`` on. Other lines
    have no counterpart, so the runs are all that the alignment needs to know of both texts. A repeated run is aligned
    once and leaves all its places.
    """
    places: dict[tuple[int, int], list[int]] = {}
    for start, end, at in runs:
        places.setdefault((at, end - start), []).append(start)
    same: dict[int, int] = {}

    def line(x: int) -> int:
        """One name for all lines known to be equal; the earlier document's are negative."""
        while same.setdefault(x, x) != x:
            same[x] = x = same[same[x]]
        return x

    for (at, size), starts in places.items():
        for start in starts:
            for k in range(size):
                same[line(start + k)] = line(-1 - at - k)
    gone: set[int] = set()
    left, alone = [(starts[0], at, size) for (at, size), starts in places.items()], False
    while left:
        done = set()
        for group in ([run] for run in left) if alone else [left]:
            own = sorted({start + k for start, _, size in group for k in range(size)})
            other = sorted({at + k for _, at, size in group for k in range(size)})
            match = {own[i]: other[j] for i, j in aligned([line(x) for x in own], [line(-1 - x) for x in other])}
            done.update(run for run in group if all(match.get(run[0] + k) == match.get(run[0], -size) + k for k in range(run[2])))
        for _, at, size in done:
            gone.update(start + k for start in places[at, size] for k in range(size))
        alone = 2 * len(done) < len(left)
        left = [run for run in left if run not in done]
    return gone


def _marks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the runs that each document shares by one flag for each line up to the last one to be deleted."""
    for batch in batches:
        marks = []
        for runs in batch.column("runs"):
            columns = {k: runs.values.field(k).to_numpy() for k in ("first", "other", "start", "end", "at")}
            order = np.lexsort((columns["other"], columns["first"]))
            first, other, start, end, at = (c[order] for c in columns.values())
            cuts = np.flatnonzero(np.r_[True, (first[1:] != first[:-1]) | (other[1:] != other[:-1]), True]).tolist()
            mark = np.zeros(end.max(), bool)
            for a, b in zip(cuts, cuts[1:]):
                mark[list(common_lines(zip(start[a:b].tolist(), end[a:b].tolist(), at[a:b].tolist())))] = True
            marks.append(mark)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("version"), pa.array(marks, pa.list_(pa.bool_()))],
                                         names=["doc_id", "version", "repeated"])


def repeated_lines(documents: DataFrame, least_chars: int = 40) -> DataFrame:
    """(doc_id, version, repeated): a flag for each line, true where it is to be deleted, for documents that have any.

    ``version`` is the hash of the text, which tells rows with equal doc_id apart. Flags end with the last deleted line.
    Repeated runs are written before the join, which Spark can then broadcast or, for a very frequent run, split.
    """
    text = F.col("text").cast("string")
    runs = stored(documents.where("doc_id is not null and text is not null")
                  .select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("version"), text.alias("text"))
                  .mapInArrow(_runs(least_chars), "doc_id long, version long, run long, start long, end long"), "runs")
    first = stored(runs.groupBy("run").agg(F.min(F.struct("doc_id", "version", "start")).alias("home"), F.max("doc_id").alias("last"))
                   .where("home.doc_id < last"), "first")
    homes = first.select("run", F.col("home.doc_id").alias("first"), F.col("home.version").alias("other"), F.col("home.start").alias("at"))
    return (runs.join(homes, "run").where("first < doc_id")
            .groupBy("doc_id", "version").agg(F.collect_list(F.struct("first", "other", "start", "end", "at")).alias("runs"))
            .mapInArrow(_marks, "doc_id long, version long, repeated array<boolean>"))


def without_repeated_lines(documents: DataFrame, least_chars: int = 40) -> DataFrame:
    """``documents`` with blocks deleted from ``text`` that an earlier document (smaller doc_id) has too.

    Adds ``n_lines`` and ``n_removed``, replacing columns of these names. Blocks shorter than
    ``least_chars`` stay. A text of which nothing is left becomes empty; a null
    text or doc_id stays as it is, and rows with equal doc_id are not compared.
    """
    documents = documents.drop("n_lines", "n_removed")
    row = F.struct(*documents.columns)
    found = repeated_lines(documents, least_chars)
    text = F.col("row.text").cast("string")
    lines = F.split(text, "\n", -1)
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.coalesce(F.get("repeated", i), F.lit(False))), "\n")
    return (documents.select(row.alias("row"))
            .join(found, (F.col("row.doc_id") == F.col("doc_id")) & (F.xxhash64(text) == F.col("version")), "left")
            .select(*[F.when(F.col("repeated").isNull(), F.col("row.text")).otherwise(kept).alias(c) if c == "text" else F.col("row")[c].alias(c)
                      for c in documents.columns],
                    F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce(F.size(F.filter("repeated", lambda gone: gone)), F.lit(0)).cast("long").alias("n_removed")))


def line_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its text after line deduplication, and the numbers of lines before and removed."""
    return without_repeated_lines(read(spark, tables_dir, "documents")).select("doc_id", "n_lines", "n_removed", "text")
