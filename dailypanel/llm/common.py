"""What the corpus operators share: reading tables, scratch tables, word hashes and connected components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypanel.session import new_work_dir

#: Odd multiplier that combines the hashes of neighbouring words (modulo 2**64).
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Links whose components a task finds at once, in memory.
LINKS_AT_ONCE = 1_000_000


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared scratch folder and read it back.

    This cuts the lineage: later jobs neither repeat the work nor depend on
    any executor that did it.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def word_hashes(text: bytes | None, fold_case: bool = False) -> np.ndarray:
    """64-bit hashes of the words of a UTF-8 text.

    Words are runs of anything but space, tab, line feed, vertical tab, form
    feed and carriage return, which is what ``bytes.split`` separates.
    ``fold_case`` lower-cases A-Z only.
    """
    if not text:
        return np.empty(0, np.uint64)
    words = (text.lower() if fold_case else text).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive words, in order; none if there are fewer words."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:count].copy()
    for k in range(1, width):
        out *= MULTIPLIER
        out += hashes[k:k + count]
    return out


def binary(batch: pa.RecordBatch, name: str) -> list[bytes | None]:
    """A text column as UTF-8 bytes, without decoding it."""
    column = batch.column(name)
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()


def by_group(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by ``key`` so that no key is cut between two tables.

    A table may hold many keys; memory is that of one batch and of the last key's rows.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(key)
        last = column[batch.num_rows - 1]
        if held and held[-1].column(key)[held[-1].num_rows - 1] == last:
            held.append(batch)
            continue
        values = column.to_numpy(zero_copy_only=False)
        cut = int(np.flatnonzero(values != last.as_py())[-1]) + 1 if (values != last.as_py()).any() else 0
        if cut:
            held.append(batch.slice(0, cut))
        if held:
            yield pa.Table.from_batches(held)
        held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the links (a[i], b[i]) and, for each, the smallest node of its component."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while (root[x] != root[y]).any():
        np.minimum.at(root, np.maximum(root[x], root[y]), np.minimum(root[x], root[y]))
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def _forests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace links (a, b) by (node, root) within each block of ``LINKS_AT_ONCE`` links."""
    def forest() -> pa.RecordBatch:
        a, b = (np.concatenate([batch.column(k).to_numpy() for batch in held]) for k in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in smallest_reachable(a, b)], names=["node", "root"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= LINKS_AT_ONCE:
            yield forest()
            held = []
    if held:
        yield forest()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Components of an undirected graph: (node, root), root being the smallest node reachable.

    ``links`` holds pairs of node ids; pairs with a null are ignored. Each round,
    tasks find the components of the links they hold; the links are written first,
    so that a task reads many small files at once. A node that several
    tasks know then has several roots: it keeps the smallest, the others are linked to that
    one, and every node moves on to the root of its root. The rounds end when every node has one root.
    A node has at most one row for each block of links, so a hub needs no large group.
    """
    links = links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")).where("a is not null and b is not null")
    while True:
        known = stored(stored(links, "links").mapInArrow(_forests, "node long, root long").groupBy("node")
                       .agg(F.min("root").alias("root"), F.collect_set("root").alias("roots")), "roots")
        if known.where("size(roots) > 1").isEmpty():
            return known.select("node", "root")
        moved = known.where("node <> root").select(F.col("node").alias("via"), F.col("root").alias("next"))
        jumps = known.join(moved, F.col("root") == F.col("via"), "left").select("node", F.coalesce("next", "root"))
        hooks = known.where("size(roots) > 1").select(F.explode("roots").alias("other"), "root").where("other <> root")
        links = jumps.union(hooks.distinct()).toDF("a", "b")
