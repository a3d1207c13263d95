"""Similarity join of documents on word n-grams, by T-occurrence search (DivideSkip).

A document is the set of its distinct shingles (runs of five words). Two
documents link when their Jaccard similarity reaches a percentage. A link
needs a minimum number T of common shingles, so a document's partners are the
documents that occur at least T times in the inverted lists of its shingles.

The join is exact and never lists the pairs of a group of copies:

1. Equal sets are one node. A node whose sampled shingles (those with the
   smallest hashes) are too rarely found in other nodes has no partner and is left out.
2. Linked nodes share one of their rarest shingles. Nodes connected by such
   lists are a family, and a task searches each family.
3. In a family too large for that, every node visits three of its lists, whose
   links become components. Only lists that still join different components are then
   searched in full: lists with much the same members together, long ones block by block.

Hashes have 64 bits. Rows with equal ``doc_id`` count as documents of their own.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypanel.llm.common import binary, by_group, connected_components, read, stored, window_hashes, word_hashes

#: DivideSkip's cost ratio of probing a long list to merging it; high, as merging is the cheaper per document here.
PROBE_COST = 4.0
#: Members of inverted lists that are always merged with a heap.
HEAPED = 2000
#: Inverted lists of this length and more count as equally long when a document's rarest ones are chosen.
LONG_LIST = 100_000
#: Documents of one inverted list that a task searches at once.
BLOCK = 2000
#: Documents of a family that one task searches whole; larger families are searched list by list, by many tasks.
FAMILY = 200


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes; with fewer words than ``width``, the whole sequence is one."""
    words = word_hashes(text, fold_case=True)
    return np.unique(window_hashes(words, min(width, len(words) or 1)).view(np.int64))


def set_key(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63


def _fingerprints(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, width) for text in binary(batch, "text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_key(s) for s in sets], pa.int64())], names=["doc_id", "n_shingles", "node"])
    return run


def _questions(width: int, percent: int):
    """Sampled shingles as rows that ask whether another node has them.

    ``found`` is 0 for a question. Shingles of several nodes of one batch are
    answered here: the counts go out under the node's own key, and one row
    with -1 tells the other tasks that the shingle is shared. So a shingle
    that very many documents hold sends one row per batch.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            nodes, samples = [], []
            for text in binary(batch, "text"):
                shingles = shingle_set(text, width)
                node, size = set_key(shingles), len(shingles)
                if size and node not in seen:
                    seen.add(node)
                    nodes.append(node)
                    samples.append(shingles[:size - -(-size * percent // 100) + size // 10 + 1])
            if not nodes:
                continue
            shingle, at, times = np.unique(np.concatenate(samples), return_inverse=True, return_counts=True)
            owner = np.repeat(np.arange(len(nodes)), [len(s) for s in samples])
            shared = times[at] > 1
            known = np.bincount(owner[shared], minlength=len(nodes))
            keys, told = np.array(nodes, np.int64), shingle[times > 1]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (
                (shingle[at[~shared]], told, keys[known > 0]),
                (keys[owner[~shared]], told, keys[known > 0]),
                (np.zeros((~shared).sum(), np.int64), np.full(len(told), -1), known[known > 0]))],
                names=["shingle", "node", "found"])
    return run


def _answers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in by_group(batches, "shingle"):
        shingle, node, found = (table.column(c).to_numpy() for c in ("shingle", "node", "found"))
        starts = np.flatnonzero(np.r_[True, shingle[1:] != shingle[:-1]])
        shared = ((np.minimum.reduceat(node, starts) != np.maximum.reduceat(node, starts))
                  | (np.minimum.reduceat(found, starts) < 0))
        hit = (found == 0) & np.repeat(shared, np.diff(np.r_[starts, len(shingle)]))
        nodes, times = np.unique(node[hit], return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([nodes, node[found > 0]])), pa.array(np.concatenate([times, found[found > 0]]))],
            names=["node", "found"])


def _sets(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, width) for text in binary(batch, "text")]
            yield pa.RecordBatch.from_arrays([pa.array([set_key(s) for s in sets], pa.int64()),
                                              pa.array(sets, pa.list_(pa.int64()))], names=["node", "shingles"])
    return run


def _shared(most: int):
    """Postings sorted by shingle, each with the length of its shingle's inverted list; lists of one node are left out.

    Lists of ``most`` nodes or more count as that long, so no more of a list is held at once.
    """
    def sent(node: np.ndarray, times: np.ndarray, shingle: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(node), pa.array(times), pa.array(shingle)], names=["node", "times", "shingle"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = node = np.empty(0, np.int64)
        long = None
        for batch in batches:
            shingle = np.concatenate([shingle, batch.column("shingle").to_numpy()])
            node = np.concatenate([node, batch.column("node").to_numpy()])
            more = np.searchsorted(shingle, long, "right") if long is not None else 0
            starts = np.flatnonzero(np.r_[True, shingle[1:] != shingle[:-1]]) if len(shingle) else np.zeros(1, np.int64)
            times = np.minimum(np.diff(np.r_[starts, len(shingle)]), most).repeat(np.diff(np.r_[starts, len(shingle)]))
            times[:more] = most
            done = len(shingle) if len(shingle) - starts[-1] >= most or more == len(shingle) else starts[-1]
            if done == len(shingle) and done:
                long = shingle[-1]
            told = np.flatnonzero(times[:done] > 1)
            yield sent(node[told], times[told], shingle[told])
            shingle, node = shingle[done:], node[done:]
        if len(node) > 1:
            yield sent(node, np.full(len(node), len(node)), shingle)
    return run


def _merged(lists: list[np.ndarray], count: int) -> tuple[np.ndarray, np.ndarray]:
    """The members of sorted ``lists`` and how often each occurs, by a heap merge.

    In a large family, lists together longer than the number of sets are
    counted with one counter for each set, which gives the same answer in less time.
    """
    if sum(map(len, lists)) < max(count, HEAPED):
        runs = [(y, sum(1 for _ in same)) for y, same in groupby(heapq.merge(*(x.tolist() for x in lists)))]
        members, times = np.array(runs, np.int64).reshape(-1, 2).T
        return members, times
    times = np.bincount(np.concatenate(lists), minlength=count)
    members = np.flatnonzero(times)
    return members, times[members]


def occurrence_links(sets: list[np.ndarray], groups: list[int], percent: int) -> list[tuple[int, int]]:
    """Links that join ``sets`` into components, given those already joined (equal ``groups``).

    For each set, the short inverted lists of its shingles are merged; sets
    that occur often enough there are looked up in the long lists by binary
    search. Sets of the same component are not compared. The sets of the
    largest component come last, and the search ends when all sets not yet
    queried are in one component, since every other pair has been seen from one side.
    """
    sizes = np.array([len(s) for s in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    new = np.r_[True, shingles[order][1:] != shingles[order][:-1]]
    starts = np.flatnonzero(new)
    lengths = np.diff(np.r_[starts, len(shingles)])
    members = np.repeat(np.arange(len(sets)), sizes)[order]
    list_of = np.empty(len(shingles), np.int64)
    list_of[order] = np.cumsum(new) - 1
    ends = np.cumsum(sizes)

    component = np.unique(groups, return_inverse=True)[1]
    waiting = np.bincount(component)
    queried = np.zeros(len(sets), bool)
    links = []
    while np.count_nonzero(waiting) > 1:
        x = int(np.argmin(queried | (component == waiting.argmax())))
        queried[x] = True
        own = list_of[ends[x] - sizes[x]:ends[x]]
        own = own[lengths[own] > 1]
        least = -(-int(sizes[x]) * percent // 100)
        if len(own) >= least:
            own = own[np.argsort(lengths[own], kind="stable")]
            n_long = min(least - 1, int(least / (PROBE_COST * math.log2(lengths[own[-1]]) + 1)))
            lists = [members[i:i + n] for i, n in zip(starts[own].tolist(), lengths[own].tolist())]
            found, times = _merged(lists[:len(own) - n_long], len(sets))
            other = component[found] != component[x]
            found, times = found[other], times[other]
            for left in range(n_long, 0, -1):
                able = times >= least - left
                found, times = found[able], times[able]
                if not len(found):
                    break
                long = lists[-left]
                times = times + (long[np.minimum(np.searchsorted(long, found), len(long) - 1)] == found)
            for y in found[100 * times >= percent * (sizes[x] + sizes[found] - times)].tolist():
                a, b = component[x], component[y]
                if a != b:
                    links.append((x, y))
                    component[component == b] = a
                    waiting[a] += waiting[b]
                    waiting[b] = 0
        waiting[component[x]] -= 1
    return links


def _search(percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_group(batches, "task"):
            task, node = table.column("task").to_numpy(), table.column("node").to_numpy()
            groups, column = table.column("root").to_pylist(), table.column("shingles")
            starts = np.flatnonzero(np.r_[True, task[1:] != task[:-1]]).tolist() + [len(task)]
            links = []
            for a, b in zip(starts, starts[1:]):
                if b - a > 1:
                    sets = [np.asarray(s.values) for s in column.slice(a, b - a)]
                    links += [(node[a + x], node[a + y]) for x, y in occurrence_links(sets, groups[a:b], percent)]
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in links], pa.int64()) for k in (0, 1)],
                                             names=["a", "b"])
    return run


def _searched(visits: DataFrame, sets: DataFrame, percent: int, across: bool) -> DataFrame:
    """Links found in each list of ``visits`` (list, node, root); ``across`` also searches between blocks."""
    sizes = visits.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("n"))
    placed = (visits.join(sizes.where("n > 1"), "list")
              .withColumn("block", F.pmod(F.xxhash64("node", "list"), F.col("blocks"))))
    if across:
        placed = (placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                  .where("blocks = 1 or other <> block"))
    else:
        placed = placed.withColumn("other", F.col("block"))
    return (placed.select("node", "root", F.xxhash64("list", F.least("block", "other"), F.greatest("block", "other"))
                          .alias("task"))
            .join(sets, "node").repartition("task").sortWithinPartitions("task")
            .mapInArrow(_search(percent), "a long, b long"))


def _large_family_links(rare: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the nodes of ``rare`` (node, lists), found list by list.

    The many lists of a group of near copies have nearly the same members.
    Lists are therefore searched together when they have the same leader, the
    member with the smallest hash, which happens the more often the more they overlap.
    """
    picks = F.array(*[F.array_min(F.transform("lists", lambda s, k=k: F.struct(F.xxhash64(s, F.lit(k)), s.alias("s"))))
                      .getField("s") for k in range(3)])
    first = rare.select("node", F.col("node").alias("root"), F.explode(F.array_distinct(picks)).alias("list"))
    links = stored(_searched(first, sets, percent, across=False), "links")
    roots = connected_components(links, "a", "b")
    lists = (rare.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"),
                                                     F.explode("lists").alias("list")))
    leaders = (lists.groupBy("list").agg(F.min_by("node", F.xxhash64("node")).alias("leader"),
                                         F.min("root").alias("low"), F.max("root").alias("high"))
               .where("low <> high").select("list", "leader"))
    visits = lists.join(leaders, "list").select(F.col("leader").alias("list"), "node", "root").distinct()
    return links.union(_searched(visits, sets, percent, across=True))


def similar_documents(documents: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Classes of near-duplicate documents.

    Returns one row per row of ``documents`` (columns ``doc_id`` and ``text``;
    others are ignored): ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` that links lead to. A null or wordless text has no
    shingles and links with nothing.
    """
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    prints = stored(docs.mapInArrow(_fingerprints(width), "doc_id long, n_shingles long, node long"), "fingerprints")
    answers = (docs.select("text").mapInArrow(_questions(width, percent), "shingle long, node long, found long")
               .repartition("shingle").sortWithinPartitions("shingle")
               .mapInArrow(_answers, "node long, found long"))
    found = answers.groupBy("node").agg(F.sum("found").alias("found"))
    chosen = (prints.where("n_shingles > 0").groupBy("node")
              .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
              .join(found, "node").where(F.expr(f"found > floor(floor(n * {percent} / 100) / 10)")))
    chosen = stored(chosen.select(F.col("doc_id").alias("chosen")).distinct(), "chosen")
    sets = stored(docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("chosen")), "left_semi").select("text")
                  .mapInArrow(_sets(width), "node long, shingles array<long>"), "sets")

    postings = (sets.select("node", F.explode("shingles").alias("shingle")).repartition("shingle").sortWithinPartitions("shingle")
                .mapInArrow(_shared(LONG_LIST), "node long, times long, shingle long"))
    size = sets.select("node", F.size("shingles").alias("n"))
    rare = (postings.groupBy("node")
            .agg(F.sort_array(F.collect_set(F.struct("times", "shingle"))).alias("lists"))
            .join(size, "node")
            .withColumn("take", F.expr(f"cast(size(lists) - ceil(n * {percent} / 100) + 1 as int)")).where("take > 0")
            .select("node", F.slice("lists", F.lit(1), F.col("take")).getField("shingle").alias("lists")))
    rare = stored(rare, "rare")

    lists = rare.select("node", F.explode("lists").alias("list"))
    firsts = lists.groupBy("list").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    families = connected_components(lists.join(firsts, "list").select("node", "first").distinct(), "node", "first")
    large = stored(families.groupBy("root").count().where(F.col("count") > FAMILY).select("root"), "large")
    links = stored(_searched(families.join(large, "root", "left_anti").select(F.col("root").alias("list"), "node", F.col("node").alias("root")),
                             sets, percent, across=False), "links")
    if not large.isEmpty():
        members = families.join(large, "root", "left_semi").select("node")
        links = links.union(_large_family_links(stored(rare.join(members, "node", "left_semi"), "rare"), sets, percent))
    roots = connected_components(links, "a", "b")

    labelled = prints.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = labelled.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return labelled.join(smallest, "root", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its shingle count and the smallest document of its near-duplicate class."""
    return similar_documents(read(spark, tables_dir, "documents"))
