"""Removal of long passages that an earlier document has too, located with Aho-Corasick automata.

1. Every run of 50 words holds a sampled phrase of 25 words, chosen by its
   hash alone. Documents that share no such phrase share no passage and are done.
2. In the others, the runs around shared phrases are compared by hash. Those found
   in two or more documents are confirmed; their home is the earliest one.
   Neighbouring runs with one home make a passage.
3. Each task compiles the passages that its documents share into an automaton of
   25-word phrases, reads the documents through it, and widens each hit to the whole match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypanel.llm.common import binary, read, stored, window_hashes, word_hashes

#: Words in the shortest passage that is removed, and in the phrases that lead to it.
PASSAGE, PHRASE = 50, 25
#: Documents that share an automaton.
TOGETHER = 500


def sampled_phrases(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the phrases with the smallest hash in any run of ``PASSAGE`` words."""
    phrases = window_hashes(words, PHRASE).view(np.int64)
    reach = PASSAGE - PHRASE + 1
    if len(phrases) < reach:
        return phrases[:0], np.empty(0, np.int64)
    least = np.lib.stride_tricks.sliding_window_view(phrases, reach).argmin(axis=1)
    at = np.unique(least + np.arange(len(least)))
    return phrases[at], at


def _phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(sampled_phrases(word_hashes(text))[0]) for text in binary(batch, "text")]
        owner = np.repeat(batch.column("doc_id").to_numpy(), [len(f) for f in found])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(owner)], names=["phrase", "doc_id"])


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct runs of ``PASSAGE`` words around the shared phrases of each document: (run, doc_id)."""
    for batch in batches:
        for doc_id, text, shared in zip(batch.column("doc_id").to_pylist(), binary(batch, "text"), batch.column("shared")):
            words = word_hashes(text)
            phrases, at = sampled_phrases(words)
            runs = window_hashes(words, PASSAGE).view(np.int64)
            near = np.zeros(len(runs) + 1, np.int64)
            hits = at[np.isin(phrases, shared.values.to_numpy())]
            np.add.at(near, np.maximum(0, hits - (PASSAGE - PHRASE)), 1)
            np.add.at(near, np.minimum(len(runs), hits + 1), -1)
            found = np.unique(runs[np.cumsum(near[:-1]) > 0])
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(len(found), doc_id, np.int64))],
                                             names=["run", "doc_id"])


def _passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words (hashed) of each passage of a home document. A passage is named by its smallest run."""
    for batch in batches:
        for home, text, confirmed in zip(batch.column("doc_id").to_pylist(), binary(batch, "text"), batch.column("runs")):
            words = word_hashes(text)
            runs = window_hashes(words, PASSAGE).view(np.int64)
            starts = np.flatnonzero(np.isin(runs, confirmed.values.to_numpy()))
            parts = [p for p in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1) if len(p)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([home] * len(parts), pa.int64()), pa.array([runs[p].min() for p in parts], pa.int64()),
                 pa.array([words[p[0]:p[-1] + PASSAGE].view(np.int64) for p in parts], pa.list_(pa.int64()))],
                names=["home", "passage", "words"])


def _passage_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct runs of each passage: (run, passage)."""
    for batch in batches:
        for passage, words in zip(batch.column("passage").to_pylist(), batch.column("words")):
            runs = np.unique(window_hashes(words.values.to_numpy().view(np.uint64), PASSAGE).view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(np.full(len(runs), passage, np.int64))], names=["run", "passage"])


def repeated_words(documents: list[np.ndarray], passages: list[list[np.ndarray]]) -> list[np.ndarray]:
    """For each document (hashed words), a mask of the words in runs that it shares with its own ``passages``."""
    known: list[np.ndarray] = []
    places: dict[tuple[int, ...], list[tuple[int, int, int]]] = {}
    for owner, own in enumerate(passages):
        for passage in own:
            small = (passage & 0x7FFFFFFF).tolist()
            for start in range(0, len(small) - PHRASE + 1, PHRASE):
                places.setdefault(tuple(small[start:start + PHRASE]), []).append((owner, len(known), start))
            known.append(passage)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for phrase, where in places.items():
        by_owner: dict[int, list[tuple[int, int]]] = {}
        for owner, passage, start in where:
            by_owner.setdefault(owner, []).append((passage, start))
        automaton.add_word(phrase, by_owner)
    if places:
        automaton.make_automaton()
    masks = []
    for n, words in enumerate(documents):
        mask, matched = np.zeros(len(words), bool), {}
        for last, where in automaton.iter(tuple((words & 0x7FFFFFFF).tolist())) if places and passages[n] else ():
            for passage, start in where.get(n, ()):
                shift = last + 1 - PHRASE - start
                if matched.get((passage, shift), -1) >= last:
                    continue
                low, high = max(0, shift), min(len(words), shift + len(known[passage]))
                differ = np.flatnonzero(words[low:high] != known[passage][low - shift:high - shift]) + low
                at = np.searchsorted(differ, last)
                begin = differ[at - 1] + 1 if at else low
                end = differ[at] if at < len(differ) else high
                matched[passage, shift] = end - 1
                if end - begin >= PASSAGE:
                    mask[begin:end] = True
        masks.append(mask)
    return masks


def _clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, TOGETHER):
            batch = whole.slice(at, TOGETHER)
            texts = binary(batch, "text")
            passages = [[np.asarray(p, np.int64) for p in own or ()] for own in batch.column("passages").to_pylist()]
            masks = repeated_words([word_hashes(t).view(np.int64) if p else np.empty(0, np.int64) for t, p in zip(texts, passages)], passages)
            rows = []
            for text, mask in zip(texts, masks):
                words = (text or b"").split()
                kept = [w for w, gone in zip(words, mask) if not gone] if mask.any() else words
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")] + [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string()))],
                names=["doc_id", "n_words", "n_removed", "kept"])


CLEANED = "doc_id long, n_words long, n_removed long, kept string"


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """Each document's words without the passages of 50 or more words that an earlier document has.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the words left,
    joined by one space). Earlier means a smaller ``doc_id``; what counts is the input, not what is
    left of it. A null text has no words. Rows without doc_id are left whole, and rows with equal
    doc_id don't count as earlier than each other.
    """
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = docs.where("doc_id is not null")
    phrases = known.mapInArrow(_phrases, "phrase long, doc_id long")
    common = phrases.groupBy("phrase").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    shared = (phrases.join(common.select("phrase"), "phrase").groupBy(F.col("doc_id").alias("id"))
              .agg(F.collect_set("phrase").alias("shared")))
    marked = docs.join(shared, F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "shared")
    suspects = stored(marked.where("shared is not null"), "suspects")

    runs = stored(suspects.mapInArrow(_runs, "run long, doc_id long"), "runs")
    homes = runs.groupBy("run").agg(F.min("doc_id").alias("home"), F.max("doc_id").alias("last")).where("home < last")
    own = homes.groupBy(F.col("home").alias("doc_id")).agg(F.collect_list("run").alias("runs"))
    passages = stored(suspects.join(own, "doc_id").select("doc_id", "text", "runs")
                      .mapInArrow(_passages, "home long, passage long, words array<long>"), "passages")
    holders = passages.select("passage", "words").mapInArrow(_passage_runs, "run long, passage long")
    shares = runs.join(holders, "run").select("doc_id", "passage").distinct()
    wanted = (shares.join(passages, "passage").where("doc_id > home").groupBy(F.col("doc_id").alias("id"))
              .agg(F.collect_list("words").alias("passages")))
    repeated = suspects.join(wanted, F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "passages")
    clean = (docs.join(suspects.select(F.col("doc_id").alias("id")).distinct(), F.col("doc_id") == F.col("id"), "left_anti")
             .withColumn("passages", F.lit(None).cast("array<array<long>>")))
    return clean.unionByName(repeated).mapInArrow(_clean, CLEANED)


def passage_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's word counts before and after passage deduplication, with a digest of what is kept."""
    return without_repeated_passages(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
