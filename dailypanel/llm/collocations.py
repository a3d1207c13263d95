"""Phrase collocations by the stripes pattern.

Every phrase keys a stripe: a counter of the words that follow it. The empty
phrase's stripe counts the words themselves. Tasks count what they hold and
send whole stripes; these are merged elementwise. An element is then the
count of the phrase one word longer, so the stripes give all that is needed: a
phrase's extensions, the counts of its parts, and the largest count among the
longer phrases that hold it.

Stripes of three- and four-word phrases leave out what cannot reach the least
count: a phrase is no more frequent than the pairs of words in it. The frequent pairs
are known to the tasks as a bit table of fixed size. When it fills up, more
phrases are counted and the result stays the same.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailypanel.llm.common import MULTIPLIER, binary, by_group, read, stored

#: Words in the longest phrase.
LONGEST = 4
#: Words that a task counts before it sends their stripes, and distinct words that it remembers.
WORDS_AT_ONCE, REMEMBERED = 2_000_000, 500_000
#: Size of the table of frequent pairs: 2**26 bits, sent to every executor as 8 MB.
PAIR_BITS = 26
#: Characters that end a piece; no phrase goes across them. 0xFF is no byte of UTF-8 text.
BREAK = b"\xff"
PIECES = bytes.maketrans(b".,;:!?\n\v\f\r", BREAK * 10)


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words (A-Z only), with ``BREAK`` between pieces."""
    return (text or b"").lower().translate(PIECES).replace(BREAK, b" \xff ").split()


def _with_lang(documents: DataFrame) -> DataFrame:
    return documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))


def word_key(lang: str, word: bytes) -> int:
    """The 64-bit hash that stands for a word of one language."""
    return xxhash.xxh3_64_intdigest(word, xxhash.xxh3_64_intdigest(lang))


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The empty phrase's stripe, one for each language: (lang, word, key, times)."""
    counts: dict[str, Counter[bytes]] = {}

    def sent() -> Iterator[pa.RecordBatch]:
        for lang, stripe in counts.items():
            stripe.pop(BREAK, None)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(stripe), pa.string()), pa.array([w.decode() for w in stripe], pa.string()),
                 pa.array(np.fromiter((word_key(lang, w) for w in stripe), np.uint64, len(stripe)).view(np.int64)),
                 pa.array(stripe.values(), pa.int64())], names=["lang", "word", "key", "times"])
        counts.clear()

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), binary(batch, "text")):
            counts.setdefault(lang, Counter()).update(words_of(text))
        if sum(map(len, counts.values())) >= REMEMBERED:
            yield from sent()
    yield from sent()


class _Keys(dict):
    """Word keys of one language, remembered."""

    def __init__(self, lang: str):
        self.seed = xxhash.xxh3_64_intdigest(lang)

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        key = self[word] = xxhash.xxh3_64_intdigest(word, self.seed)
        return key


def slot(phrase: np.ndarray, bits: int) -> np.ndarray:
    """A phrase's place in a table of 2**bits frequent pairs."""
    return (phrase * MULTIPLIER) >> np.uint64(64 - bits)


def _stripes(lengths: tuple[int, ...], buckets: int, at_once: int, frequent):
    """Stripes of the phrases one word shorter than each of ``lengths``, merged within the task.

    A row holds all stripes of one length whose phrases fall into one bucket: phrases, how many words follow each,
    those words, and their counts. Phrases and words are hashes.
    """
    def merged(words: np.ndarray, broken: np.ndarray) -> Iterator[pa.RecordBatch]:
        phrase, whole, pairs = words, ~broken, None
        for length in range(2, max(lengths) + 1):
            whole = whole[:-1] & ~broken[length - 1:]
            before, after = phrase[:-1], words[length - 1:]
            phrase = before * MULTIPLIER + after
            if length == 2 and frequent is not None:
                at = slot(phrase, len(frequent.value).bit_length() + 2)
                pairs = (frequent.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
                whole = whole & pairs
            elif pairs is not None:
                whole = whole & pairs[length - 2:]
            if length not in lengths:
                continue
            at = np.flatnonzero(whole)
            _, first, times = np.unique(phrase[at], return_index=True, return_counts=True)
            at = at[first]
            order = np.argsort(before[at], kind="stable")
            yield from packed(length, before[at][order], after[at][order], times[order])

    def packed(length: int, before: np.ndarray, after: np.ndarray, times: np.ndarray) -> Iterator[pa.RecordBatch]:
        bucket = (before >> np.uint64(32)).astype(np.int64) * buckets >> 32
        starts = np.flatnonzero(np.r_[True, before[1:] != before[:-1]]) if len(before) else np.empty(0, np.int64)
        sizes = np.diff(np.r_[starts, len(before)]).astype(np.int32)
        rows = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(before) else np.empty(0, np.int64)
        ends = np.r_[rows[1:], len(before)]
        heads = np.searchsorted(starts, np.r_[rows, len(before)])
        small = times.astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(rows), length, np.int32)), pa.array(bucket[rows].astype(np.int32)),
             *[pa.array([x[a:b].tobytes() for a, b in zip(cuts[0], cuts[1])], pa.binary()) for x, cuts in (
                 (before[starts], (heads[:-1], heads[1:])), (sizes, (heads[:-1], heads[1:])), (after, (rows, ends)), (small, (rows, ends)))]],
            names=["length", "bucket", "phrases", "sizes", "words", "times"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: dict[str, _Keys] = {}
        held, broken, count = [], [], 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), binary(batch, "text")):
                words = words_of(text)
                words.append(BREAK)
                known = keys.setdefault(lang, _Keys(lang))
                own = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
                held.append(own)
                broken.append(own == np.uint64(known[BREAK]))
                count += len(words)
                if count >= at_once:
                    yield from merged(np.concatenate(held), np.concatenate(broken))
                    held, broken, count = [], [], 0
        if held:
            yield from merged(np.concatenate(held), np.concatenate(broken))
    return run


STRIPES = "length int, bucket int, phrases binary, sizes binary, words binary, times binary"
COUNTED = "length int, before long, key long, after long, times long"


def _merged(least: int):
    """Stripes merged elementwise, as one row for each element that reaches ``least``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_group(batches, "group"):
            group = table.column("group").to_numpy()
            starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]).tolist() + [len(group)]
            for a, b in zip(starts, starts[1:]):
                part = table.slice(a, b - a)
                phrases, sizes, words, times = (
                    np.frombuffer(b"".join(part.column(c).to_pylist()), t)
                    for c, t in (("phrases", np.uint64), ("sizes", np.int32), ("words", np.uint64), ("times", np.int32)))
                before = np.repeat(phrases, sizes)
                key, first, at = np.unique(before * MULTIPLIER + words, return_index=True, return_inverse=True)
                total = np.bincount(at, times).astype(np.int64)
                keep = total >= least
                first = first[keep]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(first), part.column("length")[0].as_py(), np.int32)), pa.array(before[first].view(np.int64)),
                     pa.array(key[keep].view(np.int64)), pa.array(words[first].view(np.int64)), pa.array(total[keep])],
                    names=["length", "before", "key", "after", "times"])
    return run


def counted_phrases(documents: DataFrame, lengths: tuple[int, ...], least: int, at_once: int = WORDS_AT_ONCE, frequent=None) -> DataFrame:
    """Phrases of the given ``lengths`` that occur ``least`` times: (length, before, key, after, times), all by hash."""
    buckets = 8 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stripes = documents.mapInArrow(_stripes(lengths, buckets, at_once, frequent), STRIPES)
    return (stripes.withColumn("group", F.col("bucket") * 8 + F.col("length")).repartition("group").sortWithinPartitions("group")
            .mapInArrow(_merged(least), COUNTED))


def _bits(bits: int):
    """The bytes of the pair table that are not 0, as far as a task knows them."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(2 ** bits // 8, np.uint8)
        for batch in batches:
            at = slot(batch.column("key").to_numpy().view(np.uint64), bits)
            np.bitwise_or.at(table, at >> np.uint64(3), np.left_shift(1, at & np.uint64(7)).astype(np.uint8))
        used = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(table[used].astype(np.int32))], names=["at", "bits"])
    return run


def frequent_pairs(pairs: DataFrame, bits: int):
    """A table of 2**bits slots that marks the given phrases, sent to every executor."""
    known = pairs.select("key").mapInArrow(_bits(bits), "at long, bits int").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(2 ** bits // 8, np.uint8)
    table[known.column("at").to_numpy()] = known.column("bits").to_numpy()
    return pairs.sparkSession.sparkContext.broadcast(table)


def _named(counted: DataFrame, shorter: DataFrame, words: DataFrame) -> DataFrame:
    """Counted phrases with their words, and the counts of their beginnings and ends from one word upwards."""
    first = shorter.select(F.col("key").alias("before"), "lang", F.col("phrase").alias("start"), "heads")
    last = words.select(F.col("key").alias("after"), F.col("phrase").alias("end"))
    named = counted.join(first, "before").join(last, "after").select(
        "key", "lang", F.concat("start", "end").alias("phrase"), "times", F.concat("heads", F.array("times")).alias("heads"))
    rest = shorter.select("lang", F.col("phrase").alias("rest"), F.col("tails").alias("rest_tails"))
    return (named.withColumn("rest", F.expr("slice(phrase, 2, size(phrase) - 1)")).join(rest, ["lang", "rest"])
            .select("key", "lang", "phrase", "times", "heads", F.concat("rest_tails", F.array("times")).alias("tails")))


def weakest_cut(longest: int = LONGEST) -> Column:
    """(score, cut, l, r) of the cut with the lowest score, ties to the earliest."""
    def at(k: int) -> Column:
        l, r = F.get("heads", F.lit(k - 1)), F.get("tails", F.size("tails") - k - 1)
        score = F.call_function("div", F.col("times").cast("decimal(19,0)") * 2_000_000, l.cast("decimal(19,0)") + r)
        return F.when(F.size("phrase") > k, F.struct(score.alias("score"), F.lit(k).alias("cut"), l.alias("l"), r.alias("r")))
    return F.array_min(F.array(*[at(k) for k in range(1, longest)]))


def collocations(documents: DataFrame, least: int = 30, percent: int = 80, first: int = 2000, at_once: int = WORDS_AT_ONCE,
                 pair_bits: int = PAIR_BITS) -> DataFrame:
    """The strongest phrases of two to four words in each language.

    A phrase of ``a`` occurrences, cut into parts with ``l`` and ``r``, scores
    floor(2000000 a / (l + r)) at its weakest cut. Phrases that occur fewer than ``least`` times are no candidates, and a
    phrase goes when a longer candidate that holds it is at least ``percent`` as frequent.
    Returns the ``first`` ones of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language)
    and ``score``; ties go to the more frequent phrase, then to the smaller one as UTF-8.

    ``documents`` has ``lang`` and ``text``; others are ignored. A null language is ``und``; a null text has
    no words. Repeated rows count each. An empty table gives no rows. Phrases are counted by 64-bit hashes.
    """
    docs = _with_lang(documents)
    words = stored(docs.mapInArrow(_word_counts, "lang string, word string, key long, times long")
                   .groupBy("lang", "word").agg(F.first("key").alias("key"), F.sum("times").alias("times")), "words")
    totals = words.groupBy("lang").agg(F.sum("times").alias("n"))
    named = [words.where(F.col("times") >= least).select(
        "key", "lang", F.array("word").alias("phrase"), "times", F.array("times").alias("heads"), F.array("times").alias("tails"))]
    pairs = stored(counted_phrases(docs, (2,), least, at_once), "pairs")
    longer = stored(counted_phrases(docs, tuple(range(3, LONGEST + 1)), least, at_once, frequent_pairs(pairs, pair_bits)), "longer")
    for length in range(2, LONGEST + 1):
        counted = pairs if length == 2 else longer.where(F.col("length") == length)
        named.append(stored(_named(counted, named[-1], named[0]), "phrases"))

    inner = [p.select("lang", F.explode(F.array(F.expr("slice(phrase, 1, size(phrase) - 1)"), F.expr("slice(phrase, 2, size(phrase) - 1)")))
                      .alias("phrase"), "times") for p in named[2:]]
    covered = reduce(DataFrame.union, inner).groupBy("lang", "phrase").agg(F.max("times").alias("longer"))
    kept = (reduce(DataFrame.union, named[1:]).join(covered, ["lang", "phrase"], "left")
            .where(F.expr(f"longer is null or cast(longer as decimal(20,0)) * 100 < cast(times as decimal(20,0)) * {percent}")))
    scored = kept.withColumn("cut", weakest_cut()).select("lang", F.array_join("phrase", " ").alias("phrase"), F.col("times").alias("a"), "cut.*")
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language in the documents."""
    return collocations(read(spark, tables_dir, "documents"))
