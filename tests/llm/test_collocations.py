from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from dailypanel.llm import collocations


def brute_force(rows, least=30, percent=80, first=2000):
    """Ranked phrases from plain counts of every run of one to four words."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts.update((lang, tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    found = {}
    for (lang, words), a in counts.items():
        if len(words) > 1 and a >= least:
            cuts = [(2_000_000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found[lang, words] = (a, counts[lang, words[:k]], counts[lang, words[k:]], totals[lang], score)
    covered = set()
    for (lang, words), (times, *_) in found.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                inner = lang, words[i:i + size]
                if 100 * times >= percent * found[inner][0]:
                    covered.add(inner)
    out = []
    for lang in totals:
        kept = sorted((-v[4], -v[0], " ".join(w).encode(), v) for (own, w), v in found.items() if own == lang and (own, w) not in covered)
        out += [(lang, n, text.decode(), *v) for n, (_, _, text, v) in enumerate(kept[:first], 1)]
    return sorted(out)


def made_up_rows(rng, n=300):
    """Invented word salad in which some phrases are frequent, with pieces, capitals and odd white space."""
    phrases = [[rng.choice("abcdefghij") * rng.randrange(1, 3) for _ in range(rng.randrange(2, 6))] for _ in range(12)]
    rows = [(None, "Ae bE, ae be"), ("en", None), ("en", ""), ("en", " \t\n.,"), ("en", "Äe    x")]
    for _ in range(n):
        parts = []
        for _ in range(rng.randrange(12)):
            parts += rng.choice(phrases) if rng.random() < 0.6 else [rng.choice("klmnopqrst")]
            parts += rng.choice([[], [], [","], ["!?"]])
        rows.append((rng.choice(["en", "en", "de", None]), rng.choice([" ", "  ", "\t"]).join(parts).title()))
    return rows


def table(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string").repartition(4).selectExpr("*", "1 as phrase", "2 as times", "3 as key")


def test_equals_brute_force(spark):
    rows = made_up_rows(random.Random(2), 1000)
    got = sorted(map(tuple, collocations.collocations(table(spark, rows), at_once=500).collect()))
    assert len(got) > 40 and {r[0] for r in got} == {"en", "de", "und"}
    assert got == brute_force(rows)


def test_other_limits_and_full_pair_table(spark):
    """With eight slots for the frequent pairs, every phrase is counted, and the result is the same."""
    rows = made_up_rows(random.Random(4))
    got = sorted(map(tuple, collocations.collocations(table(spark, rows), least=3, percent=60, first=25, pair_bits=3).collect()))
    assert got == brute_force(rows, 3, 60, 25)


def test_empty_table_and_no_candidates(spark):
    assert collocations.collocations(table(spark, [])).collect() == []
    assert collocations.collocations(table(spark, [("en", "a b c")] * 29)).collect() == []
    got = collocations.collocations(table(spark, [("en", "a b c")] * 30)).collect()
    assert [tuple(r) for r in got] == [("en", 1, "a b c", 30, 30, 30, 90, 1_000_000)]


def test_score_is_exact_beyond_64_bits(spark):
    times = 9_000_000_000_000_000
    row = spark.range(1).selectExpr("array('a', 'b') as phrase", f"{times} as times", f"array({times + 1}, {times}) as heads",
                                    f"array({times + 5}, {times}) as tails")
    assert row.select(collocations.weakest_cut().alias("c")).first().c.score == 2_000_000 * times // (2 * times + 6)


def test_words_equal_a_plain_split():
    text = "One, two;THREEÄ \x1cx\n\n4.5 "
    assert collocations.words_of(text.encode()) == [w.encode() if w != "|" else b"\xff" for w in
                                                   "one | two | threeÄ \x1cx | | 4 | 5".split(" ")]
    assert len(np.unique(collocations.slot(np.arange(1000, dtype=np.uint64), 26))) > 990
