from __future__ import annotations

import os
import random
import re

from dailypanel.llm import quality_rules as q
from dailypanel.llm.common import read

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_statistics_equal_plain_counts(make_documents):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a", "a b c", "a b c d", "a a a a a", "x y z x y z", "l\nl\n\nl \nl", "é ü #|>\x0b b",
             " lead", "𝒳𝒴 b\r\nb"] + [" ".join(rng.choice("ab\nc#") for _ in range(rng.randrange(90))) for _ in range(60)]
    rows = list(enumerate(texts))
    got = q.text_statistics(make_documents(rows)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert {r[0]: tuple(r)[1:] for r in got} == {i: counted(t) for i, t in rows}


def test_learned_rules_reject_what_they_were_shown():
    """Made-up statistics: bad rows have many symbols, or few of them in long words."""
    rng = random.Random(5)
    rows = []
    for _ in range(3000):
        row = {name: rng.random() for name in q.FEATURES}
        row["bad"] = row["symbol_share"] > 0.9 or (row["symbol_share"] < 0.3 and row["word_length"] > 0.8)
        rows.append(row)
    rules = q.learn_rules(rows[:2000])
    hit = [any(all(c.holds(r) for c in rule) for rule in rules) for r in rows[2000:]]
    right = [h == r["bad"] for h, r in zip(hit, rows[2000:])]
    assert 2 <= len(rules) <= 6 and sum(right) > 0.95 * len(right)


def test_no_rules_without_labels_and_clashing_columns(spark, make_documents):
    documents = make_documents([(1, "word " * 60), (2, None), (None, " ".join(map(str, range(60))))])
    labels = spark.createDataFrame([(None, 0, 0), (1, None, 0)], "doc_id long, quality int, toxic int")
    assert q.fit_rules(documents, labels) == []
    clash = documents.selectExpr("*", "1 as kept", "2 as words", "3 as lines", "'x' as rule", "4 as n_words")
    got = {r.doc_id: (r.base_failed, r.kept) for r in q.judge_documents(clash, []).collect()}
    assert got == {1: (True, False), 2: (True, False), None: (False, True)}
    assert q.judge_documents(make_documents([]), []).collect() == []


def test_held_out_accuracy(spark):
    """Rules learned from labels with even ids find most bad documents with odd ids, and spare the good ones."""
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    documents, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    rules = q.fit_rules(documents, labels.where("doc_id % 2 = 0"))
    judged = q.judge_documents(documents, rules).where("not base_failed").join(labels.where("doc_id % 2 = 1"), "doc_id")
    counts = {(r.quality, r.kept): r["count"] for r in judged.groupBy("quality", "kept").count().collect()}
    assert counts.get((1, False), 0) <= 0.02 * counts[1, True]
    assert counts[0, False] >= 0.7 * (counts[0, False] + counts.get((0, True), 0))
