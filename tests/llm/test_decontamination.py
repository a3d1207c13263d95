from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from dailypanel.llm import decontamination as d

SHORT = st.text("abc", min_size=1, max_size=12)


def slow_match(item, text):
    """Fewest edits between the item and any part of the text, by the plain table."""
    row = list(range(len(item) + 1))
    best = row[-1]
    for c in text:
        new = [0]
        for i, own in enumerate(item):
            new.append(min(row[i] + (own != c), row[i + 1] + 1, new[i] + 1))
        row = new
        best = min(best, row[-1])
    return best


@given(SHORT, st.text("abc", max_size=30))
def test_distance_equals_the_plain_table(item, text):
    assert d.fewest_edits(item, text) == slow_match(item, text)


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 10**6))
def test_no_match_within_the_budget_is_missed(seed):
    rng = random.Random(seed)
    item = "".join(rng.choice("abcdefgh ") for _ in range(60))
    text = "".join(rng.choice("abcdefgh ") for _ in range(200))
    copy = list(item)
    for _ in range(rng.randrange(12)):
        at = rng.randrange(len(copy))
        copy[at:at + 1] = rng.choice(["", "x", copy[at] + "y"])
    text = text[:90] + "".join(copy) + text[90:]
    found = d._Finder([(1, item)], 0.1).find(text)
    distance = slow_match(item, text)
    assert found == ([(1, distance)] if distance <= 6 else [])


def test_replaced_word_and_short_items(spark, make_documents):
    """Made-up items of 9 to 84 characters under the default budget."""
    river = "Which of these rivers flows through the capital city of the northern province today?"
    benchmark = spark.createDataFrame([(1, river), (2, "Name the red planet."), (3, "two twins")], "item_id long, text string")
    documents = make_documents([(1, "So: " + river.replace("flows", "crosses")), (2, "Now name THE\nred planet. Good."), (3, "Name the rod planet."),
                                (4, "two twins"), (5, "two twinset"), (6, "atwo twins two twinsb"), (7, "no two twins!")])
    got = {(r.doc_id, r.item_id) for r in d.find_leaks(documents, benchmark).collect()}
    assert got == {(1, 1), (2, 2), (4, 3), (7, 3)}


def test_leaks_and_odd_rows(spark, make_documents, monkeypatch):
    """Made-up benchmark questions, quoted with other case, line breaks and typing errors."""
    one = "Which of these rivers flows through the capital city of the northern province?"
    two = "A train leaves at noon and travels eighty miles an hour; when does it arrive at the coast?"
    benchmark = spark.createDataFrame([(1, one), (2, two), (2, two), (3, "too short"), (4, None), (None, one + " Explain.")],
                                      "item_id long, text string")
    documents = make_documents([(1, "Intro. " + one.upper().replace(" ", "\n ")), (2, "x" * 5000 + two.replace("noon", "nooon").replace("coast", "cost") + "y" * 90),
                                (3, "too short"), (4, None), (5, ""), (6, "Which of these rivers is long?"), (None, two), (None, two)])
    want = [(1, 1, 0), (2, 2, 2), (3, 3, 0), (None, 2, 0), (None, 2, 0)]
    for chars in (d.PASS_CHARS, 10):
        monkeypatch.setattr(d, "PASS_CHARS", chars)
        got = d.find_leaks(documents, benchmark).collect()
        assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert d.find_leaks(make_documents([]), benchmark).collect() == []
    assert d.find_leaks(documents, benchmark.limit(0)).collect() == []
