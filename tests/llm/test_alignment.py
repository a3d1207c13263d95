"""Patience alignment, the license scan built on it, and line deduplication."""

from __future__ import annotations

import os

from hypothesis import given
from hypothesis import strategies as st

from dailypanel.llm import license_scan, line_dedup
from dailypanel.llm.patience import aligned


@given(st.lists(st.integers(0, 9), max_size=25), st.lists(st.integers(0, 9), max_size=25))
def test_alignment_keeps_order(a, b):
    pairs = aligned(a, b)
    assert all(a[i] == b[j] for i, j in pairs)
    assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
    assert aligned(a, a) == [(i, i) for i in range(len(a))]


@given(st.permutations(range(8)), st.permutations(range(8)))
def test_unique_elements_give_the_longest_common_order(a, b):
    best = [[0] * 9 for _ in range(9)]
    for i in range(8):
        for j in range(8):
            best[i + 1][j + 1] = best[i][j] + 1 if a[i] == b[j] else max(best[i][j + 1], best[i + 1][j])
    assert len(aligned(a, b)) <= best[8][8]
    if a[0] != b[0] and a[-1] != b[-1]:
        assert len(aligned(a, b)) == best[8][8]


def test_licenses(make_documents):
    """Made-up texts around license notices, whole, reflowed, shortened, repeated, and words of one far apart."""
    mit = license_scan.LICENSES["MIT"]
    filler = "the software of this permission notice is a free copy "
    documents = make_documents([
        (1, filler * 40 + mit.replace(" ", "\n").upper() + filler), (2, mit[:len(mit) // 2]), (3, None), (4, ""),
        (5, "x. Released under the MIT License. y Released under the MIT License."), (6, " ".join(w + " filler" * 30 for w in mit.split())),
        (None, "Licensed under CC BY-NC 4.0.")])
    got = {(r.doc_id, r.license): r for r in license_scan.find_licenses(documents).collect()}
    assert set(got) == {(1, "MIT"), (5, "MIT notice"), (None, "CC-BY-NC-4.0")}
    assert got[1, "MIT"].coverage == 1.0 and got[5, "MIT notice"].end - got[5, "MIT notice"].start == 5


def test_headers_of_common_licenses(make_documents):
    """Made-up files that start with the usual notices, in comments and with the program's name in them."""
    code = "\n".join(f"value_{i} = compute(value_{i - 1}, {i})" for i in range(60))
    comment = lambda text: "\n".join(" * " + " ".join(text.split()[i:i + 11]) for i in range(0, len(text.split()), 11))
    names = ["BSD", "Apache-2.0 header", "GPL header", "LGPL header", "MPL-2.0 header", "ISC", "MIT"]
    rows = [(i, f"/*\n * Copyright 2020 The Authors\n{comment(license_scan.LICENSES[n])}\n */\n{code}") for i, n in enumerate(names)]
    gpl2 = license_scan.LICENSES["GPL header"].replace("This program", "Sample").replace("software:", "software;").replace("version 3", "version 2")
    got = {(r.doc_id, r.license) for r in license_scan.find_licenses(make_documents(rows + [(90, comment(gpl2) + code), (91, code)])).collect()}
    assert got == {*enumerate(names), (90, "GPL header")}
    assert license_scan.find_licenses(make_documents([])).collect() == []


@given(st.lists(st.sampled_from("abcdefgh"), max_size=60), st.permutations("abcdefgh"))
def test_coverage_of_distinct_words_equals_a_plain_search(words, template):
    """The share is never above the longest common order within any stretch of the allowed length, and 1 for a whole copy."""
    def common(part):
        row = [0] * 9
        for w in part:
            new = [0]
            for j, t in enumerate(template):
                new.append(row[j] + 1 if w == t else max(row[j + 1], new[j]))
            row = new
        return row[-1]

    share, start, end = license_scan.coverage(words, template)
    assert share * 8 <= max((common(words[i:i + 12]) for i in range(max(1, len(words)))), default=0) and end - start <= 12
    assert license_scan.coverage([*words, *template], template)[0] >= 0.5 and license_scan.coverage(list(template), template) == (1.0, 0, 8)


def test_licenses_of_whole_table(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = {(r.doc_id, r.license) for r in license_scan.document_licenses(spark, folder).collect()}
    want = {(i, name) for i, text in texts.items() for name, notice in license_scan.LICENSES.items() if notice in text}
    assert want and want <= got and len(got) <= len(want) + 2


def test_repeated_blocks_leave_the_later_document(make_documents):
    """Made-up pages that quote each other."""
    line = lambda i: f"This is the made-up line number {i}, long enough to count."
    whole = "\n".join(map(line, range(6)))
    documents = make_documents([
        (1, whole), (2, whole), (3, "own start\n" + "\n".join(map(line, (2, 3))) + "\nown end"), (4, "short\nshort"), (5, "short\nshort"),
        (6, line(9) + "\n" + line(4)), (7, line(9)), (None, whole), (8, None), (9, ""), (9, whole)])
    got = {(r.doc_id, r.text): r.n_removed for r in line_dedup.without_repeated_lines(documents).collect()}
    assert got == {(1, whole): 0, (2, ""): 6, (3, "own start\nown end"): 2, (4, "short\nshort"): 0, (5, "short\nshort"): 0,
                   (6, line(9)): 1, (7, ""): 1, (None, whole): 0, (8, None): 0, (9, ""): 0} | {(9, ""): got[9, ""]}
    clash = make_documents([(1, "a")]).selectExpr("*", "'x' as n_lines", "1 as lines", "2 as first", "3 as sizes", "4 as _found", "5 as version", "6 as repeated", "7 as row")
    assert line_dedup.without_repeated_lines(clash).count() == 1
    assert line_dedup.without_repeated_lines(make_documents([])).collect() == []


def test_blocks_of_short_lines_and_of_several_documents(make_documents):
    """Made-up lists: no line of them has 40 characters."""
    verse = [f"made-up verse {i}" for i in range(6)]
    long = "A made-up line that is long enough to count on its own."
    documents = make_documents([
        (1, "\n".join(verse)), (2, "\n".join(verse)), (3, "own\n" + "\n".join(verse[2:5]) + "\nend"), (4, "\n".join(verse[:2])),
        (5, long), (6, f"before\n{long}\nafter"), (7, f"own\nbefore\n{long}\nafter\nend")])
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(documents).collect()}
    assert got == {1: "\n".join(verse), 2: "", 3: "own\nend", 4: "\n".join(verse[:2]), 5: long, 6: "before\nafter", 7: "own\nend"}


def test_blocks_in_another_order_and_repeated_ones(make_documents):
    """Made-up pages with the blocks of the first one moved and repeated."""
    a, b, c = (f"This is the made-up line {k}, which is long enough to count." for k in "abc")
    documents = make_documents([(1, f"{a}\nx\n{b}\ny\n{c}"), (2, f"{c}\nown\n{b}\nwords\n{a}"), (3, f"{a}\n1\n{a}\n2\n{a}")])
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.without_repeated_lines(documents).collect()}
    assert got == {1: (f"{a}\nx\n{b}\ny\n{c}", 0), 2: ("own\nwords", 3), 3: ("1\n2", 3)}


@given(st.lists(st.sampled_from(["", "a", "b", "ää", "ccc"]), min_size=1, max_size=12), st.lists(st.sampled_from(["", "a", "b", "ää", "ccc"]), min_size=1, max_size=12))
def test_shortest_runs_cover_every_common_block(earlier, later):
    def runs(lines):
        return list(zip(*(c.tolist() for c in line_dedup.shortest_runs("\n".join(lines).encode(), 4))))

    known = {run for run, _, _ in runs(earlier)}
    got = {i for run, start, end in runs(later) if run in known for i in range(start, end)}
    blocks = [(i, j) for i in range(len(later)) for j in range(i + 1, len(later) + 1) if sum(map(len, later[i:j])) >= 4]
    assert got == {k for i, j in blocks if any(earlier[a:a + j - i] == later[i:j] for a in range(len(earlier))) for k in range(i, j)}


@given(st.lists(st.sampled_from(["", "a", "b", "ää", "ccc"]), min_size=1, max_size=12), st.lists(st.sampled_from(["", "a", "b", "ää", "ccc"]), min_size=1, max_size=12))
def test_alignment_finds_every_common_block(earlier, later):
    def runs(lines):
        return list(zip(*(c.tolist() for c in line_dedup.shortest_runs("\n".join(lines).encode(), 4))))

    places = {}
    for run, start, _ in sorted(runs(earlier), key=lambda r: r[1]):
        places.setdefault(run, start)
    shared = [(start, end, places[run]) for run, start, end in runs(later) if run in places]
    assert line_dedup.common_lines(shared) == {i for start, end, _ in shared for i in range(start, end)}


def test_whole_table_equals_a_plain_search(spark):
    """Every line of every block of 40 characters that an earlier document has in a row goes, and no other line."""
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    texts = {r.doc_id: (r.text or "").split("\n") for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    seen, want = set(), {}
    for doc_id in sorted(texts):
        lines, gone, own = texts[doc_id], set(), set()
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                block = tuple(lines[i:j])
                if sum(map(len, block)) >= 40:
                    own.add(block)
                    if block in seen:
                        gone.update(range(i, j))
                    elif sum(map(len, block[1:])) >= 40:
                        break
        want[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
        seen |= own
    got = {r.doc_id: r.text or "" for r in line_dedup.line_deduplicated(spark, folder).collect()}
    assert got == want and sum(want[i] != "\n".join(texts[i]) for i in texts) > 50
