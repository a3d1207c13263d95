from __future__ import annotations

import itertools
import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from dailypanel.llm import packing

ODD = ["", " ", "a", "don't  stop\n\n\t x y z \x85 \x1c", "<|endoftext|> text", "日本語 ½ ²３ émoji 👩‍💻  ", "é" * 5000,
       "   leading", "x" * 3000, "tail   \n", "A" + " " * 500 + "B", "\u0000null​"]


def test_ids_equal_the_tokenizer_file():
    folder = os.environ["TOKENIZER_DIR"]
    exact = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    exact.encode_special_tokens = True
    own = packing.encoder(folder)
    for text in ODD:
        assert own.encode_ordinary(text) == exact.encode(text, add_special_tokens=False).ids
    exact.encode_special_tokens = False
    for text in [*ODD, "a <|endoftext|> b", "  <|endoftext|>  b<|endoftext|><|endoftext|>\n", "<|endoftext"]:
        assert own.encode(text, allowed_special="all") == exact.encode(text, add_special_tokens=False).ids


def test_very_long_white_space():
    folder = os.environ["TOKENIZER_DIR"]
    exact = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for text in (" " * 3_000_000 + "a", "a" + "\n" * 3_000_000, "<|endoftext|>" + "\t" * 60_000 + "b " * 9, "x " * 40_000 + " " * 49_999):
        assert packing.token_ids(text, folder).tolist() == exact.encode(text, add_special_tokens=False).ids


def test_hilbert_keys_are_a_path():
    points = np.array(list(itertools.product(range(8), repeat=3)))
    keys = packing.hilbert_keys(points, bits=3)
    assert sorted(keys) == list(range(512))
    path = points[np.argsort(keys)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_round_trip(make_documents):
    texts = ODD + [None] + [f"word{i} and some more text of its own. " * (i % 40) for i in range(200)]
    rows = list(enumerate(texts)) + [(3, texts[3]), (None, "no id")]
    pieces = packing.pack_documents(make_documents(rows)).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        sequences[p.sequence_id].append(p)
        documents[p.doc_id].append(p)
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in own]).tolist()
        assert [p.offset for p in own] == [0] + ends[:-1]
        assert ends[-1] <= 1024 and ends[-1] & (ends[-1] - 1) == 0
    exact = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    assert set(documents) == {doc_id for doc_id, _ in rows}
    for doc_id, text in rows:
        ids = exact.encode(text or "", add_special_tokens=False).ids + [0]
        if doc_id == 3:
            assert sum(p.length for p in documents[3]) == 2 * len(ids)
            continue
        found = sorted(documents[doc_id], key=lambda p: p.start)
        assert b"".join(p.ids for p in found) == np.array(ids, "<u4").tobytes()
        assert {p.doc_tokens for p in found} == {len(ids)}
        assert [p.start for p in found] == [0] + np.cumsum([p.length for p in found]).tolist()[:-1]


def test_empty_table(make_documents):
    assert packing.pack_documents(make_documents([])).collect() == []


def test_neighbours_are_similar(make_documents):
    """Made-up texts on two subjects: most sequences hold one subject."""
    kinds = ["alpha beta gamma delta epsilon ", "seven eight nine ten eleven twelve "]
    rows = [(i, kinds[i % 2] * 30) for i in range(120)]
    sequences = defaultdict(set)
    for p in packing.pack_documents(make_documents(rows)).collect():
        sequences[p.sequence_id].add(p.doc_id % 2)
    assert sum(len(s) == 1 for s in sequences.values()) > len(sequences) / 2
