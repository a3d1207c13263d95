from __future__ import annotations

import hashlib
import os
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from dailypanel.llm import chat_format as chat

#: Made-up texts for this test, full of markers that a user might type.
PIECES = st.lists(st.sampled_from([*chat.CONTROL, "<", "|end|>", "|", "\n", "a", "é", "𝒳", "\\\\", "[", "INST]", "\r"]), max_size=8).map("".join)


@given(st.lists(st.tuples(PIECES, PIECES), max_size=5))
def test_turns_are_read_back(turns):
    text, spans = chat.turn_spans(turns, chat.marked_turns)
    assert [(role, said) for role, said, _, _ in chat.read_turns(text)] == turns
    assert "".join(text[a:b] for a, b in spans) == text


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant"]), PIECES), max_size=5))
def test_loss_covers_the_assistant_only(turns):
    text, spans = chat.turn_spans(turns, chat.marked_turns)
    under = [chat.unescape(text[a:b]) for a, b in chat.loss_spans(turns, text, spans, chat.marked_turns, chat.escape)]
    assert under == [said for role, said in turns if role == "assistant"]
    for mark in ("</s>", "[INST]"):
        assert mark not in text


def test_long_conversations_take_time_in_proportion():
    """Made-up turns, equal ones among them. The spans are those of rendering every prefix."""
    turns = [(("user", "assistant")[i % 2], "</s> again" if i % 3 else f"<{i}>") for i in range(300)]
    rendered = []

    def template(part):
        rendered.append(len(part))
        return "<s>" + chat.marked_turns(part)

    text, spans = chat.turn_spans(turns, template)
    loss = chat.loss_spans(turns, text, spans, template, chat.escape)
    assert sum(rendered) < 60 * len(turns)
    assert spans == chat.prefix_spans(turns, template)
    assert [chat.unescape(text[a:b]) for a, b in loss] == [said for role, said in turns if role == "assistant"]


def test_templates_that_look_far_back():
    """Made-up templates: one numbers the turns, one drops the second turn once there are forty."""
    turns = [("user", f"t{i}") for i in range(60)]
    numbered = lambda part: "".join(f"{i}:{text};" for i, (_, text) in enumerate(part))
    text, spans = chat.turn_spans(turns, numbered)
    assert text == numbered(turns) and [text[a:b] for a, b in spans] == [f"{i}:t{i};" for i in range(60)]
    forgetful = lambda part: "".join(text for _, text in (part if len(part) < 40 else [part[0], *part[2:]]))
    assert chat.turn_spans(turns, forgetful) == (forgetful(turns), None)


def test_rewriting_templates_are_found(spark):
    """A made-up template that drops old turns, as some do with earlier reasoning."""
    rows = [(1, 0, "user", "hello"), (1, 1, "assistant", "hi"), (2, 0, "user", "alone")]
    talk = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    last_only = lambda turns: "".join(text for _, text in turns[-1:])
    got = {r.conv_id: r for r in chat.format_conversations(talk, last_only, str).collect()}
    assert got[1].rewrites and got[1].spans is None and got[1].formatted == "hi"
    assert not got[2].rewrites and got[2].spans == [[0, 5]]


def test_digests_of_whole_tables(spark):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for size in ("sf0.01", "odd"):
        talk = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/{size}/conversations.parquet")
        turns = defaultdict(list)
        for r in talk.collect():
            turns[r.conv_id].append((r.turn if r.turn is not None else -1, r.role or "", r.text or ""))
        got = chat.formatted_digests(talk).collect()
        assert len(got) == len(turns)
        for r in got:
            own = sorted(turns[r.conv_id])
            loss = "".join(text for _, role, text in own if role == "assistant")
            assert (r.n_turns, r.turns_sha256) == (len(own), sha("".join(f"{role}\n{text}\n" for _, role, text in own)))
            assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss))


def test_empty_table(spark):
    schema = "conv_id long, turn long, role string, text string, turns int"
    assert chat.formatted_digests(spark.createDataFrame([], schema)).collect() == []
