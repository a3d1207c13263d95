"""Chat formatting with a loss mask, by rendering ever longer prefixes of a conversation.

A chat template is a black box: turns in, text out. To learn which part of the
text belongs to which turn, the conversation is rendered up to each turn; what
a prefix adds to the one before is that turn's span. A template that changes
what it wrote earlier has no such spans, and is reported as rewriting history.

In a long conversation the first and the latest turns stand in for the whole prefix, so
time grows with the number of turns and not with its square. What the turns add must then
make up the rendering of the whole conversation; if it does not, every prefix is rendered in full.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypanel.llm.common import read

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

#: Strings that steer a model or mark turns; inside a text they get a backslash, as does the backslash itself.
CONTROL = ("<s>", "</s>", "[INST]", "[/INST]", "<|turn|>", "<|end|>", "\\")
#: A private-use character that marks a place while probing a template.
PROBE = "\ue000"
#: Turns that are rendered before a turn to see what it adds, or one more.
CONTEXT = 16
_ESCAPE = re.compile("|".join(map(re.escape, CONTROL)))
_TURN = re.compile(r"<\|turn\|>((?:\\.|[^\\\n])*)\n((?:\\.|[^\\<]|<(?!\|end\|>))*)<\|end\|>\n", re.S)


def escape(text: str) -> str:
    """Break up control strings: a backslash follows their first character, and a backslash is doubled."""
    return _ESCAPE.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def marked_turns(turns: Sequence[Turn]) -> str:
    """The default template: each turn between markers, its role on a line of its own."""
    return "".join(f"<|turn|>{escape(role).replace(chr(10), chr(92) + chr(10))}\n{escape(text)}<|end|>\n" for role, text in turns)


def read_turns(formatted: str) -> list[tuple[str, str, int, int]]:
    """Turns of a text that ``marked_turns`` wrote: role, text, and where the escaped text lies."""
    return [(unescape(m[1]), unescape(m[2]), m.start(2), m.end(2)) for m in _TURN.finditer(formatted)]


def before_turn(turns: Sequence[Turn], k: int) -> Sequence[Turn]:
    """The turns before turn ``k``; of many, the first two and the latest.

    An even number is left out, so speakers still take turns.
    """
    return [*turns[:2], *turns[2 + max(0, k - CONTEXT) // 2 * 2:k]] if k > CONTEXT else turns[:k]


def prefix_spans(turns: Sequence[Turn], template: Template) -> list[tuple[int, int]] | None:
    """Each turn's span, found by rendering every prefix in full; None if the template rewrites history."""
    spans: list[tuple[int, int]] = []
    text = template([])
    for k in range(1, len(turns) + 1):
        longer = template(turns[:k])
        if not longer.startswith(text):
            return None
        spans.append((len(text), len(longer)))
        text = longer
    return spans


def turn_spans(turns: Sequence[Turn], template: Template) -> tuple[str, list[tuple[int, int]] | None]:
    """The rendered conversation and each turn's span in it; None if the template rewrites history."""
    formatted = template(turns)
    if len(turns) <= CONTEXT:
        return formatted, prefix_spans(turns, template)
    spans: list[tuple[int, int]] = []
    at = len(template([]))
    for k, turn in enumerate(turns):
        context = before_turn(turns, k)
        shorter, longer = template(context), template([*context, turn])
        if not longer.startswith(shorter) or not formatted.startswith(longer[len(shorter):], at):
            return formatted, prefix_spans(turns, template)
        spans.append((at, at + len(longer) - len(shorter)))
        at = spans[-1][1]
    return formatted, spans if at == len(formatted) else prefix_spans(turns, template)


def loss_spans(turns: Sequence[Turn], formatted: str, spans: Sequence[tuple[int, int]], template: Template,
               written: Callable[[str], str]) -> list[tuple[int, int]]:
    """Where the assistant's words lie in the rendered conversation.

    A probe of one character takes the text's place; what follows it there also follows the text in the turn's span.
    """
    found = []
    for k, (role, text) in enumerate(turns):
        if role == "assistant":
            probed = template([*before_turn(turns, k), (role, PROBE)])
            end = spans[k][1] - (len(probed) - 1 - probed.rfind(PROBE))
            start = end - len(written(text))
            if PROBE not in probed or start < spans[k][0] or formatted[start:end] != written(text):
                raise ValueError("the template does not write texts the way that was stated")
            found.append((start, end))
    return found


def _format(template: Template, written: Callable[[str], str]):
    kinds = [pa.string(), pa.list_(pa.list_(pa.int64())), pa.list_(pa.list_(pa.int64())), pa.bool_()]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for turns in batch.column("turns").to_pylist():
                turns = [(t["role"], t["text"]) for t in turns]
                formatted, spans = turn_spans(turns, template)
                rows.append((formatted, spans, None if spans is None else loss_spans(turns, formatted, spans, template, written), spans is None))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id")] + [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             names=["conv_id", "formatted", "spans", "loss", "rewrites"])
    return run


def format_conversations(conversations: DataFrame, template: Template = marked_turns, written: Callable[[str], str] = escape) -> DataFrame:
    """Render each conversation (rows of conv_id, turn, role, text) as one training text.

    Returns ``conv_id``, ``formatted``, ``spans`` (start and end of each turn),
    ``loss`` (start and end of each assistant text) and ``rewrites``; for a
    template that rewrites history the spans are null. ``written`` says how the
    template writes a text. Turns are ordered by ``turn``, then role and text; repeated
    rows stay, a null role or text is empty, and rows without conv_id form one conversation.
    """
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                    F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return (conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .mapInArrow(_format(template, written), "conv_id long, formatted string, spans array<array<long>>, "
                                                    "loss array<array<long>>, rewrites boolean"))


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What can be read back from formatted texts, which the template ``marked_turns`` wrote."""
    for batch in batches:
        turns, counts, losses = [], [], []
        for text, loss in zip(batch.column("formatted").to_pylist(), batch.column("loss").to_pylist()):
            found = read_turns(text)
            counts.append(len(found))
            turns.append("".join(f"{role}\n{said}\n" for role, said, _, _ in found))
            losses.append("".join(unescape(text[a:b]) for a, b in loss))
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(counts, pa.int64()), pa.array(turns, pa.string()), pa.array(losses, pa.string()),
             pa.array(map(len, batch.column("formatted").to_pylist()), pa.int64())],
            names=["conv_id", "n_turns", "turns", "loss", "formatted_chars"])


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, read the result back, and return digests of the turns and of the text under the loss mask."""
    back = format_conversations(conversations).mapInArrow(
        _digest, "conv_id long, n_turns long, turns string, loss string, formatted_chars long")
    return back.select("conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
