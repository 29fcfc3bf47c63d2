"""Format conversations by a template, and find each turn's span without knowing the template.

A template is a function from a list of turns to one string.  Rendering one
turn more each time and comparing consecutive outputs shows where each turn
stands; an output that does not continue the one before it shows a template
that rewrites history.  The text inside an answer's span is the loss mask.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

START, END = "<|im_start|>", "<|im_end|>\n"

#: Role whose texts a model is trained to write.
TRAINED_ROLE = "assistant"

ONE_TURN = re.compile(re.escape(START) + "([^\n]*)\n(.*?)" + re.escape(END), re.DOTALL)


def escape(text: str) -> str:
    """Text in which no control string can begin: a backslash parts every "<" from the "|" after it."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text) if "|" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text) if "|" in text else text


def escape_role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def marked_turns(turns: list[Turn]) -> str:
    """The default template: role and text between turn marks, control strings in them escaped."""
    return "".join([f"{START}{escape_role(role)}\n{escape(text)}{END}" for role, text in turns])


def read_turns(formatted: str) -> list[Turn]:
    """The turns that the default template made a string from."""
    return [(unescape_role(role), unescape(text)) for role, text in ONE_TURN.findall(formatted)]


def turn_spans(turns: list[Turn], template: Template) -> tuple[str, list[tuple[int, int]], bool]:
    """The formatted conversation, the span of every turn, and whether the template rewrites history.

    If it does, a turn's span begins where its output first differs from the one before.
    """
    spans, rewrites, before = [], False, template([])
    for n in range(1, len(turns) + 1):
        now = template(turns[:n])
        start = len(before)
        if not now.startswith(before):
            rewrites = True
            start = len(os.path.commonprefix((before, now)))
        spans.append((start, len(now)))
        before = now
    return before, spans, rewrites


def frame(role: str, before: list[Turn], template: Template) -> tuple[int, int]:
    """How many characters a template sets before and after the text of a turn.

    Two probes that differ in their text only agree exactly outside of it.
    """
    skip = len(template(before))
    a, b = (template([*before, (role, probe)])[skip:] for probe in "xy")
    return len(os.path.commonprefix((a, b))), len(os.path.commonprefix((a[::-1], b[::-1])))


def format_conversation(turns: list[Turn], template: Template, trained: str = TRAINED_ROLE) -> dict:
    """The formatted text, the turn spans, the spans of trained text and the rewrite flag.

    A template that rewrites history has no reliable spans, so nothing of it is trained on.
    """
    formatted, spans, rewrites = turn_spans(turns, template)
    loss = []
    if not rewrites:
        edges = None
        for i, ((role, text), (start, end)) in enumerate(zip(turns, spans)):
            if role == trained:
                # The last frame holds for this turn too if it leaves exactly the turn's text.
                known = edges and start + edges[0] + len(text) == end - edges[1] and formatted.startswith(text, start + edges[0])
                edges = edges if known else frame(role, turns[:i], template)
                loss.append((start + edges[0], end - edges[1]))
    return {"formatted": formatted, "turns": spans, "loss": loss, "rewrites": rewrites}


SPANS = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def _spans(rows: list[list[tuple[int, int]]]) -> pa.Array:
    return pa.array([[{"start": a, "end": b} for a, b in row] for row in rows], SPANS)


def format_conversations(conversations: DataFrame, template: Template = marked_turns) -> DataFrame:
    """One row per conversation: ``formatted``, spans of ``turns`` and of trained text (``loss``), ``rewrites``.

    Takes one row per turn (``conv_id``, ``turn``, ``role``, ``text``) and
    ignores other columns.  Turns are ordered by number, then role and text,
    null first; repeated rows are turns of their own.  A null text or role is
    an empty one, and turns with a null ``conv_id`` form one conversation.  An
    empty table gives an empty one.  A conversation is one string in the end,
    so its turns meet in one task.
    """
    kind = "struct<formatted string, turns array<struct<start int, end int>>, loss array<struct<start int, end int>>, rewrites boolean>"

    @F.arrow_udf(kind)
    def rendered(turns: pa.Array) -> pa.Array:
        rows = [format_conversation([(t["role"], t["text"]) for t in c.as_py()], template) for c in turns]
        columns = {name: [r[name] for r in rows] for name in ("formatted", "turns", "loss", "rewrites")}
        return pa.StructArray.from_arrays(
            [
                pa.array(columns["formatted"], pa.string()), _spans(columns["turns"]),
                _spans(columns["loss"]), pa.array(columns["rewrites"], pa.bool_()),
            ],
            list(columns),
        )

    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    turns = F.sort_array(F.collect_list(F.struct("turn", *texts))).alias("turns")
    found = conversations.groupBy("conv_id").agg(turns).select("conv_id", rendered(F.col("turns")).alias("found"))
    return found.select("conv_id", "found.*")


def read_back(formatted: Column, loss: Column) -> Column:
    """From the output of the default template: the turns as role, line break, text, line break, and the trained text."""

    @F.arrow_udf("struct<n_turns bigint, turns string, trained string>")
    def parsed(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, marks in zip(texts.to_pylist(), spans.to_pylist()):
            turns = read_turns(text)
            trained = "".join(unescape(text[m["start"] : m["end"]]) for m in marks)
            rows.append((len(turns), "".join(f"{role}\n{said}\n" for role, said in turns), trained))
        n, turns, trained = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(turns, pa.string()), pa.array(trained, pa.string())], ["n_turns", "turns", "trained"]
        )

    return parsed(formatted, loss)
