"""Format conversations with any chat template and find where each turn and its text came out.

The template is a black box: a function from a list of ``(role, text)`` turns to one string. It is
run on one turn, two turns and so on; what each run adds to the one before is that turn's span. A run
that changes what was there before shows a template that rewrites history. To find a text inside its
span, the same prefix is rendered again with a placeholder as the last text.
"""

from __future__ import annotations

import hashlib
import os.path
import re
from collections.abc import Callable
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Template = Callable[[list[tuple[str, str]]], str]

#: A private-use character, unlikely to be part of a template's own markup.
PLACEHOLDER = "\ue000"
#: The start of a control string of common chat formats: <s> </s> <|name|> [INST] [/INST].
_CONTROL = r"(?=/?s>|/?INST\]|\|)"
_PLAIN = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)

FORMATTED = ("conv_id {id}, formatted string, turns array<struct<start:int,end:int>>, "
             "loss array<struct<start:int,end:int>>, rewritten_turn int")


def escape(text: str) -> str:
    """Break control strings in a text by a backslash after their first character."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _ESCAPED.sub(r"\1\2", text)


def marked_turns(turns: list[tuple[str, str]]) -> str:
    """The library's own template: ``<|role|>``, the text on the next lines, then ``</s>``."""
    return "".join(f"<|{quote(role, safe=' ')}|>\n{escape(text)}</s>\n" for role, text in turns)


def read_turn(span: str) -> tuple[str, str]:
    """Role and text back from one turn that :func:`marked_turns` wrote."""
    role, _, rest = span.removeprefix("<|").partition("|>\n")
    return unquote(role), unescape(rest.removesuffix("</s>\n"))


def locate_turns(turns: list[tuple[str, str]], template: Template, learned_roles: set[str]):
    """Render growing prefixes of ``turns``.

    Returns the whole output, each turn's span, the spans of the texts of ``learned_roles``, and the
    first turn (from 0) whose arrival changed earlier output, or None. After such a change the spans
    cover what followed the unchanged part at that step, and the texts under the loss mask are
    located only in turns that the final output still holds at their place.
    """
    before, spans, loss, rewritten = "", [], [], None
    for k, (role, _) in enumerate(turns):
        after = template(turns[:k + 1])
        start = len(before)
        if not after.startswith(before):
            start = len(os.path.commonprefix([before, after]))
            rewritten = k if rewritten is None else rewritten
        spans.append((start, len(after)))
        if role in learned_roles:
            probe = template([*turns[:k], (role, PLACEHOLDER)])
            at = probe.find(PLACEHOLDER, start)
            if at >= 0:
                end = len(after) - (len(probe) - at - len(PLACEHOLDER))
                loss.append((at, end, after[at:end]))
        before = after
    return (before, spans, [(a, b) for a, b, text in loss if before[a:b] == text], rewritten)


def format_conversations(rows: DataFrame, template: Template = marked_turns,
                         learned_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One formatted string for each ``conv_id`` of ``rows`` (conv_id, turn, role, text).

    Turns are taken by ``turn``, ties by role and text, nulls first; repeated rows are repeated
    turns. A null text or role is the empty one; rows with a null ``conv_id`` form one conversation.
    Returns ``formatted``, the ``turns`` and ``loss`` spans in code points, and ``rewritten_turn``.
    A conversation is one value of the result, so its turns meet in one row; runs over its prefixes
    take time with the square of its number of turns.
    """
    talks = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                 F.coalesce("text", F.lit("")).alias("text")))).alias("rows"))
    schema = FORMATTED.format(id=rows.schema["conv_id"].dataType.simpleString())
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    roles = set(learned_roles)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = [locate_turns([(t["role"], t["text"]) for t in turns], template, roles)
                         for turns in part.column("rows").to_pylist()]
                as_spans = lambda i: pa.array(
                    [[{"start": a, "end": b} for a, b in x[i]] for x in found], span)
                yield pa.record_batch(
                    [part.column("conv_id"), pa.array([x[0] for x in found], pa.string()),
                     as_spans(1), as_spans(2), pa.array([x[3] for x in found], pa.int32())],
                    ["conv_id", "formatted", "turns", "loss", "rewritten_turn"])
    return talks.mapInArrow(run, schema)


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of the turns and of the learned text, read from the strings that
    :func:`format_conversations` made with :func:`marked_turns`.

    ``turns_sha256`` covers role, line end, text, line end of every turn; ``loss_sha256`` and
    ``loss_chars`` the unescaped text under the loss mask.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            rows = []
            for text, turns, loss in zip(*(batch.column(c).to_pylist()
                                           for c in ("formatted", "turns", "loss"))):
                said = "".join(f"{role}\n{body}\n" for role, body in
                               (read_turn(text[s["start"]:s["end"]]) for s in turns))
                learned = "".join(unescape(text[s["start"]:s["end"]]) for s in loss)
                rows.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                             hashlib.sha256(learned.encode()).hexdigest(), len(text)))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.record_batch(
                [batch.column("conv_id"), *map(pa.array, columns, kinds)],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
    return formatted.select("conv_id", "formatted", "turns", "loss").mapInArrow(
        run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
             "loss_sha256 string, formatted_chars long")
