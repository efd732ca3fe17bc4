"""Conversations as training text, with the places that the loss counts.

A compiled template (see ``templates``) writes each conversation. Control strings inside
texts are escaped, so no text can fake a turn, and the format can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.llm.templates import BEGIN, END, TURN, compile_template

TURN_TEMPLATE = """
{%- for message in messages -%}
  {{ "### " + message.role | label + ": " }}
  {%- if message.role == "assistant" -%}
    {% generation %}{{ message.text | escape }}{% endgeneration %}
  {%- else -%}
    {{ message.text | escape }}
  {%- endif -%}
  {{ "</turn>\\n" }}
{%- endfor -%}
"""
# A part of a conversation ends after the turn that brings it to this size.
PART_CHARACTERS = 1 << 20
DIGEST_ROWS = 1024

_CONTROL = re.compile(r"\\|#(?=##)|<(?=/turn>)")
_LABEL_CONTROL = re.compile(r"[\\#<:]")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): ((?:[^\\<]|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)
_SPANS = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
_PART = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("text", pa.string()), ("loss", _SPANS)])
_READ = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                   ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def escape(text: str) -> str:
    """``text`` with a backslash before each backslash and each start of a control string."""
    return _CONTROL.sub(r"\\\g<0>", text)


def escape_label(text: str) -> str:
    """The same for the name of a role, which ends at a colon."""
    return _LABEL_CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    """The text before ``escape`` or ``escape_label``."""
    return _ESCAPED.sub(r"\1", text)


FILTERS = {"escape": escape, "label": escape_label, "trim": str.strip, "upper": str.upper, "lower": str.lower}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from batch.slice(start, 256).to_pylist()


def _parts(pieces: Iterator, part_characters: int) -> Iterator[tuple[str, list[dict]]]:
    """The pieces of a rendered conversation as texts of bounded size with their loss spans."""
    texts, spans, at, begin, empty = [], [], 0, 0, True
    for piece in pieces:
        if piece is BEGIN:
            begin = at
        elif piece is END:
            spans.append({"begin": begin, "end": at})
        elif piece is not TURN:
            texts.append(piece)
            at += len(piece)
        elif at >= part_characters:
            yield "".join(texts), spans
            texts, spans, at, empty = [], [], 0, False
    if texts or empty:
        yield "".join(texts), spans


def format_conversations(conversations: DataFrame, template: str = TURN_TEMPLATE,
                         part_characters: int = PART_CHARACTERS) -> DataFrame:
    """Each conversation of ``conversations (conv_id, turn, role, text)`` as one text.

    Returns ``conv_id``, ``part``, ``text`` and ``loss``: begin and end of the generated text
    within the part, in code points. Nearly all conversations have one part; one that
    is very long continues in more, each of whole turns, so that no task holds all of it.

    Turns go by ``turn``, NULL first, then by role and text. NULL roles and texts are
    empty. Repeated rows are turns of their own. Rows without ``conv_id`` take no part.
    Other columns don't matter. An empty table gives an empty result. The parts of
    a conversation follow each other in the result.
    """
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template, FILTERS)
        ready, size = [], 0
        for conv_id, turns in groupby(_rows(batches), itemgetter("conv_id")):
            for part, (text, loss) in enumerate(_parts(write({"messages": turns}), part_characters)):
                ready.append({"conv_id": conv_id, "part": part, "text": text, "loss": loss})
                size += len(text)
                if size >= PART_CHARACTERS:
                    yield pa.RecordBatch.from_pylist(ready, _PART)
                    ready, size = [], 0
        yield pa.RecordBatch.from_pylist(ready, _PART)

    compile_template(template, FILTERS)  # a template that can't be read fails here, not in tasks
    return (conversations.where("conv_id IS NOT NULL")
            .select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                    F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            .repartition("conv_id")
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
            .select("conv_id", "role", "text")
            .mapInArrow(render, "conv_id long, part int, text string, loss array<struct<begin:long,end:long>>"))


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn that ``TURN_TEMPLATE`` wrote; other text raises an error."""
    turns, at = [], 0
    while at < len(text):
        found = _TURN.match(text, at)
        if not found:
            raise ValueError(f"no turn at character {at}")
        turns.append((unescape(found[1]), unescape(found[2])))
        at = found.end()
    return turns


def digest_formatted(formatted: DataFrame) -> DataFrame:
    """What can be read back from the result of ``format_conversations`` for each conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text, a line end behind
    each), ``loss_chars`` and ``loss_sha256`` (the generated texts, unescaped) and
    ``formatted_chars``. Two corpora with equal rows hold the same conversations.
    ``formatted`` must come straight from ``format_conversations`` with its own template.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = digests(batches)
        while rows := list(islice(found, DIGEST_ROWS)):
            yield pa.record_batch(list(map(list, zip(*rows, strict=True))), schema=_READ)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, parts in groupby(_rows(batches), itemgetter("conv_id")):
            turns_digest, loss_digest = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for part in parts:
                for role, text in read_turns(part["text"]):
                    turns_digest.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                for span in part["loss"]:
                    learnt = unescape(part["text"][span["begin"]:span["end"]])
                    loss_digest.update(learnt.encode())
                    loss_chars += len(learnt)
                formatted_chars += len(part["text"])
            yield (conv_id, n_turns, turns_digest.hexdigest(), loss_chars, loss_digest.hexdigest(), formatted_chars)

    return formatted.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
