"""Formatting conversations for training, and reading them back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from wareflow.llm.chat_template import compile_template, unescape, unescape_line

# Turns between control strings; what assistants say is what a model learns to write.
TURNS = ("{% for message in messages %}<|im_start|>{{ message.role | escape_line }}\n"
         "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
         "{% else %}{{ message.text | escape }}{% endif %}<|im_end|>\n{% endfor %}")
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
FORMATTED = "conv_id long, part int, text string, loss array<struct<start: int, length: int>>"
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            yield from batch.slice(start, 500).to_pylist()


def format_conversations(turns: DataFrame, template: str = TURNS, part_chars: int = 1 << 20) -> DataFrame:
    """Each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as text.

    Returns ``conv_id``, ``part``, ``text`` and ``loss``, the stretches of ``text`` in code
    points that count in training.  A text is cut into parts where it passes
    ``part_chars``, so a conversation of any length is formatted as a stream of turns.

    Turns are in the order of ``turn``, then ``role`` and ``text``, null first; repeated
    rows stay.  Null roles and texts are empty; turns without ``conv_id`` form one
    conversation.  Other columns are ignored.
    """
    compile_template(template)  # report errors here, not in a task

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = compile_template(template)
        done: list[tuple] = []
        for conv_id, rows in groupby(_rows(batches), lambda r: r["conv_id"]):
            messages = ({"role": r["role"] or "", "text": r["text"] or ""} for r in rows)
            part, texts, size, loss = 0, [], 0, []
            for text, generated in run(messages=messages):
                if size > part_chars:
                    yield _formatted([*done, (conv_id, part, "".join(texts), loss)])
                    done, part, texts, size, loss = [], part + 1, [], 0, []
                if generated and text:
                    loss.append({"start": size, "length": len(text)})
                texts.append(text)
                size += len(text)
            done.append((conv_id, part, "".join(texts), loss))
            if len(done) == 500:
                yield _formatted(done)
                done = []
        if done:
            yield _formatted(done)

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text")
    return ordered.select(ordered["conv_id"].cast("long").alias("conv_id"), "role", "text").mapInArrow(render, FORMATTED)


def _formatted(rows: list[tuple]) -> pa.RecordBatch:
    spans = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.string(), spans))],
        ["conv_id", "part", "text", "loss"])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What conversations formatted with ``TURNS`` hold, to compare with their source.

    Parses the text back and returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role,
    line break, text, line break for each turn), ``loss_chars`` (code points that count
    in training), ``loss_sha256`` (of these texts, unescaped) and ``formatted_chars``.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        for conv_id, parts in groupby(_rows(batches), lambda r: r["conv_id"]):
            turns, loss, n, loss_chars, chars, rest = hashlib.sha256(), hashlib.sha256(), 0, 0, 0, ""
            for part in parts:
                text, chars = part["text"], chars + len(part["text"])
                for span in part["loss"]:
                    said = unescape(text[span["start"] : span["start"] + span["length"]])
                    loss_chars += len(said)
                    loss.update(said.encode())
                rest, end = rest + text, 0
                for m in TURN.finditer(rest):
                    n, end = n + 1, m.end()
                    turns.update(f"{unescape_line(m[1])}\n{unescape(m[2])}\n".encode())
                rest = rest[end:]
            done.append((conv_id, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
            if len(done) == 5000:
                yield _digests(done)
                done = []
        if done:
            yield _digests(done)

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(digest, DIGESTS)


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if "sha256" in n else pa.int64())
                                       for c, n in zip(zip(*rows), names)], names)
