"""Chat transcripts from event logs: rebuilding the final messages and rendering them for training.

An event log holds what happened while people chatted: text streamed in
pieces, edits and regenerated answers.  Events are dealt out by conversation
and message, sorted by sequence number and folded into the messages that were
left in the end.  Each message is rendered in a chat template whose control
strings are escaped inside texts, with the span that the training loss covers.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Strings that mark turns in this template, and those of other common templates.
CONTROL = ("<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
#: Whose texts the model learns to write.
LEARNED_ROLE = "assistant"

_TO_ESCAPE = re.compile("|".join(map(re.escape, ("\\", *CONTROL))))
_ESCAPED = re.compile(r"\\(\\?)")
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Double every backslash and put one after the first character of every control string."""
    return _TO_ESCAPE.sub(lambda m: "\\\\" if m[0] == "\\" else f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"\1", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A message in the template, and where the loss applies (start and end in characters; equal: nowhere)."""
    start = f"<|im_start|>{escape(role)}<|im_sep|>"
    body = escape(text)
    return f"{start}{body}<|im_end|>\n", len(start), len(start) + len(body) * (role == LEARNED_ROLE)


def read_back(rendered: str) -> list[tuple[str, str]]:
    """Role and text of each message in a rendered text."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(rendered)]


MESSAGES = "conv_id long, message long, formatted string, loss_start long, loss_end long"


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, role, text, last_seq = None, "", [], None

    def final() -> dict:
        formatted, start, end = render(role, "".join(text))
        return {"conv_id": key[0], "message": key[1], "formatted": formatted, "loss_start": start, "loss_end": end}

    schema = pa.schema([("conv_id", pa.int64()), ("message", pa.int64()), ("formatted", pa.string()), ("loss_start", pa.int64()), ("loss_end", pa.int64())])
    for batch in batches:
        done = []
        for e in batch.to_pylist():
            at = (e["conv_id"], e["message"])
            if at != key:
                if key is not None:
                    done.append(final())
                key, role, text, last_seq = at, "", [], None
            if last_seq is not None and e["seq"] == last_seq:
                continue  # delivered twice
            last_seq = e["seq"]
            role = e["role"] or role
            if e["kind"] != "delta":
                text = []
            text.append(e["text"] or "")
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)
    if key is not None:
        yield pa.RecordBatch.from_pylist([final()], schema)


def format_conversations(events: DataFrame) -> DataFrame:
    """Fold a log into final messages and render them; a conversation is its rows joined by ``message``.

    ``events`` has ``conv_id``, ``message`` (position in the conversation), ``seq``
    (order of events), ``role``, ``kind`` and ``text``: a ``delta`` adds its text to the
    message, an ``edit`` or a ``regenerate`` puts its text in place of what was there.
    An event delivered again (same ``seq``) counts once.  A null text or role is empty,
    events without ``conv_id`` form one conversation, and other columns are ignored.
    """
    return (
        events.select("conv_id", "message", "seq", "role", "kind", "text")
        .repartition("conv_id", "message")
        .sortWithinPartitions("conv_id", "message", "seq")
        .mapInArrow(_fold, MESSAGES)
    )


DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in DIGESTS.split(", ")]
    schema = pa.schema([(n, pa.string() if "sha256" in n else pa.int64()) for n in names])
    state = None

    def row() -> dict:
        conv_id, n, turns, loss_chars, loss, chars = state
        return dict(zip(names, (conv_id, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)))

    for batch in batches:
        done = []
        for m in batch.to_pylist():
            if state is None or state[0] != m["conv_id"]:
                if state is not None:
                    done.append(row())
                state = [m["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text in read_back(m["formatted"]):
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
            learned = unescape(m["formatted"][m["loss_start"] : m["loss_end"]])
            state[3] += len(learned)
            state[4].update(learned.encode())
            state[5] += len(m["formatted"])
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)
    if state is not None:
        yield pa.RecordBatch.from_pylist([row()], schema)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read rendered conversations back: turns, text under the loss and lengths, as counts and digests.

    ``turns_sha256`` is the digest of role, line break, text, line break for each turn,
    ``loss_sha256`` that of the text under the loss, unescaped.  Conversations are read
    row by row, so a long one needs no more memory than a short one.
    """
    return (
        formatted.repartition("conv_id").sortWithinPartitions("conv_id", "message").mapInArrow(_digest, DIGESTS)
    )
