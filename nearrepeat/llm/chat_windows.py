r"""Chat transcripts cut into training windows of a token budget.

A turn reads ``### role: text</turn>`` and a line feed. Prefix sums of the turns'
token counts decide where a window ends, always between turns. Later windows
repeat the conversation's system turn and its last few turns as context. Only
assistant texts that a window holds for the first time are trained on, so each is
a target once.

A backslash inside a text makes the next character literal; it breaks up markers
that a text happens to contain and is doubled where it stands itself.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from nearrepeat.llm.packing import encoded, ranks

OPEN, CLOSE = "### ", "</turn>\n"
MARKER = re.compile(r"\\|(?<=#)##|(?<=<)/turn>")
ROLE = re.compile(r"### ((?:[^\\:]|\\.)*): ", re.S)
BUDGET_TOKENS, HISTORY_TOKENS = 1024, 256
FLUSH_CHARACTERS = 4 << 20
WINDOWS = "conv_id long, window long, text string, repeated long, loss array<struct<first:long,last:long>>"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

Turn = tuple[str, str]  # role, text


def escaped(text: str) -> str:
    return MARKER.sub(lambda m: "\\" + m[0], text)


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def formatted(turn: Turn) -> tuple[str, str]:
    """A turn's opening and its escaped text."""
    return OPEN + escaped(turn[0]).replace(":", "\\:") + ": ", escaped(turn[1])


def windows(turns: Iterable[tuple[Turn, int]], budget: int, history: int) -> Iterator[tuple[list[Turn], int]]:
    """Each window's turns and how many of the first ones only repeat; turns come with token counts.

    No more than a window and its history is held, however long the conversation.
    """
    system: list[tuple[Turn, int]] = []
    recent: deque[tuple[Turn, int]] = deque()
    now: list[tuple[Turn, int]] = []
    repeated = used = 0
    for nth, (turn, tokens) in enumerate(turns):
        if len(now) > repeated and used + tokens > budget:
            yield [t for t, _ in now], repeated
            held = system if tokens + sum(n for _, n in system) <= budget else []
            room = min(history, budget - tokens - sum(n for _, n in held))
            context: list[tuple[Turn, int]] = []
            for old in reversed(recent):
                room -= old[1]
                if room < 0:
                    break
                context.insert(0, old)
            now = held + context
            repeated, used = len(now), sum(n for _, n in now)
        now.append((turn, tokens))
        used += tokens
        if nth == 0 and turn[0] == "system":
            system = [(turn, tokens)]
        else:
            recent.append((turn, tokens))
            while len(recent) > 1 and sum(n for _, n in recent) > history:
                recent.popleft()
    if now:
        yield [t for t, _ in now], repeated


def parsed(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Of each turn in a window: where its escaped text lies, its role and its text."""
    at = 0
    while at < len(text):
        role = ROLE.match(text, at)
        end = text.index(CLOSE, role.end())
        yield role.end(), end, unescaped(role[1]), unescaped(text[role.end():end])
        at = end + len(CLOSE)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def chat_windows(conversations: DataFrame, tokenizer_file: str | None = None, budget: int = BUDGET_TOKENS,
                 history: int = HISTORY_TOKENS) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) into windows of at most ``budget`` tokens.

    One row per window: ``conv_id``, ``window`` from 0, ``text``, ``repeated`` (turns
    at its start that an earlier window holds too) and ``loss``, the character spans
    to train on. A turn above the budget gets a window of its own, and one that does not
    fit beside the system turn gets a window without it. Turns are ordered
    by turn, null first, then role and text; repeated rows are turns too. A null
    role or text is empty. Other columns are ignored.
    """
    model = ranks(tokenizer_file)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Turn, int]]:
        for batch in batches:
            conv, role, text = (batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))
            turns = [(r or "", t or "") for r, t in zip(role, text)]
            ids = encoded(["".join(formatted(t)) + CLOSE for t in turns], model)
            yield from zip(conv, turns, (len(i) // 4 for i in ids))

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("repeated", pa.int64()),
                            ("loss", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))])
        out, size = [], 0
        for conv, turns in groupby(counted(batches), key=lambda r: r[0]):
            for n, (held, repeated) in enumerate(windows((r[1:] for r in turns), budget, history)):
                parts, loss, at = [], [], 0
                for nth, turn in enumerate(held):
                    head, text = formatted(turn)
                    if nth >= repeated and turn[0] == "assistant":
                        loss.append({"first": at + len(head), "last": at + len(head) + len(text)})
                    parts += head, text, CLOSE
                    at += len(head) + len(text) + len(CLOSE)
                out.append({"conv_id": conv, "window": n, "text": "".join(parts), "repeated": repeated, "loss": loss})
                size += at
                if size > FLUSH_CHARACTERS:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out, size = [], 0
        yield pa.RecordBatch.from_pylist(out, schema)

    order = ("conv_id", "turn", "role", "text")
    return conversations.select(*order).repartition("conv_id").sortWithinPartitions(*order).mapInArrow(lay_out, WINDOWS)


def read_back(formatted_windows: DataFrame) -> DataFrame:
    """Digests of each conversation as its windows hold it: all turns, and all text under the loss mask."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in DIGESTS.split(", ")]
        out = []
        for conv, rows in groupby(rows_of(batches), key=lambda r: r[0]):
            turns, losses = hashlib.sha256(), hashlib.sha256()
            n = loss_chars = chars = 0
            for _, _, text, repeated, loss in rows:
                chars += len(text)
                for _, _, role, said in list(parsed(text))[repeated:]:
                    turns.update(f"{role}\n{said}\n".encode())
                    n += 1
                for span in loss:
                    target = unescaped(text[span["first"]:span["last"]])
                    losses.update(target.encode())
                    loss_chars += len(target)
            out.append(dict(zip(names, (conv, n, turns.hexdigest(), loss_chars, losses.hexdigest(), chars))))
        kinds = [pa.string() if "string" in f else pa.int64() for f in DIGESTS.split(", ")]
        yield pa.RecordBatch.from_pylist(out, pa.schema(list(zip(names, kinds))))

    return formatted_windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(digest, DIGESTS)
