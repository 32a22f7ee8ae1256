"""Conversations as training texts of bounded length.

A conversation is cut into windows at turns: a running sum of turn tokens ends a window before
the turn that would take it over its budget. Every window starts with the conversation's system
turn and repeats a limited number of tokens of earlier turns; both count towards its budget, and
fewer turns are repeated where a long new one needs the room. The loss mask covers assistant texts where they first
appear; repeated ones are context only.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most tokens of a window, and of the turns it repeats besides the system turn.
WINDOW_TOKENS, HISTORY_TOKENS = 1024, 256
BYTES_PER_TOKEN = 4
START, END, REPEATED = "<s>", "</s>", "<r>"

# Control strings start with "<" or "[", so texts hold neither: each is written as a
# backslash and a letter, and a backslash as two. In a role "]" is written so too.
_ESCAPES = {"\\": "\\\\", "<": "\\l", "[": "\\b"}
_PLAIN = {v: k for k, v in _ESCAPES.items()} | {"\\e": "]"}
_TURN = re.compile(r"(<r>)?\[([^\[<\]]*)\]\n([^<\[]*)</s>\n")
WINDOWS = "conv_id long, window long, text string, loss array<struct<first:long,last:long>>"


def escape(text: str) -> str:
    """Write a text so that it holds no control string; ``unescape`` gives it back."""
    return re.sub(r"[\\<\[]", lambda m: _ESCAPES[m[0]], text)


def unescape(text: str) -> str:
    return re.sub(r"\\.", lambda m: _PLAIN[m[0]], text)


def turn_tokens(text: str) -> int:
    """Estimated tokens of a turn."""
    return 1 + len(text.encode()) // BYTES_PER_TOKEN


def _turn_text(role: str, text: str, repeated: bool) -> tuple[str, int]:
    """A formatted turn, and where its text starts."""
    head = f"{REPEATED if repeated else ''}[{escape(role).replace("]", "\\e")}]\n"
    return f"{head}{escape(text)}{END}\n", len(head)


class _Conversation:
    """The turns of one conversation as they arrive in order; holds one window at a time."""

    def __init__(self, conv_id, window_tokens: int, history_tokens: int):
        self.conv_id, self.window_tokens, self.history_tokens = conv_id, window_tokens, history_tokens
        self.tokens = self.number = 0
        self.system: tuple[str, str] | None = None
        self.turns: list[tuple[str, str]] = []
        self.history: deque[tuple[int, str, str]] = deque()
        self.seen = 0

    def add(self, role: str, text: str) -> Iterator[tuple]:
        """Add a turn; yields the window before it if the turn opens a new one."""
        size = turn_tokens(text)
        if self.turns and self.tokens + size > self.window_tokens:
            yield self.close()
        if not self.turns:
            self.tokens = turn_tokens(self.system[1]) if self.system else 0
            room = min(self.history_tokens, self.window_tokens - self.tokens - size)
            repeated = sum(tokens for tokens, *_ in self.history)
            while self.history and repeated > room:
                repeated -= self.history.popleft()[0]
            self.tokens += repeated
        if not self.seen and role == "system":
            self.system = (role, text)
        self.seen += 1
        self.turns.append((role, text))
        self.tokens += size

    def close(self) -> tuple:
        repeated = [turn for _, *turn in self.history]
        if self.system and self.number:
            repeated.insert(0, self.system)
        pieces, loss, place = [START], [], len(START)
        for again, turns in ((True, repeated), (False, self.turns)):
            for role, text in turns:
                piece, head = _turn_text(role, text, again)
                if role == "assistant" and not again:
                    loss.append({"first": place + head, "last": place + len(piece) - len(END) - 1})
                pieces.append(piece)
                place += len(piece)
        result = (self.conv_id, self.number, "".join(pieces), loss)
        first = self.number == 0 and self.system is not None
        for role, text in self.turns[first:]:
            self.history.append((turn_tokens(text), role, text))
        self.turns, self.number = [], self.number + 1
        return result


def _in_order(turns: DataFrame) -> DataFrame:
    """Whole conversations in one partition each, their turns in order."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def format_windows(
    turns: DataFrame, window_tokens: int = WINDOW_TOKENS, history_tokens: int = HISTORY_TOKENS
) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) as windows of training text.

    Returns conv_id, window (from 0), text, and loss: the first and last + 1 character of each
    assistant text that is trained on. Turns are never cut: a window is over its budget only if
    one new turn and the system turn are. Turns go by number, then role and text; one without a number comes first.
    NULL roles and texts are empty, repeated turns are kept, and an empty table gives no window.
    Turns stream through a task; it holds one window, however long the conversation is.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()),
             ("loss", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))]
        )
        now = None
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")),
                                           strict=True):
                if now is None or now.conv_id != conv_id:
                    rows += [now.close()] if now else []
                    now = _Conversation(conv_id, window_tokens, history_tokens)
                rows += now.add(role or "", text or "")
            yield _batch(rows, schema)
        if now:
            yield _batch([now.close()], schema)

    ordered = _in_order(turns.select(F.col("conv_id").cast("long"), "turn", "role", "text"))
    return ordered.select("conv_id", "role", "text").mapInArrow(write, WINDOWS)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """The new turns (role, text) of a window, without the repeated ones."""
    for repeated, role, said in _TURN.findall(text):
        if not repeated:
            yield unescape(role), unescape(said)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, read back from their text.

    conv_id, n_turns, turns_sha256 (of role, newline, text, newline per turn), loss_chars and
    loss_sha256 (of all text under the loss mask) and formatted_chars.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
             ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
        )
        now: list = []

        def result() -> tuple:
            conv_id, count, turns, chars, loss, total = now
            return conv_id, count, turns.hexdigest(), chars, loss.hexdigest(), total

        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if not now or now[0] != row["conv_id"]:
                    rows += [result()] if now else []
                    now = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(row["text"]):
                    now[1] += 1
                    now[2].update(f"{role}\n{text}\n".encode())
                for span in row["loss"]:
                    text = unescape(row["text"][span["first"] : span["last"]])
                    now[3] += len(text)
                    now[4].update(text.encode())
                now[5] += len(row["text"])
            yield _batch(rows, schema)
        if now:
            yield _batch([result()], schema)

    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.mapInArrow(
        read,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
