r"""Conversations as token ids with a loss mask.

Each turn becomes ``<|turn|>role<|text|>text<|end|>``. The role and the text are
encoded on their own and the three marks are spliced in as reserved ids just
above the vocabulary, so no text can ever produce a mark. For readers of the
decoded text, control strings that occur in a role or text (these marks and
those of other common templates) get a backslash after their first character:
``<|end|>`` becomes ``<\|end|>``. Where backslashes stand there already, one more
is added, so the original always comes back.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = ("<|turn|>", "<|text|>", "<|end|>")
_CONTROL = r"(?=(?:\|\w+\||/?s)>|/?INST\])"
_ESCAPE = re.compile(r"([<\[])(\\*)" + _CONTROL)
_UNESCAPE = re.compile(r"([<\[])\\(\\*)" + _CONTROL)

#: How byte-level vocabularies split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters encoded at once. The pattern looks back over all of a long run of white space.
AT_ONCE = 1 << 14
FORMATTED = "conv_id long, turn long, role string, ids array<int>, loss array<boolean>"
SUMMARY = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_tokens long"
)


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def vocabulary_path(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """A rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content: a Base64 token and its rank a line.
    It is built once for all tasks of a Python process."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def encode(words: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of a text without marks; long texts are cut at fixed places."""
    return [i for start in range(0, len(text), AT_ONCE) for i in words.encode_ordinary(text[start : start + AT_ONCE])]


def assemble(words: tiktoken.Encoding, role: str, text: str, learned: bool) -> tuple[np.ndarray, np.ndarray]:
    """Ids of one turn and which of them the loss counts: the text's own if it is
    ``learned``, from the running sum of a step up at its start and down at its end."""
    turn, body, end = range(words.n_vocab, words.n_vocab + 3)
    head = [turn, *encode(words, escape(role)), body]
    said = encode(words, escape(text))
    steps = np.zeros(len(head) + len(said) + 2, np.int8)
    steps[len(head)] += learned
    steps[len(head) + len(said)] -= learned
    return np.array([*head, *said, end], np.int32), np.cumsum(steps[:-1]) > 0


def format_turns(turns: DataFrame, ranks_path: str, learned_role: str = "assistant") -> DataFrame:
    """One formatted row for each row of ``turns`` (conv_id, turn, role, text).

    A conversation is its rows' ids end to end in the order of ``turn``; it is
    never held as a whole, however long it is. Null roles and texts count as
    empty. Repeated rows stay repeated. Other columns are ignored.
    """
    with open(ranks_path, "rb") as file:
        sent = turns.sparkSession.sparkContext.broadcast(file.read())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoding(sent.value)
        for batch in batches:
            rows = [assemble(words, r or "", t or "", r == learned_role) for r, t in zip(batch["role"].to_pylist(), batch["text"].to_pylist(), strict=True)]
            ids, loss = [pa.array([row[i] for row in rows], pa.list_(kind)) for i, kind in enumerate((pa.int32(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["turn"], batch["role"], ids, loss], ["conv_id", "turn", "role", "ids", "loss"])

    own = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    return own.mapInArrow(work, FORMATTED)


def read_turn(words: tiktoken.Encoding, ids: list[int], loss: list[bool]) -> tuple[str, str, str, int]:
    """Role, text and learned text of a formatted turn, and the length of the turn
    as text with its marks."""
    first = words.n_vocab
    if ids[0] != first or ids[-1] != first + 2:
        raise ValueError("a formatted turn starts and ends with its marks")
    body = ids.index(first + 1)
    role, text = words.decode(ids[1:body]), words.decode(ids[body + 1 : -1])
    learned = words.decode(list(compress(ids, loss)))
    return unescape(role), unescape(text), unescape(learned), len(role) + len(text) + sum(map(len, MARKS))


class _Digest:
    """What is known so far of a conversation read turn by turn."""

    def __init__(self, conversation: int | None):
        self.conversation = conversation
        self.turns, self.learned = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = self.n_tokens = 0

    def add(self, role: str, text: str, learned: str, chars: int, tokens: int) -> None:
        self.turns.update(f"{role}\n{text}\n".encode())
        self.learned.update(learned.encode())
        self.n_turns += 1
        self.loss_chars += len(learned)
        self.chars += chars
        self.n_tokens += tokens

    def row(self) -> tuple:
        return self.conversation, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.learned.hexdigest(), self.chars, self.n_tokens


def summarise(formatted: DataFrame, ranks_path: str) -> DataFrame:
    """Read formatted turns back and return one row for each conversation: its
    turns, digests of all it says and of what the loss counts, and its length.

    Turns without a number come last; equal numbers go by role, then by ids. The
    turns of a conversation pass through one task in order, a batch at a time.
    """
    with open(ranks_path, "rb") as file:
        sent = formatted.sparkSession.sparkContext.broadcast(file.read())
    names = [field.split()[0] for field in SUMMARY.split(", ")]
    kinds = [pa.string() if name.endswith("sha256") else pa.int64() for name in names]

    def packed(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in done], kind) for i, kind in enumerate(kinds)], names)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoding(sent.value)
        current = None
        for batch in batches:
            done = []
            for conversation, ids, loss in zip(*(batch[c].to_pylist() for c in ("conv_id", "ids", "loss")), strict=True):
                if current is None or current.conversation != conversation:
                    done += [current.row()] if current else []
                    current = _Digest(conversation)
                current.add(*read_turn(words, ids, loss), len(ids))
            yield packed(done)
        if current:
            yield packed([current.row()])

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "ids")
    return ordered.select("conv_id", "ids", "loss").mapInArrow(work, SUMMARY)
