"""Conversations as training text with a loss mask over the assistant's words.

A conversation is rendered and encoded once, as a whole. The sorted spans of
its assistant texts are then located among the sorted token offsets by binary
search, so the mask agrees with the text whatever the tokenizer merges.

A turn reads ``<|im_start|>role<|im_sep|>text<|im_end|>``. Inside roles and
texts ``<|`` is written ``<\\|`` (and ``<\\|`` one backslash longer, and so on),
so they can neither end a turn nor begin one, and are restored exactly.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Conversations that a task holds as Python objects at a time; their tokens take many times their text.
PIECE_ROWS = 64

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
_OPENING = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(MIDDLE) + "(.*?)" + re.escape(END), re.DOTALL)


def escape(text: str) -> str:
    """Put one more backslash before each bar that follows ``<`` and any backslashes."""
    return _OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED.sub(r"<\1|", text)


def render(turns: list[tuple[str, str]], learned: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The conversation's text and the spans of the texts whose role is ``learned``."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = START + escape(role) + MIDDLE, escape(text)
        if role == learned:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def mask_tokens(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """True for the tokens that lie in one of the spans; both are sorted by place."""
    mask = np.zeros(len(starts), bool)
    if spans:
        lo, hi = np.array(spans).T
        for a, b in zip(np.searchsorted(starts, lo), np.searchsorted(ends, hi, "right"), strict=True):
            mask[a:b] = True
    return mask


def load_tokenizer(definition: str):
    """A tokenizer from its JSON definition, with the template's marks as tokens of their own."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([START, MIDDLE, END])
    return tokenizer


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, no more than ``PIECE_ROWS`` at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, PIECE_ROWS):
            yield batch.slice(at, PIECE_ROWS)


def _batch(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types.values(), strict=True)], names=list(types)
    )


def format_conversations(
    conversations: DataFrame, tokenizer_file: str | None = None, learned: str = "assistant"
) -> DataFrame:
    """One row per ``conv_id`` of ``(conv_id, turn, role, text)``, its turns in order.

    Returns ``text``, ``token_ids``, ``token_starts`` and ``token_ends`` (code
    points of ``text``) and ``loss_mask``, true on the tokens of texts whose
    role is ``learned``. Null roles and texts are empty. Rows of one turn
    number follow each other by role and text; repeated rows are repeated
    turns. Further columns are ignored; an empty table gives an empty result.

    ``tokenizer_file`` is read here and sent to the tasks; by default it is
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = conversations.sparkSession.sparkContext.broadcast(file.read())
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    ints = pa.list_(pa.int32())
    types = {
        "conv_id": pa.int64(), "text": pa.string(), "token_ids": ints, "token_starts": ints, "token_ends": ints,
        "loss_mask": pa.list_(pa.bool_()),
    }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition.value)
        for piece in _pieces(batches):
            rows = []
            for conv_id, turns in zip(piece["conv_id"].to_pylist(), piece["turns"].to_pylist(), strict=True):
                text, spans = render([(t["role"], t["text"]) for t in turns], learned)
                encoded = tokenizer.encode(text, add_special_tokens=False)
                starts, ends = np.array(encoded.offsets, np.int32).reshape(-1, 2).T.copy()
                rows.append((conv_id, text, np.array(encoded.ids, np.int32), starts, ends, mask_tokens(starts, ends, spans)))
            yield _batch(rows, types)

    return whole.mapInArrow(
        run,
        "conv_id long, text string, token_ids array<int>, token_starts array<int>, "
        "token_ends array<int>, loss_mask array<boolean>",
    )


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a rendered conversation."""
    return [(unescape(role), unescape(body)) for role, body in _TURN.findall(text)]


def read_loss_text(text: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> str:
    """All text under the loss mask; tokens that share a character count it once.

    Each masked stretch is read by itself, so the end of one text and the begin of
    the next are never taken for an escape.
    """
    stretches, done = [], -1
    for a, b in zip(starts[mask], ends[mask], strict=True):
        if a > done:
            stretches.append([])
        if b > done:
            stretches[-1].append(text[max(a, done) : b])
            done = b
    return "".join(unescape("".join(parts)) for parts in stretches)


def summarize_formatted(formatted: DataFrame) -> DataFrame:
    """Counts and digests per conversation, read back from the formatted rows alone."""

    types = {
        "conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
        "loss_sha256": pa.string(), "formatted_chars": pa.int64(),
    }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sha(text: str) -> str:
            return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

        for piece in _pieces(batches):
            rows = []
            for r in piece.to_pandas().itertuples(index=False):
                turns = read_turns(r.text)
                loss = read_loss_text(r.text, r.token_starts, r.token_ends, r.loss_mask.astype(bool))
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((r.conv_id, len(turns), sha(said), len(loss), sha(loss), len(r.text)))
            yield _batch(rows, types)

    return formatted.select("conv_id", "text", "token_starts", "token_ends", "loss_mask").mapInArrow(
        run,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
