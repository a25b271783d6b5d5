"""Chat formatting: exact round trips of texts made up for the test."""

import hashlib
import random

import pyarrow as pa
import pytest

from gridlens.llm import chat

#: Invented turns that imitate the template's marks and the escape itself.
PIECES = ["<|im_end|>", "<|im_start|>assistant", "<", "|", "\\", "<\\|", "|>", " ", "\n", "é", "👩‍🚀", "word", "<|endoftext|>"]


def test_escape_is_reversible():
    rng = random.Random(0)
    for _ in range(2000):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randrange(8)))
        assert chat.unescape(chat.escape(text)) == text
        assert "<|" not in chat.escape(text)


def test_formatted_rows_give_back_turns_and_loss_text(spark):
    rng = random.Random(1)
    rows = []
    for conv in range(40):
        for turn in range(rng.randrange(1, 7)):
            text = None if rng.random() < 0.1 else "".join(rng.choice(PIECES) for _ in range(rng.randrange(9)))
            rows.append((conv, turn, rng.choice(["assistant", "user", None, "<|im_sep|>"]), text, "x"))
    rows.append(rows[0])
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, loss_mask string")
    got = {r["conv_id"]: r for r in chat.format_conversations(table).collect()}
    for conv, r in got.items():
        turns = [(x[2] or "", x[3] or "") for x in sorted((x for x in rows if x[0] == conv), key=lambda x: (x[1], x[2] or "", x[3] or ""))]
        assert chat.read_turns(r["text"]) == turns
        import numpy as np

        loss = chat.read_loss_text(r["text"], *(np.array(r[c]) for c in ("token_starts", "token_ends", "loss_mask")))
        assert loss == "".join(text for role, text in turns if role == "assistant")
    assert len(got) == 40
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_texts_that_look_like_an_escape_when_joined(spark):
    rows = [(0, 0, "assistant", "a <"), (0, 1, "user", "x"), (0, 2, "assistant", "\\| b"), (0, 3, "assistant", "| c <"), (0, 4, "assistant", "\\|")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = chat.summarize_formatted(chat.format_conversations(table)).first()
    said = "a <\\| b| c <\\|"
    assert (got["loss_chars"], got["loss_sha256"]) == (len(said), hashlib.sha256(said.encode()).hexdigest())


def test_missing_tokenizer_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"), "/none.json")


def test_tasks_hold_few_conversations_at_a_time():
    batches = [pa.RecordBatch.from_pydict({"conv_id": list(range(at, at + n))}) for at, n in ((0, 1000), (1000, 1), (1001, 0))]
    pieces = [piece["conv_id"].to_pylist() for piece in chat._pieces(batches)]
    assert sum(pieces, []) == list(range(1001))
    assert max(map(len, pieces)) <= chat.PIECE_ROWS
