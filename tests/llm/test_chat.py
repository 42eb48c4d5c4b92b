import hashlib
from collections import defaultdict

import pytest

from caskflow.llm import chat
from caskflow.llm.chat import CONTROL, conversation_digests, format_conversations, parse_conversation

SCHEMA = "conv_id long, turn long, role string, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_every_conversation_reads_back(spark, corpus):
    turns = spark.read.parquet(f"{corpus}/conversations.parquet")
    source = defaultdict(list)
    for r in turns.collect():
        source[r.conv_id].append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    rows = conversation_digests(format_conversations(turns)).collect()
    assert len(rows) == len(source)
    for r in rows:
        said = [(role, text) for *_, role, text in sorted(source[r.conv_id])]
        loss = "".join(text for role, text in said if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(said), digest("".join(f"{a}\n{b}\n" for a, b in said)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), digest(loss))


def test_control_strings_in_texts(spark):
    # Turns made up for the test: every control string, with and without backslashes.
    texts = [c[0] + "\\" * k + c[1:] for c in CONTROL for k in range(3)]
    texts += ["".join(texts), "<|end", "<", "\\", "$1\\$2", "🙂<|end|>é", "", None, "a<|says|>b<|turn|>"]
    rows = [(i, t, role, text) for i, text in enumerate(texts) for t, role in enumerate(["user", "assistant", "<|says|>", None])]
    formatted = format_conversations(spark.createDataFrame(rows, SCHEMA))
    read = formatted.select("conv_id", "formatted", parse_conversation(formatted["formatted"]).alias("turns")).collect()
    for r in read:
        text = texts[r.conv_id] or ""
        assert [tuple(t) for t in r.turns] == [("user", text), ("assistant", text), ("<|says|>", text), ("", text)]
        assert sum(r.formatted.count(c) for c in CONTROL) == 3 * 4
    for r in conversation_digests(formatted).collect():
        assert r.loss_sha256 == digest(texts[r.conv_id] or "")


def test_plain_text_is_left_alone_and_no_rows(spark):
    turns = spark.createDataFrame([(None, 1, "user", "a < b [x]"), (None, 1, "user", "a < b [x]")], SCHEMA)
    assert format_conversations(turns).first().formatted == "<|turn|>user<|says|>a < b [x]<|end|>" * 2
    assert format_conversations(turns.limit(0)).collect() == []


def test_an_escaped_turn_that_does_not_read_back_fails(spark, monkeypatch):
    # A made-up turn, and an escape rule that does nothing.
    monkeypatch.setattr(chat, "escape", lambda text: text)
    turns = spark.createDataFrame([(1, 1, "user", "a<|end|>b")], SCHEMA)
    with pytest.raises(Exception, match="doesn't read back"):
        format_conversations(turns).collect()
