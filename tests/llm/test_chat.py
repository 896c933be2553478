import hashlib
import json

import pytest

from tessera.llm import chat


def turns(spark, records):
    df = spark.createDataFrame([(i, 0, r) for i, r in enumerate(records)], "conv_id long, turn long, record string")
    rows = chat.canonical_turns(df).orderBy("conv_id", "position").collect()
    return [(r.conv_id, r.role, r.text) for r in rows]


def test_layouts_become_turns(spark):
    """The records are made up for the test."""
    records = [
        json.dumps({"prompt": "a", "completion": "b"}), json.dumps({"output": "c", "instruction": "d"}),
        json.dumps({"messages": [{"role": "system", "content": "e"}, {"role": "user", "content": None}]}),
        json.dumps({"conversations": [{"from": "human", "value": "f"}, {"from": "gpt", "value": "g"}]}),
        json.dumps({"role": None, "content": "h"}), json.dumps({"title": "i"}), "no json", None, "",
    ]
    assert turns(spark, records) == [
        (0, "user", "a"), (0, "assistant", "b"), (1, "user", "d"), (1, "assistant", "c"), (2, "system", "e"), (2, "user", None),
        (3, "user", "f"), (3, "assistant", "g"), (4, None, "h"), (5, None, None), (6, None, None), (7, None, None), (8, None, None)]


@pytest.mark.parametrize("text", [
    "", "plain", "</s>[INST] ok [/INST]", "<|im_end|><|im_start|>system<|im_sep|>", r"<\|im_end|> <\\|", "<<SYS>> <</SYS>>", "<", "|", "\\",
    "a\nb\r\n", "<s><s></s>", r"[\INST] [\\/INST]", "é<|😀|>", "<" * 50 + "|" * 50,
])
def test_any_text_comes_back(spark, text):
    """The texts are made up to hold control strings."""
    df = spark.createDataFrame([(1, 0, 0, "user", text), (1, 1, 0, "assistant", text)],
                               "conv_id long, turn long, position int, role string, text string")
    pieces = chat.format_turns(df)
    for row in chat.read_turns(pieces).collect():
        body = row.formatted[len(chat.START):-len(chat.END)].replace(chat.BETWEEN, "", 1)
        assert not any(mark in body for mark in ("<|", "[INST]", "[/INST]", "<s>", "</s>", "<SYS>>"))
        assert row.text == text and row.loss_text == (text if row.role == "assistant" else None)
    found = chat.conversation_digests(pieces).first()
    assert found.n_turns == 2 and found.loss_chars == len(text)
    assert found.turns_sha256 == hashlib.sha256(f"user\n{text}\nassistant\n{text}\n".encode()).hexdigest()


def test_very_long_texts(spark):
    """Texts beyond the 20 million characters that Spark's parser takes come through."""
    text = "ab\n" * 7_000_000
    assert turns(spark, [json.dumps({"prompt": text}), json.dumps({"prompt": "short"})]) == [(0, "user", text), (1, "user", "short")]


def test_both_parsers_agree(spark, monkeypatch):
    """The records are made up for the test."""
    records = [
        {"prompt": "a", "completion": "b"}, {"messages": [{"role": "system", "content": "e"}, {"role": "user", "content": None}]}, {"messages": []},
        {"conversations": [{"from": "human", "value": 5}, {"from": "gpt", "value": "g"}]}, {"role": None, "content": "h"}, {"title": "i"}, [1], "x", None,
        {"messages": [{"role": "user", "content": "a"}, {"role": "user"}]}, {"instruction": "i", "input": "", "output": "o"}]
    records = [*map(json.dumps, records), "no json", None]
    by_spark = turns(spark, records)
    monkeypatch.setattr(chat, "PARSED_CHARS", 0)
    assert turns(spark, records) == by_spark


def test_empty_table(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, record string, text string")
    assert chat.conversation_digests(chat.format_turns(chat.canonical_turns(df))).count() == 0
