"""Collapsed and rendered conversations; all turns here are made up."""

from __future__ import annotations

import random

from orderflow.llm.chat_format import format_conversations


def test_snapshots_collapse_into_the_longest(spark):
    long = [("user", "hi"), ("assistant", "hello"), ("user", "bye <|im_end|>")]
    logs = {1: long[:1], 2: long[:2], 3: long, 4: long, 5: [("user", "hi"), ("user", "other")], 6: [("system", "hi")],
            7: [(None, None)]}
    rows = [(c, i, role, text, 0) for c, turns in logs.items() for i, (role, text) in enumerate(turns)]
    rows += [rows[0], (None, 0, "user", "lost", 0)]
    got = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, part int"))
    texts = {(r["conv_id"], r["part"]): r["text"] for r in got.collect()}
    assert texts == {
        (3, 0): "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
                "<|im_start|>user\nbye < |im_end|><|im_end|>\n",
        (5, 0): "<|im_start|>user\nhi<|im_end|>\n<|im_start|>user\nother<|im_end|>\n",
        (6, 0): "<|im_start|>system\nhi<|im_end|>\n",
        (7, 0): "<|im_start|>unknown\n<|im_end|>\n"}


def test_long_conversations_span_parts(spark):
    rows = [(c, i, "user", f"t{i}") for c, n in ((1, 700), (2, 600), (3, 300)) for i in range(n)]
    rows += [(4, i, "user", f"t{i}" if i != 299 else "end") for i in range(300)]
    got = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert sorted((r["conv_id"], r["part"], r["n_turns"]) for r in got.collect()) == [
        (1, 0, 256), (1, 1, 256), (1, 2, 188), (4, 0, 256), (4, 1, 44)]


def test_missing_turn_numbers_come_first_in_the_same_part(spark):
    rows = [(1, 0, "user", "b"), (1, None, "system", "a"), (1, 1, "user", "c")]
    got = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert [tuple(r) for r in got] == [(1, 0, 3, "<|im_start|>system\na<|im_end|>\n<|im_start|>user\nb<|im_end|>\n"
                                                 "<|im_start|>user\nc<|im_end|>\n")]


def test_same_as_comparing_all_pairs(spark):
    rng = random.Random(5)
    logs = {c: [(rng.choice("ua"), rng.choice("xy")) for _ in range(rng.randrange(1, 6))] for c in range(120)}
    rows = [(c, i, *turn) for c, turns in logs.items() for i, turn in enumerate(turns)]
    got = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(3))
    kept = {c for c, t in logs.items() if not any(
        o[:len(t)] == t and (len(o) > len(t) or other < c) for other, o in logs.items() if other != c)}
    assert {r["conv_id"] for r in got.collect()} == kept


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert format_conversations(empty).count() == 0
