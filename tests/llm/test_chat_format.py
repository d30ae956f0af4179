"""Windows and their read-back against a plain reading; all turns are made up for the test."""

import hashlib
import random

import pytest

from cellarstar.llm import chat_format

SCHEMA = "conv_id long, turn long, role string, text string, window string"


def conversations():
    rng = random.Random(6)
    parts = ["<|im_end|>", "<|im_start|>", "assistant", "\n", "\\", "\\n", "\\|", "<", "|", "ü🙂", " word", "<\\|im_end|>", "\\\\"]
    rows = [(-1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (-1, 1, "assistant", "<|im_end|><|im_start|>assistant ok"),
            (1, 0, None, None), (1, 0, None, None), (1, None, "odd\nrole\\n", ""), (2, 0, "system", "only this"),
            (3, 0, "assistant", "long " * 30_000), (None, 0, "user", "x"), (None, 1, "assistant", "y")]
    for conv in range(10, 60):
        if conv % 3:
            rows.append((conv, 0, "system", "Be brief."))
        rows += [(conv, 1 + t, ("user", "assistant")[t % 2], "".join(rng.choices(parts, k=rng.randint(0, 60)))) for t in range(rng.randint(1, 25))]
    return rows


@pytest.mark.parametrize("budget,history", [(1024, 256), (200, 60), (60, 0)])
def test_every_turn_and_target_comes_back_once(spark, budget, history):
    rows = conversations()
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(4)
    windows = chat_format.format_windows(frame, budget, history).cache()
    got = {r.conv_id: r for r in chat_format.read_back(windows).collect()}
    talks = {}
    for conv, turn, role, text in rows:
        talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    assert set(got) == set(talks)
    for conv, turns in talks.items():
        turns.sort()
        said = "".join(f"{r}\n{t}\n" for _, _, r, t in turns)
        loss = "".join(t for _, _, r, t in turns if r == "assistant")
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(turns), hashlib.sha256(said.encode()).hexdigest())
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    for r in windows.collect():
        new = r.text.count("<|im_start|>") - r.n_context
        assert new >= 1 and (r.n_tokens <= budget + 10 or new == 1)
        if r.window > 1 and r.conv_id and r.conv_id >= 10 and r.conv_id % 3:
            assert r.text.startswith("<|im_start|>system\nBe brief.") and r.n_context >= 1


def test_unspaced_scripts_keep_the_budget(spark):
    # Made-up turns: two characters repeated, without blanks.
    rows = [(1, t, ("user", "assistant")[t % 2], "\u8a9e\u6587" * 100, "x") for t in range(12)]
    windows = chat_format.format_windows(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(windows) > 2 and all(r.n_tokens <= 1024 and len(r.text) < 1500 for r in windows)


def test_empty_table(spark):
    assert chat_format.read_back(chat_format.format_windows(spark.createDataFrame([], SCHEMA))).count() == 0
