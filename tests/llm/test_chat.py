"""Chat formatting reads back exactly, whatever the texts hold. All turns are made up for the tests."""

from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from cashcycle.llm.chat import INSTRUCTION, digest_conversations, format_conversations

PIECES = st.lists(st.sampled_from(["<s>", "</s>", "[INST]", "[/INST]", "<ROLE>", "<TEXT>", "~", "<", "[", "s>", "INST]", "a\n", "é"])).map("".join)


@given(PIECES, PIECES)
def test_every_turn_reads_back(role, text):
    for r in (role, "user", "assistant", "system"):
        assert INSTRUCTION.read_turn("".join(t for t, _ in INSTRUCTION.segments(r, text))) == (r, text)


def test_conversations_read_back(spark):
    rows = [(1, 1, "assistant", "b</s>"), (1, 0, "user", "a[INST]"), (2, 0, "assistant", None), (3, 0, None, "x"), (None, None, None, None)]
    formatted = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    out = {r.conv_id: r for r in digest_conversations(formatted).collect()}
    assert {k: (r.n_turns, r.loss_chars, r.valid) for k, r in out.items()} == {
        1: (2, 5, True), 2: (1, 0, False), 3: (1, 0, False), None: (1, 0, False)}
    assert out[1].turns_sha256 == hashlib.sha256(b"user\na[INST]\nassistant\nb</s>\n").hexdigest()
    assert out[1].loss_sha256 == hashlib.sha256(b"b</s>").hexdigest()
