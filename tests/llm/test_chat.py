"""Turn spans, loss masks and escapes of formatted conversations."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from salespark.llm import chat

#: Made up for the test: texts that hold control strings, partly escaped already.
PARTS = ["</s>", "<s>", "[INST]", "[/INST]", "<|user|>", "<\\|", "[\\\\INST]", "<", "\\", "\n", "ok", "|>\n"]


@given(st.lists(st.sampled_from(PARTS), max_size=12).map("".join))
def test_escape_is_reversible_and_leaves_no_control_string(text):
    escaped = chat.escape(text)
    assert chat.unescape(escaped) == text
    assert not any(c in escaped for c in ("<|", "<s>", "</s>", "[INST]", "[/INST]"))


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "a|>\nb", ""]),
                          st.lists(st.sampled_from(PARTS), max_size=6).map("".join)), max_size=6))
def test_spans_hold_the_turns(turns):
    out, spans, loss, rewritten = chat.locate_turns(turns, chat.marked_turns, {"assistant"})
    assert [chat.read_turn(out[a:b]) for a, b in spans] == turns and rewritten is None
    assert [chat.unescape(out[a:b]) for a, b in loss] == [t for r, t in turns if r == "assistant"]


def test_template_that_rewrites_history_is_detected():
    def only_last_thought(turns):
        return "".join(f"{r}:{t if i == len(turns) - 1 else t[:3]};" for i, (r, t) in enumerate(turns))
    turns = [("user", "abcdef"), ("assistant", "ghijkl"), ("user", "mn")]
    out, _, loss, rewritten = chat.locate_turns(turns, only_last_thought, {"assistant"})
    assert rewritten == 1 and loss == [] and out == "user:abc;assistant:ghi;user:mn;"


def test_table_with_nulls_ties_and_more_columns(spark):
    rows = [(1, 1, "assistant", "b", "x"), (1, 0, "user", None, "x"), (2, 0, "assistant", "[INST]", "x"),
            (2, 0, "assistant", "[INST]", "x"), (None, None, None, "alone", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    got = {r.conv_id: r for r in chat.read_back(chat.format_conversations(table)).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got[1].turns_sha256 == digest("user\n\nassistant\nb\n") and got[1].loss_sha256 == digest("b")
    assert (got[2].n_turns, got[2].loss_chars, got[2].loss_sha256) == (2, 12, digest("[INST][INST]"))
    assert got[None].turns_sha256 == digest("\nalone\n") and got[None].loss_chars == 0
    assert chat.format_conversations(table.where("false")).count() == 0
