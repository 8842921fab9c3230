from dossier.llm.chat_format import format_pairs

SCHEMA = "pair_id long, side string, turn int, role string, text string, prompt string"


def turn(role, text):
    return f"<|{role}|>\n{text}\n<|end|>\n"


def formatted(spark, rows):
    """Rows are invented chat turns: pair, side, turn, role, text."""
    frame = spark.createDataFrame([(*row, "extra") for row in rows], SCHEMA)
    return {row.pair_id: row for row in format_pairs(frame).collect()}


def test_common_turns_become_the_prompt(spark):
    rows = [(1, side, 0, "user", "hi") for side in ("chosen", "rejected")]
    rows += [(1, side, 1, "assistant", "hello") for side in ("chosen", "rejected")]
    rows += [(1, side, 2, "user", "why?") for side in ("chosen", "rejected")]
    rows += [(1, "chosen", 3, "assistant", "because"), (1, "rejected", 3, "assistant", "no"), (1, "rejected", 4, "user", "oh")]
    pair = formatted(spark, reversed(rows))[1]
    assert pair.prefix_turns == 3 and pair.differs
    assert pair.prompt == turn("user", "hi") + turn("assistant", "hello") + turn("user", "why?")
    assert [tuple(p) for p in pair.chosen] == [(turn("assistant", "because"), True)]
    assert [tuple(p) for p in pair.rejected] == [(turn("assistant", "no"), True), (turn("user", "oh"), False)]


def test_odd_pairs(spark):
    rows = [
        (1, "chosen", 0, "user", "a"), (1, "chosen", 1, "assistant", "b"), (1, "rejected", 0, "user", "a"),
        (2, "chosen", 0, "user", "same"), (2, "rejected", 0, "user", "same"), (2, "rejected", 0, "user", "same"),
        (3, "chosen", 0, "user", "only one side"),
        (4, "chosen", 0, None, None), (4, "rejected", 0, "user", ""),
        (None, "chosen", 0, "user", "x"), (5, None, 0, "user", "x"), (6, "chosen", None, "user", "x"),
    ]
    pairs = formatted(spark, rows)
    assert sorted(pairs) == [1, 2, 4]
    assert pairs[1].prompt == "" and len(pairs[1].chosen) == 2 and len(pairs[1].rejected) == 1
    assert not pairs[2].differs and pairs[2].chosen == pairs[2].rejected and len(pairs[2].chosen) == 1
    assert pairs[4].prefix_turns == 0 and pairs[4].chosen[0].text == turn("", "")
    assert formatted(spark, []) == {}
