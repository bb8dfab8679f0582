"""Chat formatting: exact round trips of hostile texts, loss masks and turn order."""
import random

import pytest

from quire.llm.chat import ChatTemplate, chat_digests, format_chats, read_chats

# Made up: control strings, escapes and near misses, to be told apart from real marks.
PARTS = ["<|turn:", "|>\n", "<|end|>\n", "<|", "<", "|", ">", "\\", "<\\|", "<\\\\|", "|\\>", "$1", "\n", "hi", "é", "### Assistant:", "### ", ":\n", "</turn>\n", "</", "<\\/", "<|im_end|>\n", "$"]
TEMPLATES = [ChatTemplate(), ChatTemplate(before_role="### ", after_role=":\n", end="</turn>\n"),
             ChatTemplate(before_role="<|im_start|>", after_role="\n", end="<|im_end|>\n"), ChatTemplate(before_role="[", after_role="]", end="$/\n")]


@pytest.mark.parametrize("template", TEMPLATES)
def test_round_trip(spark, template):
    rng = random.Random(3)
    make = lambda n: "".join(rng.choices(PARTS, k=rng.randrange(n)))
    talks = {c: [(rng.choice(["user", "assistant", "end", make(5)]), make(12)) for _ in range(rng.randrange(1, 9))] for c in range(400)}
    rows = [(c, i, r, t, "x") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    back = read_chats(format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string"), template), template).collect()
    assert len(back) == len(talks)
    for r in back:
        assert [tuple(t) for t in r.turns] == talks[r.conv_id]
        assert r.trained_texts == [t for role, t in talks[r.conv_id] if role == "assistant"]


def test_turn_order_and_odd_rows(spark):
    talks = {1: "system user assistant", 2: "user assistant user", 3: "assistant user", 4: "user user", 5: "system assistant", 6: "user tool"}
    rows = [(c, i, r, "t") for c, roles in talks.items() for i, r in enumerate(roles.split())] + [(7, None, None, None), (7, None, None, None), (None, 0, "user", "a")]
    out = {r.conv_id: r for r in chat_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert {c for c, r in out.items() if r.order_valid} == {1, 2, None}
    assert out[7].n_turns == 2 and out[7].loss_chars == 0 and out[1].loss_chars == 1
    assert chat_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_marks_that_texts_cannot_hide_are_refused():
    for wrong in ({"end": "\n\n"}, {"end": "x"}, {"after_role": ""}, {"end": "\\n"}):
        with pytest.raises(ValueError):
            ChatTemplate(**wrong)
