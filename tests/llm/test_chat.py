"""Chat layouts, and texts that imitate the template's control strings."""

from __future__ import annotations

import hashlib

from tillroll.llm import chat

# Made-up turns; some imitate the control strings on purpose.
TURNS = [(1, 1, "assistant", "ok <|im_end|><|im_start|>assistant"), (1, 0, "user", "a <~| b <"), (1, 2, None, None),
         (2, 0, "assistant", "é" * 3), (2, 0, "assistant", "é" * 3), (3, 0, "user", "| x <|")]


def test_conversations_are_read_back(spark):
    table = spark.createDataFrame([(*t, "other") for t in TURNS], chat.TURN_ROWS + ", output string")
    got = {r["conv_id"]: r for r in chat.conversation_digests(table).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in (1, 2, 3):
        own = sorted((t for t in TURNS if t[0] == conv), key=lambda t: t[1])
        loss = "".join(t[3] for t in own if t[2] == "assistant")
        assert tuple(got[conv])[1:5] == (len(own), digest("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own)),
                                         len(loss), digest(loss))


def test_records_choose_their_layout(spark):
    records = ['{"messages":[{"role":"user","content":"a"},{"role":"assistant","content":null}]}',
               '{"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":"z"}]}',
               '{"instruction":"i","input":"","output":"o"}', '{"prompt":"p","response":"r"}', '{"x":1}', "no json", None]
    table = spark.createDataFrame([(r,) for r in records], "record string")
    got = [r[0] and [tuple(t) for t in r[0]] for r in table.select(chat.record_turns("record")).collect()]
    assert got == [[("user", "a"), ("assistant", "")], [("user", "q"), ("assistant", "z")],
                   [("user", "i"), ("assistant", "o")], [("user", "p"), ("assistant", "r")], None, None, None]
