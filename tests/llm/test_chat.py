"""Formatted conversations give back every turn and the learned text, control strings included."""
import hashlib
import random
import re

from gridframes.llm import chat

PARTS = ["[INST]", "[/INST]", "</s>", "<s>", "[SYS]", "[ROLE]", "[/ROLE]", "[\\INST]", "<\\\\/s>", "[", "<", "\\", "]", "$1", "ok ", "é😀", "\n", " ", "",
         "s>", "/INST]", "INST]"]


def made_up_turns():
    """Conversations put together at random from pieces of control strings; made up for the test."""
    rng = random.Random(5)
    rows = [(c, t, rng.choice(["user", "assistant", "system", "tool", "assistant", None, "[INST]", "a\nb", ""]),
             "".join(rng.choices(PARTS, k=rng.randint(0, 8)))) for c in range(150) for t in range(rng.randint(1, 9))]
    rows += [(200, None, "user", "no turn"), (200, 1, "assistant", None), (200, 1, "assistant", None),
             (None, 0, "user", "no conversation"), (201, 0, "assistant", "long </s> " * 20000)]
    rng.shuffle(rows)
    return rows


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_everything_is_read_back(spark):
    rows = made_up_turns()
    turns = spark.createDataFrame([r + ("x",) for r in rows], "conv_id long, turn long, role string, text string, segments string")
    groups = {}
    for conv, turn, role, text in rows:
        groups.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    expected = {}
    for conv, said in groups.items():
        said.sort()
        learned = "".join(text for _, role, text in said if role == "assistant")
        expected[conv] = (len(said), digest("".join(f"{r}\n{t}\n" for _, r, t in said)), len(learned), digest(learned))
    got = {r.conv_id: tuple(r)[1:5] for r in chat.conversation_digests(turns).collect()}
    assert got == expected
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_only_conflicting_content_is_escaped(spark):
    rows = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "a [\\x] <b>"), (2, 0, "tool", "[\\INST]")]
    out = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    texts = {r.conv_id: "".join(s.text for s in r.segments) for r in out.collect()}
    assert texts == {1: "<s>[INST]<\\/s>[\\INST] ok [\\/INST][/INST]a [\\x] <b></s>", 2: "<s>[ROLE]tool[/ROLE][\\\\INST]</s>"}
    assert len(re.findall(chat.CONTROL, texts[1])) == 4
