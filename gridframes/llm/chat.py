r"""Chat conversations as training text, with turns that can be read back exactly.

The template::

    <s>[SYS]system text[/SYS][INST]user text[/INST]assistant text</s>

A turn of any other role is ``[ROLE]name[/ROLE]text</s>``. The markers are the
template's control strings. ``read_turns`` is the grammar's parser: it cuts a
text at its control strings, and every closing marker ends one turn.

Every turn is rendered as it stands and parsed again. Where the parser does not
return the very same role and text, the turn holds something that reads like a
control string, and its content is escaped: a backslash goes behind the opening
bracket of every control string, escaped ones included, so ``[INST]`` becomes
``[\INST]`` and ``[\INST]`` becomes ``[\\INST]``. An escaped text holds no
control string, and the parser takes one backslash off again, so one escape
makes every turn identical. Turns never look past their own closing marker;
so what holds for each turn holds for the whole conversation.

Everything here is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = r"\[/?(?:SYS|INST|ROLE)\]|</?s>"
NAMES = r"(/?(?:(?:SYS|INST|ROLE)\]|s>))"
#: Markers before and after the text of the roles that have their own.
MARKERS = {"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("", "</s>")}
START = "<s>"
CLOSING = [close for _, close in MARKERS.values()]
LEARNED = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\[<])(\\*)" + NAMES, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\[<])\\(\\*)" + NAMES, "$1$2$3")


def opening(role: Column) -> Column:
    """What stands before the text of a turn; ``role`` is escaped already."""
    out = F.concat(F.lit("[ROLE]"), role, F.lit("[/ROLE]"))
    for name, (mark, _) in MARKERS.items():
        out = F.when(role == name, F.lit(mark)).otherwise(out)
    return out


def closing(role: Column) -> Column:
    out = F.lit("</s>")
    for name, (_, mark) in MARKERS.items():
        out = F.when(role == name, F.lit(mark)).otherwise(out)
    return out


def read_turns(rows: DataFrame, text: str, into: str) -> DataFrame:
    """Parse the column ``text`` and add ``into``, an array of (role, text).

    Text that no closing marker follows belongs to no turn.
    """
    # Both arrays are columns of their own, so that they are made once a row.
    cut = rows.withColumn("_marks", F.regexp_extract_all(text, F.lit(CONTROL), F.lit(0))).withColumn(
        "_pieces", F.split(text, CONTROL, -1))
    marks, pieces = F.col("_marks"), F.col("_pieces")
    named = {opens: name for name, (opens, _) in MARKERS.items() if opens}

    def turn(at: Column) -> Column:
        before = F.when(at > 0, F.get(marks, at - 1))
        role = F.when(before == "[/ROLE]", unescape(F.get(pieces, at - 1))).otherwise(LEARNED)
        for opens, name in named.items():
            role = F.when(before == opens, F.lit(name)).otherwise(role)
        return F.struct(role.alias("role"), unescape(F.get(pieces, at)).alias("text"))

    ends = F.filter(F.sequence(F.lit(0), F.size(marks)), lambda at: F.coalesce(F.get(marks, at).isin(CLOSING), F.lit(False)))
    return cut.withColumn(into, F.transform(ends, turn)).drop("_marks", "_pieces")


def render_turns(turns: DataFrame) -> DataFrame:
    """Role and text of each row as they stand in the training text.

    Content is escaped only where the plain form does not parse back to itself.
    """
    plain = turns.withColumn("_plain", F.concat(opening(F.col("role")), "text", closing(F.col("role"))))
    same = F.col("_turns") == F.array(F.struct(F.col("role").alias("role"), F.col("text").alias("text")))
    return read_turns(plain, "_plain", "_turns").withColumn("_same", same).select(
        *[c for c in turns.columns if c not in ("role", "text")],
        F.when(F.col("_same"), F.col("role")).otherwise(escape(F.col("role"))).alias("role"),
        F.when(F.col("_same"), F.col("text")).otherwise(escape(F.col("text"))).alias("text"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of the table ``(conv_id, turn, role, text)``.

    Returns ``conv_id`` and ``segments``, an array of (text, learn): joined, the
    texts are the training text, and ``learn`` is its loss mask, true on what the
    assistant says and false on markers and all other turns.

    Turns stand in the order of ``turn``, null first; equal ones by role and then
    text, and repeated rows stay. A null role or text counts as empty, and rows
    with a null ``conv_id`` form one conversation. Further columns are ignored.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    ordered = render_turns(rows).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    piece = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))
    parts = F.flatten(F.transform("turns", lambda t: F.array(
        piece(opening(t["role"]), F.lit(False)), piece(t["text"], t["role"] == LEARNED),
        piece(closing(t["role"]), F.lit(False)))))
    return ordered.select("conv_id", F.concat(F.array(piece(F.lit(START), F.lit(False))), parts).alias("segments"))


def joined(parts: Column) -> Column:
    """Texts of an array, one after the other."""
    return F.array_join(parts, "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read turns and learned text back from the result.

    One row per conversation: ``n_turns``, ``turns_sha256`` over role, line end,
    text and line end of each turn, ``loss_chars`` and ``loss_sha256`` of the text
    under the loss mask, and ``formatted_chars``.
    """
    whole = format_conversations(turns).select(
        "conv_id", joined(F.col("segments.text")).alias("formatted"),
        joined(F.transform(F.filter("segments", lambda s: s["learn"]), lambda s: unescape(s["text"]))).alias("learned"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_turns(whole, "formatted", "turns").select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(joined(said), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
