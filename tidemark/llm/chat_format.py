"""Chat transcripts as training text, with the parts that carry loss marked.

A declarative template gives the marks around each role's text.  A finite-state
machine over the roles checks the order of turns.  Marks that occur inside a text are
escaped, and ``read_turns`` gives the exact turns back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Role: (mark before the text, mark after it, whether the text carries loss).
TEMPLATE = {
    "system": ("<<SYS>>", "<</SYS>>", False),
    "user": ("[INST] ", " [/INST]", False),
    "assistant": ("<s>", "</s>", True),
}
# Any other role is named in the output, then its text follows.
OTHER = ("<<ROLE>>", "<</ROLE>>", "<</TURN>>")

# State and role of the next turn: the state after it.  All else is out of order.
TRANSITIONS = {
    ("start", "system"): "system",
    ("start", "user"): "user",
    ("system", "user"): "user",
    ("user", "assistant"): "assistant",
    ("assistant", "user"): "user",
}

# What follows the first character of a mark.
_MARK_TAIL = r"(/?s>|<(?:/?SYS|/?ROLE|/TURN)>>|/?INST\])"


def escape(text: Column) -> Column:
    """Put a backslash after the first character of each mark; escaped marks get one more."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _MARK_TAIL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Take back one backslash from each escaped mark."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _MARK_TAIL, "$1$2$3")


def _segment(text: Column, loss: Column | bool = False) -> Column:
    return F.struct(text.alias("text"), (F.lit(loss) if isinstance(loss, bool) else loss).alias("loss"))


def _turn_segments(turn: Column) -> Column:
    text = escape(turn["text"])
    known = F.lit(None)
    for role, (before, after, loss) in TEMPLATE.items():
        parts = F.array(_segment(F.lit(before)), _segment(text, loss), _segment(F.lit(after)))
        known = F.when(turn["role"] == role, parts).otherwise(known)
    named = F.concat(F.lit(OTHER[0]), escape(turn["role"]), F.lit(OTHER[1]))
    return F.coalesce(known, F.array(_segment(named), _segment(text), _segment(F.lit(OTHER[2]))))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows of (conv_id, turn, role, text).

    Returns ``conv_id``, ``segments`` (text and loss flag, in order), ``text`` (all
    segments joined) and ``valid``, whether the roles follow each other as
    ``TRANSITIONS`` allows.  Null roles and texts count as empty.  Rows are ordered by
    turn, then role and text, so repeated turns keep a fixed place; a null conv_id is a
    conversation of its own.  Other columns are ignored.
    """
    rows = turns.select("conv_id", F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).alias("turn"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    moves = F.create_map(*(F.lit(x) for (state, role), after in TRANSITIONS.items()
                           for x in (f"{state} {role}", after)))
    last = F.aggregate("turns", F.lit("start"), lambda state, turn: F.coalesce(
        moves[F.concat_ws(" ", state, turn["role"])], F.lit("invalid")))
    return chats.select(
        "conv_id", F.flatten(F.transform("turns", _turn_segments)).alias("segments"),
        (last != "invalid").alias("valid")).withColumn(
        "text", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(text: Column) -> Column:
    """The turns (role and original text) that a formatted conversation holds."""
    marks = [(role, before, after) for role, (before, after, _) in TEMPLATE.items()]
    pattern = "(?s)" + "|".join(
        f"\\Q{before}\\E.*?\\Q{after}\\E" for _, before, after in [*marks, ("", OTHER[0], OTHER[2])])

    def read(turn: Column) -> Column:
        name = F.substring_index(turn, OTHER[1], 1)
        found = F.struct(
            unescape(F.substr(name, F.lit(len(OTHER[0]) + 1))).alias("role"),
            unescape(_between(turn, F.char_length(name) + len(OTHER[1]), len(OTHER[2]))).alias("text"))
        for role, before, after in marks:
            inner = unescape(_between(turn, F.lit(len(before)), len(after)))
            found = F.when(turn.startswith(before), F.struct(F.lit(role).alias("role"), inner.alias("text"))
                           ).otherwise(found)
        return found

    return F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), read)


def _between(turn: Column, before: Column, after: int) -> Column:
    return F.substr(turn, before + 1, F.char_length(turn) - before - after)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Turns and loss text of every conversation, read back from its formatted form."""
    chats = format_chats(turns)
    said = F.array_join(F.transform(read_turns(F.col("text")), lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                       lambda s: unescape(s["text"])), "")
    return chats.select(
        "conv_id", F.size(read_turns(F.col("text"))).cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.char_length("text").cast("long").alias("formatted_chars"), "valid")
