"""Conversations as marked-up training windows of bounded length.

Turns are laid end to end by their estimated tokens, and prefix sums cut this
line into windows that hold whole turns: those that begin in the same half
budget share a window, but a turn longer than that has one of its own. So new
turns never exceed the budget, unless a single one does. The line starts anew after every 256
turn numbers, so no task has to see a very long conversation whole. Each window starts with the
conversation's system turn and repeats a little of what came just before, so
the model sees context; only the assistant turns that are new in a window are
under its loss mask, so every target counts once.

All of it is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Estimated tokens of new turns in a window, and of earlier turns repeated before them.
BUDGET, HISTORY = 2048, 256
#: Turn numbers whose windows are cut together, so that a very long conversation is spread over tasks.
STRETCH = 256
TARGET = "assistant"


def escaped(text: Column) -> Column:
    """Text in which no control string can occur: ``\\`` becomes ``\\\\`` and ``<|`` becomes ``<\\|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    """The text before :func:`escaped`."""
    return F.when(F.contains(text, F.lit("\\")), F.regexp_replace(text, r"(?s)\\(.)", "$1")).otherwise(text)


def _role(role: Column) -> Column:
    """A role for a turn's first line; line breaks in it are marked, so they can't end the line."""
    return F.replace(escaped(role), F.lit("\n"), F.lit("\\\n"))


def chat_windows(
    turns: DataFrame, budget: int = BUDGET, history: int = HISTORY, id_column: str = "conv_id", turn_column: str = "turn",
    role_column: str = "role", text_column: str = "text",
) -> DataFrame:
    """(id_column, stretch, window, text, new_from, loss): the training windows of each conversation.

    ``new_from`` is the character at which turns begin that no earlier window
    had, and ``loss`` lists the character ranges (start, end exclusive) of the
    new assistant texts. Windows go by ``stretch``, then ``window``. Turns go
    in the order of their number, then role and text; nulls count as empty
    text, a null number comes first, and rows with a null id form one
    conversation, whose system turn isn't repeated. A turn longer than the
    budget is never cut. Other columns are ignored.

    Turns that come partitioned by ``id_column`` aren't moved again.
    """
    text, role = F.coalesce(F.col(text_column), F.lit("")), F.coalesce(F.col(role_column), F.lit(""))
    rows = turns.select(F.col(id_column).alias("id"), F.coalesce(F.col(turn_column).cast("long"), F.lit(-(2**62))).alias("turn"), role.alias("role"), text.alias("text"))
    system = rows.where("role = 'system'").groupBy("id").agg(F.min(F.struct("turn", "text")).alias("system"))

    rows = rows.withColumn("tokens", F.ceil(F.length("text") / 4) + 4).withColumn("stretch", F.floor(F.col("turn") / STRETCH))
    until = Window.partitionBy("id", "stretch").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("start", F.sum("tokens").over(until) - F.col("tokens"))
    # A turn longer than the half budget in which it begins is the last to begin there.
    half = budget // 2
    rows = rows.withColumn("window", 2 * F.floor(F.col("start") / half) + (F.col("tokens") > half).cast("long"))
    later = Window.partitionBy("id", "stretch").orderBy(F.desc("window")).rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("next", F.min(F.struct("window", "start")).over(later))
    mark = F.concat(F.lit(START), _role(F.col("role")), F.lit("\n"))
    turn = F.struct(
        "start", F.concat(mark, escaped(F.col("text")), F.lit(END + "\n")).alias("part"), F.length(mark).alias("head"),
        (F.col("role") == TARGET).alias("target"), F.when(F.col("role") == "system", F.col("turn")).alias("system"),
    )
    again = F.coalesce((F.col("role") != "system") & (F.col("next.start") - F.col("start") <= history), F.lit(False))
    here, repeated = F.struct("window", F.lit(False).alias("old")), F.struct(F.col("next.window").alias("window"), F.lit(True).alias("old"))
    placed = rows.select("id", "stretch", turn.alias("entry"), F.explode(F.when(again, F.array(here, repeated)).otherwise(F.array(here))).alias("place"))
    listed = lambda old: F.array_sort(F.collect_list(F.when(F.col("place.old") == old, F.col("entry"))))
    windows = placed.groupBy("id", "stretch", F.col("place.window").alias("window")).agg(listed(True).alias("old"), listed(False).alias("fresh"))

    windows = windows.join(system, "id", "left")
    own = F.exists("fresh", lambda x: F.coalesce(x["system"] == F.col("system.turn"), F.lit(False)))
    opening = F.concat(F.lit(START + "system\n"), escaped(F.col("system.text")), F.lit(END + "\n"))
    prefix = F.concat(F.when(own | F.col("system").isNull(), F.lit("")).otherwise(opening), F.array_join("old.part", ""))
    windows = windows.select("id", "stretch", "window", "fresh", prefix.alias("prefix"))
    spans = F.aggregate(
        "fresh",
        F.struct(F.length("prefix").alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("loss")),
        lambda state, turn: F.struct(
            (state["at"] + F.length(turn["part"])).alias("at"),
            F.when(
                turn["target"],
                F.concat(state["loss"], F.array(F.struct(
                    (state["at"] + turn["head"]).alias("start"), (state["at"] + F.length(turn["part"]) - len(END) - 1).alias("end")
                ))),
            ).otherwise(state["loss"]).alias("loss"),
        ),
    )
    return windows.select(
        F.col("id").alias(id_column), "stretch", "window", F.concat("prefix", F.array_join("fresh.part", "")).alias("text"),
        F.length("prefix").alias("new_from"), spans["loss"].alias("loss"),
    )


def turns_in(text: Column) -> Column:
    """The turns (role, text) of formatted text."""
    parts = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda part: part != "")

    def turn(part: Column) -> Column:
        role = F.regexp_extract(part, r"(?s)^<\|im_start\|>((?:[^\\\n]|\\.)*)\n", 1)
        return F.struct(unescaped(role).alias("role"), unescaped(F.substring(part, F.length(role) + len(START) + 2, F.length(part))).alias("text"))

    return F.transform(parts, turn)


def read_back(windows: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """(id_column, turns, loss_text, formatted_chars) of each conversation, read from its windows.

    ``turns`` holds every turn once and in order; ``loss_text`` is all text
    under the loss masks.
    """
    listed = F.array_sort(F.collect_list(F.struct("stretch", "window", "text", "new_from", "loss")))
    whole = windows.groupBy(id_column).agg(listed.alias("all"), F.sum(F.length("text")).alias("formatted_chars"))
    masked = lambda w: F.array_join(F.transform(w["loss"], lambda s: unescaped(F.substring(w["text"], s["start"] + 1, s["end"] - s["start"]))), "")
    turns = F.flatten(F.transform("all", lambda w: turns_in(F.substring(w["text"], w["new_from"] + 1, F.length(w["text"])))))
    return whole.select(id_column, turns.alias("turns"), F.array_join(F.transform("all", masked), "").alias("loss_text"), "formatted_chars")
