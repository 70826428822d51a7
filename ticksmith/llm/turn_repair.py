"""Conversations whose turns are out of order, put right by the cheapest edits.

A sound conversation is a system turn or none, then user and assistant by
turns, ending with the assistant. Each turn is kept (K), given the other role
(R) or deleted (D), and empty turns are inserted (I). The costs of what is
still to come are worked out from the end; the arcs that keep to them are the
cheapest edits. Of several cheapest ways the one whose edits read first in the
alphabet is taken: places are ranked by the least edits that follow, first by
one letter, then by two, four and so on, each time by the ranks at the end of
pointers twice as long, and the same pointers then give the chosen way.

A very long conversation is cut into parts. The costs of crossing a part, from
each state to each, are small tables; joined up, they tell each part what
follows it, so parts are solved apart from each other.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.llm.store import keep
from ticksmith.operators.sequence import CHUNK, Run, add_chunks, running_many

#: Rows of a conversation that are solved at once; longer ones are cut.
ROWS_PER_PART = 100_000

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
EDITS = "DIKR"
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
STATES = 4
#: State after a user or assistant turn that fits.
FITTING = np.array([2, 2, 3, 2])
#: State after keeping a turn whose role begins with s, u, a or another letter; -1 if it doesn't fit.
KEEPING = np.array([[1, -1, -1, -1], [2, 2, -1, 2], [-1, -1, 3, -1], [-1, -1, -1, -1]])
NEVER = 1 << 40
#: What the end of a conversation costs in each state: after a user turn, an answer is inserted.
ENDING = (0, 4, 2, 0)


def placed_turns(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", rows_per_part: int = ROWS_PER_PART
) -> DataFrame:
    """The turns in order, with what is wrong with each: (conv_id, turn, role, text, part, pos, before, new_turn, fault).

    Rows are ordered by turn, those without one first, then by role and text.
    A null role or text counts as one blank. ``fault`` is the first of: blank
    (nothing but white space), duplicate (same role and text as an earlier
    row), truncated (doesn't end with a full stop, question or exclamation
    mark), or null. ``before`` is the first letter of the role before, and
    ``new_turn`` tells the first row of each turn number. Other columns are ignored.
    """
    filled = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    rows = turns.select(F.col(conversation).alias("conv_id"), F.col(turn).cast("long").alias("turn"), filled(role).alias("role"), filled(text).alias("text"))
    rows = add_chunks(rows, ["conv_id"], "turn", rows_per_part, null_safe=True)
    rows = running_many(rows, ["conv_id"], ["turn", "role", "text"], [
        Run("pos", F.lit(1)), Run("before", F.substr("role", F.lit(1), F.lit(1)), "last", inclusive=False), Run("_turn", F.col("turn"), "last", inclusive=False),
    ], null_safe=True)
    rows = rows.withColumn("same", F.concat(F.md5("role"), F.md5("text")))
    rows = keep(rows.select("conv_id", "turn", "role", "text", F.coalesce(CHUNK, F.lit(-1)).alias("part"), "pos", "before", (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("_turn"))).alias("new_turn"), "same"), "turns")
    again = rows.groupBy(F.col("conv_id").alias("conv"), F.col("same").alias("twin")).agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("times"))
    rows = rows.join(again.where("times > 1"), F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("same") == F.col("twin")), "left")
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(F.col("pos") > F.col("first"), DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
    )
    return rows.withColumn("fault", fault).select("conv_id", "turn", "role", "text", "part", "pos", "before", "new_turn", "fault")


def costs_to_go(roles: np.ndarray, faults: np.ndarray, end: tuple[int, ...]) -> np.ndarray:
    """For each row and at the end, what the rest costs in each state, if the end costs ``end``."""
    out = np.empty((len(roles) + 1, STATES), dtype=np.int64)
    out[-1] = go = end
    keeping = KEEPING.tolist()
    for i in range(len(roles) - 1, -1, -1):
        g0, g1, g2, g3 = go
        if faults[i] == 2:
            g0, g1, g2, g3 = g0 + 3, g1 + 3, g2 + 3, g3 + 3
        else:
            cut, user, answer = int(faults[i]), go[2], go[3]
            to = keeping[roles[i]]
            kept = [go[s] + cut if s >= 0 else NEVER for s in to]
            g0 = min(g0 + 3, user + 2 + cut, kept[0])
            g1 = min(g1 + 3, user + 2 + cut, kept[1])
            g2 = min(g2 + 3, answer + 2 + cut, kept[2])
            g3 = min(g3 + 3, user + 2 + cut, kept[3])
        # An empty turn may be inserted before the row.
        g2, g3 = min(g2, g3 + 2), min(g3, g2 + 2)
        out[i] = go = (min(g0, g2 + 2), min(g1, g2 + 2), g2, g3)
    return out


def least_edits(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray, bool]], starts: list[tuple[int, int]]) -> tuple[np.ndarray, ...]:
    """The cheapest edits of several parts, of equal ones the least.

    A part is (roles, faults, costs to go, whether the conversation ends with
    it); a start is (part, state). Returns arrays with an entry for each edit:
    (start, number of the edit, letter, row or -1, cost, state after it), in
    no order; letter -1 marks the end of a start's edits.
    """
    sizes = np.array([len(x[0]) + 1 for x in parts])
    first = np.cumsum(sizes) - sizes
    ends = first + sizes - 1
    n = int(sizes.sum())
    role, fault, may_insert = np.full(n, 3), np.full(n, 2), np.ones(n, dtype=bool)
    for (roles, faults, _, last), a, b in zip(parts, first, ends):
        role[a:b], fault[a:b], may_insert[b] = roles, faults, last
    to_go = np.concatenate([x[2] for x in parts]).ravel()
    inside = np.ones(n, dtype=bool)
    inside[ends] = False

    place, state = np.divmod(np.arange(n * STATES), STATES)
    kept, cut, sound = KEEPING[role[place], state], (fault[place] == 1).astype(np.int64), inside[place] & (fault[place] < 2)
    after = np.minimum(place + 1, n - 1) * STATES
    # Arcs by letter: delete, insert, keep, give the other role.
    target = np.stack([after + state, place * STATES + FITTING[state], after + np.maximum(kept, 0), after + FITTING[state]])
    cost = np.stack([np.full(len(place), 3), np.full(len(place), 2), cut, 2 + cut])
    allowed = np.stack([inside[place], may_insert[place], sound & (kept >= 0), sound])
    optimal = allowed & (cost + to_go[target] == to_go) & (to_go < NEVER)

    node = np.arange(len(place))
    ended = ~optimal.any(axis=0)
    letter = np.where(ended, -1, optimal.argmax(axis=0))
    pointer = np.where(ended, node, target[letter, node])
    rank, length = letter + 1, 1
    while length < 2 * int(sizes.max()) + STATES:
        rank = np.unique(rank * (int(rank.max()) + 1) + rank[pointer], return_inverse=True)[1]
        pointer, length = pointer[pointer], 2 * length
    order = np.arange(len(EDITS))[:, None] * (int(rank.max()) + 1) + rank[target]
    letter = np.where(ended, -1, np.where(optimal, order, NEVER).argmin(axis=0))
    pointer = np.where(ended, node, target[letter, node])

    at = np.array([first[part] * STATES + s for part, s in starts])
    start, number, step, jump = np.arange(len(at)), np.zeros(len(at), dtype=np.int64), 1, pointer
    while step < length:
        going = ~ended[at]
        further = jump[at[going]]
        start, number, at = np.concatenate([start, start[going]]), np.concatenate([number, number[going] + step]), np.concatenate([at, further])
        # A jump past the end stays there; only the first arrival counts.
        fresh = np.unique(start * len(place) + at, return_index=True)[1]
        start, number, at = start[fresh], number[fresh], at[fresh]
        jump, step = jump[jump], 2 * step
    part = np.array([p for p, _ in starts])[start]
    row = np.where(letter[at] == 1, -1, place[at] - first[part])
    spent = np.where(letter[at] < 0, 0, cost[letter[at], at])
    return start, number, letter[at], row, spent, np.where(letter[at] < 0, state[at], state[pointer[at]])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pd.DataFrame, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """(rows, first row of each part, (roles, faults) of each part), from rows sorted by conversation and part; no part is torn."""
    rest = None
    for batch in itertools.chain(batches, [None]):
        if batch is not None and not batch.num_rows:
            continue
        rows = rest if batch is None else batch.to_pandas() if rest is None else pd.concat([rest, batch.to_pandas()], ignore_index=True)
        if rows is None:
            return
        first = np.flatnonzero((rows["group"] != rows["group"].shift()).to_numpy())
        if batch is not None:  # the last part may go on in the next batch
            rest, rows, first = rows.iloc[first[-1] :], rows.iloc[: first[-1]], first[:-1]
        if len(first):
            roles, faults = rows["first"].map({"s": 0, "u": 1, "a": 2}).fillna(3).to_numpy(dtype=np.int64), rows["wrong"].to_numpy()
            yield rows, first, list(zip(np.split(roles, first[1:]), np.split(faults, first[1:])))


def _crossings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(group, costs): what it costs to cross each part from each state to each."""
    ends = [tuple(0 if s == t else NEVER for s in range(STATES)) for t in range(STATES)]
    for rows, first, coded in _parts(batches):
        found = [np.stack([costs_to_go(*part, end)[0] for end in ends], axis=1).ravel().tolist() for part in coded]
        yield pa.record_batch([pa.array(rows["group"].to_numpy()[first]), pa.array(found, pa.list_(pa.int64()))], ["group", "costs"])


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The least cheapest edits of each part, for each state that it may begin in."""
    for rows, first, coded in _parts(batches):
        name, pos = rows["group"].to_numpy()[first], rows["pos"].to_numpy()
        ends, leads = rows["end"].to_numpy()[first], rows["leads"].to_numpy()[first]
        parts = [(*part, costs_to_go(*part, ENDING if end is None else tuple(end)), end is None) for part, end in zip(coded, ends)]
        starts = [(i, s) for i, lead in enumerate(leads) for s in range(1 if lead else STATES)]
        start, number, letter, row, cost, after = least_edits(parts, starts)
        of, entry = np.array(starts)[start].T
        none = (row < 0) | (letter < 0)
        at = np.where(none, 0, first[of] + row)
        letters = pa.array(np.array([*EDITS, ""])[letter])
        yield pa.record_batch(
            [pa.array(name[of]), pa.array(entry), pa.array(number), letters, pa.array(pos[at], mask=none), pa.array(cost), pa.array(after)],
            ["group", "entry", "number", "edit", "pos", "cost", "after"],
        )


def _followed(parts: pd.DataFrame) -> pd.DataFrame:
    """What follows each part of a conversation, from the last part back."""
    parts, go, ends = parts.sort_values("part", ascending=False), np.array(ENDING), []
    for costs in parts["costs"]:
        ends.append(go.tolist())
        go = (np.array(costs).reshape(STATES, STATES) + go).min(axis=1)
    ends[0] = None
    return pd.DataFrame({"group": parts["group"], "end": ends})


def _entered(parts: pd.DataFrame) -> pd.DataFrame:
    """The state in which each part of a conversation begins, given the state after it for each one before it."""
    state, found = 0, []
    for part, rows in parts.sort_values("part").groupby("part", sort=True):
        found.append((rows["group"].iloc[0], state))
        state = int(rows.loc[rows["entry"] == state, "after"].iloc[0])
    return pd.DataFrame(found, columns=["group", "entry"])


def cheapest_edits(placed: DataFrame) -> DataFrame:
    """The edits that put right the conversations of :func:`placed_turns`: (conv_id, part, number, edit, pos, cost, role).

    Keeping costs nothing, another role 2, deleting 3, inserting an empty turn
    2, and each truncated turn that stays 1; blank and duplicate turns must
    go. ``part`` and ``number`` give the order, ``pos`` is the edited row (null
    for inserted turns) and ``role`` the new role of turns that get one.
    """
    wrong = F.when(F.col("fault").isin(BLANK, DUPLICATE), 2).when(F.col("fault") == TRUNCATED, 1).otherwise(0)
    group = F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("null")), F.col("part"))
    rows = placed.select("conv_id", "part", group.alias("group"), "pos", F.substr("role", F.lit(1), F.lit(1)).alias("first"), wrong.cast("long").alias("wrong"))
    rows = keep(rows, "roles")
    groups = keep(rows.groupBy("group", "conv_id", "part").agg(F.min("pos").alias("low")), "parts")
    long = groups.where("low > 1").select("conv_id").distinct().withColumnRenamed("conv_id", "long")
    long = groups.join(long, F.col("conv_id").eqNullSafe(F.col("long"))).select("group", "conv_id", "part")
    # So many tasks whatever their bytes: a row here is small, but takes time.
    tasks = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = lambda df: df.repartition(tasks, "group").sortWithinPartitions("group", "pos")
    cut = not long.isEmpty()
    if cut:
        costs = dealt(rows.select("group", "pos", "first", "wrong").join(long.select("group"), "group")).mapInArrow(_crossings, "group string, costs array<long>")
        # A small row for each part.
        ends = costs.join(long, "group").groupBy("conv_id").applyInPandas(_followed, "group string, end array<long>")
        rows = rows.join(ends, "group", "left")
    else:
        rows = rows.withColumn("end", F.lit(None).cast("array<long>"))
    rows = rows.join(groups.select("group", (F.col("low") == 1).alias("leads")), "group")
    edits = dealt(rows.select("group", "pos", "first", "wrong", "end", "leads")).mapInArrow(
        _solved, "group string, entry long, number long, edit string, pos long, cost long, after long"
    )
    if cut:
        edits = keep(edits, "edits")
        ways = edits.where("edit = ''").join(long, "group")
        entries = ways.groupBy("conv_id").applyInPandas(_entered, "group string, entry long")
        edits = edits.join(entries.union(groups.join(long, "group", "left_anti").select("group", F.lit(0).cast("long"))), ["group", "entry"])
    role = F.when(F.col("edit").isin("I", "R"), F.when(F.col("after") == 2, "user").otherwise("assistant"))
    return edits.where("edit <> ''").join(groups.select("group", "conv_id", "part"), "group").select("conv_id", "part", "number", "edit", "pos", "cost", role.alias("role"))


def repaired_turns(placed: DataFrame, edits: DataFrame) -> DataFrame:
    """All edits with the turns they leave: (conv_id, part, number, edit, cost, role, text); role and text are null for deleted turns."""
    rows = placed.select(F.col("conv_id").alias("conv"), F.col("pos").alias("at"), F.col("role").alias("old"), "text")
    stays = F.col("edit") != "D"
    return edits.join(rows, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("pos") == F.col("at")), "left").select(
        "conv_id", "part", "number", "edit", "cost", F.when(stays, F.coalesce("role", "old")).alias("role"), F.when(stays, F.coalesce("text", F.lit(""))).alias("text")
    )


def faults_found(placed: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers, blank, duplicate and truncated turns, and neighbours whose roles don't follow each other."""
    pair = F.concat("before", F.substr("role", F.lit(1), F.lit(1)))
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    return placed.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).alias("gaps"), *[F.count_if(F.col("fault") == x).alias(x) for x in (BLANK, DUPLICATE, TRUNCATED)],
        F.count_if(F.col("before").isNotNull() & ~pair.isin("su", "ua", "au")).alias("illegal"),
    )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, cost, audit, digest, empty, names = None, 0, [], None, True, ["conv_id", "cost", "audit", "repaired_sha256"]
    for batch in batches:
        done = []
        for conv, edit, spent, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "edit", "cost", "role", "text"))):
            if digest is None or conv != key:
                if digest is not None:
                    done.append((key, cost, "".join(audit), digest.hexdigest()))
                key, cost, audit, digest, empty = conv, 0, [], hashlib.sha256(), True
            cost += spent
            audit.append(edit)
            if edit != "D":
                digest.update(("" if empty else "\n").encode() + f"{role}:{text}".encode())
                empty = False
        if done:
            yield pa.record_batch(list(map(pa.array, zip(*done))), names)
    if digest is not None:
        yield pa.record_batch([pa.array([x]) for x in (key, cost, "".join(audit), digest.hexdigest())], names)


def read_through(repaired: DataFrame) -> DataFrame:
    """(conv_id, cost, audit, repaired_sha256) of :func:`repaired_turns`: the edits' letters in a row, and a digest of the repaired ``role:text`` lines.

    A digest takes its conversation from beginning to end, so a conversation is
    read in one task, row by row; only the letters of its edits are held.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()
    rows = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "part", "number")
    return rows.select("conv_id", "edit", "cost", "role", "text").mapInArrow(_read, f"conv_id {kind}, cost long, audit string, repaired_sha256 string")
