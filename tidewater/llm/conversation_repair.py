"""Repair of conversations with missing, repeated, cut-off or mislabelled turns, at the least cost.

A sound conversation has an optional system turn, then user and assistant turns in
alternation, or no turn at all.  What has been read so far is in one of four
states, so the edits are found by Hirschberg's divide and conquer: costs from the
front and from the back meet in the middle, the best state there splits the
problem in two, and only the edits themselves are ever stored.

Long conversations are cut into blocks.  What a block costs between any two states
is summed up in a few numbers; from these the states at its borders are chosen,
and then all blocks are repaired at once.
"""

from __future__ import annotations

from functools import cache, lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from tidewater.operators.ordered import dense_sequence
from tidewater.session import write_through

# Costs of the edits; keeping a turn is free.
DELETE, RELABEL, INSERT = 4, 3, 3
# Added for a turn that stays although its text breaks off.
CUT_OFF = 3

START, SYSTEM, USER, ASSISTANT = range(4)
# The state after a turn of each role, by the state before it.
AFTER = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ROLES = {"u": "user", "a": "assistant"}
# Turns are coded by their role's initial, a capital if cut off, or as one that must go.
MUST_GO, END = "-", "."
BLOCK = 4096

SPACE = "\\x20\\x09-\\x0D"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"


def _choices(code: str):
    """The edits a turn allows: letter, role it then has (none if deleted), cost."""
    if code == END:
        return [("", None, 0)]
    if code == MUST_GO:
        return [("D", None, DELETE)]
    extra = CUT_OFF * code.isupper()
    relabelled = [("R", role, RELABEL + extra) for role in "ua"]
    return [("D", None, DELETE), ("K", code.lower(), extra), *relabelled]


@cache
def _moves(code: str) -> dict[tuple[int, int], tuple[int, str, str]]:
    """The best way past a turn from state to state: cost, edit letters, roles of the turns written."""
    best = {}
    for start in range(4):
        state, roles = start, ""
        for inserted in range(3):
            for edit, role, cost in _choices(code):
                after = AFTER.get(role, {}).get(state) if role else state
                if code == END:
                    after = START if state in (START, ASSISTANT) else None
                if after is None:
                    continue
                move = (cost + INSERT * inserted, "I" * inserted + edit, roles + (role or ""))
                best[start, after] = min(best.get((start, after), move), move)
            role = "a" if state == USER else "u"
            state, roles = AFTER[role][state], roles + role
    return best


def _forward(codes: str, start: int) -> dict[int, tuple[int, int]]:
    """Least cost to reach each state, and the rank of its edits in the order of their letters.

    Edits up to a turn end with that turn's own letter, so none is the beginning
    of another, and what follows can't change their order.
    """
    reached = {start: (0, 0)}
    for code in codes:
        best = {}
        for (before, after), (price, edits, _) in _moves(code).items():
            if before in reached:
                cost, rank = reached[before]
                option = (cost + price, rank, edits)
                best[after] = min(best.get(after, option), option)
        order = sorted(best, key=lambda state: best[state][1:])
        reached = {state: (best[state][0], rank) for rank, state in enumerate(order)}
    return reached


def _backward(codes: str, end: int) -> dict[int, int]:
    """Least cost from each state to ``end``."""
    left = {end: 0}
    for code in reversed(codes):
        costs = {}
        for (before, after), (price, _, _) in _moves(code).items():
            if after in left:
                costs[before] = min(costs.get(before, price + left[after]), price + left[after])
        left = costs
    return left


def _collect_moves(codes: str, start: int, end: int, found: list) -> None:
    if len(codes) == 1:
        found.append(_moves(codes)[start, end])
        return
    middle = len(codes) // 2
    front, back = _forward(codes[:middle], start), _backward(codes[middle:], end)
    crossing = min(front.keys() & back.keys(), key=lambda state: (front[state][0] + back[state], front[state][1]))
    _collect_moves(codes[:middle], start, crossing, found)
    _collect_moves(codes[middle:], crossing, end, found)


@lru_cache(1 << 14)
def _edits(codes: str, start: int, end: int) -> list[dict]:
    """Each edit with the turn it applies to, none if inserted, and the new role, none if unchanged."""
    moves, steps = [], []
    _collect_moves(codes, start, end, moves)
    for turn, (_, edits, roles) in enumerate(moves):
        for n, edit in enumerate(edits):
            steps.append({"turn_no": None if edit == "I" else turn, "edit": edit, "new_role": ROLES[roles[n]] if edit in "IR" else None})
    return steps


@F.pandas_udf(ArrayType(StructType().add("turn_no", "integer").add("edit", "string").add("new_role", "string")))
def block_edits(codes: pd.Series, start: pd.Series, end: pd.Series) -> pd.Series:
    """The cheapest edits that lead through a block from state to state, first in the order of their letters."""
    return pd.Series([_edits(*block) for block in zip(codes, start, end, strict=True)])


@F.pandas_udf(ArrayType(ArrayType(IntegerType())))
def block_costs(codes: pd.Series) -> pd.Series:
    """Rows of state before, state after, cost and rank among the edits from the same state."""
    return pd.Series([
        [[start, state, *found] for start in range(4) for state, found in _forward(block, start).items()] for block in codes
    ])


@F.pandas_udf(ArrayType(StructType().add("start", "integer").add("end", "integer")))
def border_states(blocks: pd.Series) -> pd.Series:
    """The states at the borders of each conversation's blocks, from their costs."""
    return pd.Series([_borders(costs) for costs in blocks])


def _borders(blocks) -> list[dict]:
    reached, choices = {START: (0, 0)}, []
    for costs in blocks:
        best = {}
        for before, after, price, rank in costs:
            if before in reached:
                option = (reached[before][0] + price, reached[before][1], rank, before)
                best[after] = min(best.get(after, option), option)
        order = sorted(best, key=lambda state: best[state][1:])
        reached = {state: (best[state][0], rank) for rank, state in enumerate(order)}
        choices.append({state: option[3] for state, option in best.items()})
    end, borders = START, []
    for choice in reversed(choices):
        borders.append({"start": int(choice[end]), "end": int(end)})
        end = choice[end]
    return borders[::-1]


def find_faults(turns: DataFrame) -> DataFrame:
    """Number each conversation's turns from 0 and name the first fault of each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role or text
    counts as one space.  Turns are in order of ``turn``, null first, then role and
    text.  Returns these columns, ``place`` and ``fault``: blank, duplicate (role and
    text occur earlier in the conversation), truncated (the last character isn't one
    of ``.!?``) or null.
    """
    space = F.lit(" ")
    filled = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    order = [F.col(c).asc() for c in ("turn", "role", "text")]
    placed = write_through(dense_sequence(filled, ["conv_id"], order, "place").withColumn("place", F.col("place") - 1))
    # First places join by place, so a text that fills a conversation is no hot key.
    first = placed.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("_place")).select(F.col("conv_id").alias("_conv_id"), "_place")
    joined = placed.join(first, F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("place") == F.col("_place")), "left")
    fault = (
        F.when(~F.col("text").rlike(f"[^{SPACE}]"), BLANK)
        .when(F.col("_place").isNull(), DUPLICATE)
        .when(~F.col("text").rlike(f"[.!?][{SPACE}]*\\z"), TRUNCATED)
    )
    return joined.withColumn("fault", fault).drop("_conv_id", "_place")


def _initial(role: str | Column) -> Column:
    """The role's initial, or ``o`` for roles that no sound conversation has."""
    initial = F.substring(role, 1, 1)
    return F.when(initial.isin(*AFTER), initial).otherwise("o")


def repair_conversations(turns: DataFrame, block: int = BLOCK) -> DataFrame:
    """Turn every conversation into a sound one by the cheapest edits.

    Turns are kept (K), given another role (R), deleted (D) or inserted without text
    (I).  Blank and duplicate turns must go.  Of equally cheap edits, those come
    first whose letters do.  Returns a row for each edit, in the order of ``step``
    within ``conv_id``: ``edit``, the columns of ``find_faults`` (null if inserted),
    ``new_role``, the role it has afterwards (null if deleted), and ``cost``.  Other
    columns are left out.  Tasks hold ``block`` turns of a conversation at most.
    """
    found = write_through(find_faults(turns))
    role = _initial("role")
    code = (
        F.when(F.col("fault").isin(BLANK, DUPLICATE), MUST_GO)
        .when(F.col("fault") == TRUNCATED, F.upper(role))
        .otherwise(role)
    )
    number = F.floor(F.col("place") / block).cast("long")
    coded = F.array_sort(F.collect_list(F.struct("place", code.alias("code"))))
    blocks = found.groupBy("conv_id", number.alias("block")).agg(F.array_join(coded["code"], "").alias("codes"))
    last = found.groupBy("conv_id").agg(F.max(number).alias("last")).withColumnRenamed("conv_id", "_conv_id")
    blocks = write_through(
        blocks.join(last, F.col("conv_id").eqNullSafe(F.col("_conv_id"))).drop("_conv_id")
        .withColumn("codes", F.when(F.col("block") == F.col("last"), F.concat("codes", F.lit(END))).otherwise(F.col("codes")))
    )
    # Only conversations of several blocks have borders to choose.
    costs = F.array_sort(F.collect_list(F.struct("block", F.col("costs"))))["costs"]
    borders = (
        blocks.filter("last > 0").withColumn("costs", block_costs("codes")).groupBy("conv_id").agg(costs.alias("costs"))
        .select(F.col("conv_id").alias("_conv_id"), F.posexplode(border_states("costs")).alias("_block", "border"))
    )
    same = F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("block") == F.col("_block"))
    start, end = (F.coalesce(f"border.{side}", F.lit(START)).alias(side) for side in ("start", "end"))
    edits = (
        blocks.join(borders, same, "left").select("conv_id", "block", "codes", start, end)
        .select("conv_id", "block", F.posexplode(block_edits("codes", "start", "end")).alias("n", "step"))
        .select(
            F.col("conv_id"), F.struct("block", "n").alias("step"), "step.edit", F.col("step.new_role").alias("given_role"),
            (F.col("block") * block + F.col("step.turn_no")).alias("_place"),
        )
    )
    source = found.withColumnRenamed("conv_id", "_conv_id")
    edited = edits.join(source, F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("_place") == F.col("place")), "left")
    price = F.when(F.col("edit") == "D", DELETE).when(F.col("edit") == "R", RELABEL).when(F.col("edit") == "I", INSERT).otherwise(0)
    stays = (F.col("edit") != "D") & (F.coalesce("fault", F.lit("")) == TRUNCATED)
    return edited.select(
        "conv_id", "step", "edit", "turn", "role", "text", "place", "fault",
        F.when(F.col("edit") != "D", F.coalesce("given_role", "role")).alias("new_role"),
        (price + F.when(stays, CUT_OFF).otherwise(0)).cast("long").alias("cost"),
    )


def report_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation, and what its repair took.

    One row for each different ``conv_id`` of ``conversations``, also without any
    turn: ``gaps`` (missing turn numbers), ``blank``, ``duplicate``, ``truncated``,
    ``illegal`` (neighbours whose roles can't follow each other), ``cost``,
    ``audit``, the edits' letters, and ``repaired_sha256``, the digest of the
    repaired ``role:text`` lines.  The letters and the digest need a conversation's text in one row.
    """
    line = F.when(F.col("new_role").isNotNull(), F.concat("new_role", F.lit(":"), F.coalesce("text", F.lit(""))))
    steps = F.array_sort(F.collect_list(F.struct("step", "edit", line.alias("line"), _initial("role").alias("initial"), "turn", "place")))
    counts = [F.count_if(F.col("fault") == fault).alias(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)]
    repaired = repair_conversations(turns).groupBy(F.col("conv_id").alias("_conv_id")).agg(*counts, F.sum("cost").alias("cost"), steps.alias("steps"))
    initials = F.array_join(F.filter("steps", lambda s: s["place"].isNotNull())["initial"], "")
    numbers = F.array_distinct(F.filter(F.col("steps")["turn"], lambda turn: turn.isNotNull()))
    reported = repaired.withColumn("numbers", numbers).select(
        "*",
        (F.array_max("numbers") - F.array_min("numbers") + 1 - F.size("numbers")).alias("gaps"),
        F.regexp_count(initials, F.lit("(?=..)(?!su|ua|au)")).cast("long").alias("illegal"),
        F.array_join(F.col("steps")["edit"], "").alias("audit"),
        F.array_join(F.col("steps")["line"], "\n").alias("repaired"),
    )
    every = conversations.select("conv_id").distinct().join(reported, F.col("conv_id").eqNullSafe(F.col("_conv_id")), "left")
    return every.select(
        "conv_id",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.sha2(F.coalesce("repaired", F.lit("")), 256).alias("repaired_sha256"),
    )
