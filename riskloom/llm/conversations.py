"""Repair of conversations whose turns were lost, emptied, cut short, repeated or mislabelled.

A sound conversation opens with at most one system turn and then alternates
between user and assistant, ending with the assistant.  The cheapest edits that
make it so are found with Hirschberg's method: the costs of four states (nothing
yet, after system, after user, after assistant) run forward from the start and
backward from the end, meet in the middle at the best crossing, and each half is
solved likewise.  Memory stays linear in the length.

Conversations are cut into blocks of turns.  A block's costs between all pairs
of states form one small table, so the same method first finds the states
between blocks and then, in many tasks, the edits inside each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import WHITE_SPACE, stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
CUT_SHORT = 5  # added where a turn that breaks off stays
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
#: The state after a turn of each role initial, by the state before it.
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLES = {USER: "user", ASSISTANT: "assistant"}
NEVER = 1 << 60
END = "$"


class Table(NamedTuple):
    """Cost of getting from each state to each other, and how the edits of the ways sort as text."""

    cost: list[list[int]]
    rank: list[list]


def _inserts(state: int) -> Iterator[tuple[int, str]]:
    """States within reach of inserted turns; more than two would come back to one of them."""
    for edits in ("", INSERT, 2 * INSERT):
        yield state, edits
        state = ASSISTANT if state == USER else USER


@lru_cache(None)
def _step(letter: str) -> tuple[Table, dict[tuple[int, int], str]]:
    """Costs and edits of one turn, given by its role initial (upper case where it breaks off) or ``END``.

    Inserted turns count to the turn after them.
    """
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for start in STATES:
        for state, edits in _inserts(start):
            if letter == END:
                ways = [(START, 0, "")] if state in (START, ASSISTANT) else []
            else:
                stays = CUT_SHORT * letter.isupper()
                ways = [(state, COST[DELETE], DELETE)]
                ways += [(after, COST[KEEP] + stays, KEEP) for role, after in NEXT[state].items() if role == letter.lower()]
                ways += [(after, COST[REROLE] + stays, REROLE) for role, after in NEXT[state].items() if after in ROLES]
            for after, cost, edit in ways:
                way = COST[INSERT] * len(edits) + cost, edits + edit
                best[start, after] = min(best.get((start, after), way), way)
    table = Table([[best.get((p, q), (NEVER, ""))[0] for q in STATES] for p in STATES],
                  [[best.get((p, q), (NEVER, ""))[1] for q in STATES] for p in STATES])
    return table, {way: edits for way, (_, edits) in best.items()}


def _forward(tables: Sequence[Table], first: int) -> tuple[list[int], list[int]]:
    """Least cost of each state after the tables, and the order of the edits that lead there."""
    cost, rank = [NEVER] * 4, [0] * 4
    cost[first] = 0
    for table in tables:
        ways = [min((cost[p] + table.cost[p][q], rank[p], table.rank[p][q]) for p in STATES) for q in STATES]
        order = sorted({w[1:] for w in ways if w[0] < NEVER})
        cost = [min(w[0], NEVER) for w in ways]
        rank = [order.index(w[1:]) if w[0] < NEVER else 0 for w in ways]
    return cost, rank


def _backward(tables: Sequence[Table], last: int) -> list[int]:
    """Least cost from each state through the tables to ``last``."""
    cost = [NEVER] * 4
    cost[last] = 0
    for table in reversed(tables):
        cost = [min(NEVER, *(table.cost[p][q] + cost[q] for q in STATES)) for p in STATES]
    return cost


def crossings(tables: Sequence[Table], first: int, last: int) -> list[int]:
    """The states before, between and after the tables on the cheapest way, of equal ones the least as text."""
    if len(tables) < 2:
        return [first, last] if tables else [first]
    middle = len(tables) // 2
    cost, rank = _forward(tables[:middle], first)
    rest = _backward(tables[middle:], last)
    state = min(STATES, key=lambda q: (cost[q] + rest[q], rank[q]))
    return crossings(tables[:middle], first, state) + crossings(tables[middle:], state, last)[1:]


@lru_cache(4096)
def block_table(letters: str) -> Table:
    """The table of a whole block of turns."""
    rows = [_forward([_step(x)[0] for x in letters], p) for p in STATES]
    return Table([r[0] for r in rows], [r[1] for r in rows])


@lru_cache(4096)
def block_edits(letters: str, first: int, last: int) -> list[tuple[str, int]]:
    """The edits of each turn of a block between two states, and the state before them."""
    states = crossings([_step(x)[0] for x in letters], first, last)
    return [(_step(x)[1][way], way[0]) for x, way in zip(letters, zip(states, states[1:]))]


def _flat(table: Table) -> list[int]:
    return [x for part in table for row in part for x in row]


def _unflat(cells: list[int]) -> Table:
    rows = [cells[k:k + 4] for k in range(0, 32, 4)]
    return Table(rows[:4], rows[4:])


def _block_tables(letters: pa.Array) -> pa.Array:
    return pa.array([_flat(block_table(x)) for x in letters.to_pylist()], pa.list_(pa.int64()))


def _conversation_states(blocks: pa.Array) -> pa.Array:
    """The states around the blocks of each conversation, the edits after its last turn, and the cost of all."""
    out = []
    for cells in blocks.to_pylist():
        tables = [*map(_unflat, cells), _step(END)[0]]
        states = crossings(tables, START, START)
        cost = sum(t.cost[p][q] for t, p, q in zip(tables, states, states[1:]))
        out.append({"states": states[:-1], "tail": _step(END)[1][states[-2], START], "cost": cost})
    return pa.array(out, pa.struct({"states": pa.list_(pa.int32()), "tail": pa.string(), "cost": pa.int64()}))


def _turn_edits(letters: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
    """For each turn of a block, its edits and the state before them."""
    found = [block_edits(*x) for x in zip(*(c.to_pylist() for c in (letters, first, last)))]
    kind = pa.list_(pa.struct({"edits": pa.string(), "before": pa.int32()}))
    return pa.array([[{"edits": e, "before": p} for e, p in turns] for turns in found], kind)


def _faults(turns: DataFrame) -> DataFrame:
    """Distinct turns in order: ``conv_id, turn, place, said, row, initial, copies, blank, cut, live``.

    ``place`` numbers them across all conversations.  ``live`` turns are neither
    blank nor said before; ``cut`` ones break off without an end of sentence.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    end = F.right(F.rtrim(text, F.lit(WHITE_SPACE)), F.lit(1))
    said = F.unhex(F.md5(F.concat_ws("\0", role, text)))
    runs = (turns.select("conv_id", "turn", said.alias("said"), F.left(role, F.lit(1)).alias("initial"), _row().alias("row"),
                         (end == "").alias("blank"), (~end.isin(".", "!", "?")).alias("cut"))
            .groupBy("conv_id", "turn", "said", "initial", "row", "blank", "cut").agg(F.count("*").alias("copies")))
    ordered = runs.orderBy("conv_id", F.asc_nulls_first("turn"), "initial", "said")
    ordered = stored(ordered.withColumn("place", F.monotonically_increasing_id()), "ordered_turns")
    firsts = ordered.where(~F.col("blank")).groupBy("conv_id", "said").agg(F.min("place").alias("place"))
    return ordered.join(firsts.select("place", F.lit(True).alias("live")), "place", "left").withColumn(
        "live", F.coalesce("live", F.lit(False)))


def _row() -> Column:
    """Names a turn by all that it holds; nulls stay apart from empty strings."""
    return F.unhex(F.md5(F.to_json(F.struct("conv_id", "turn", "role", "text"))))


def _sound(pair: Column) -> Column:
    return pair.isin("su", "ua", "au")


def _unsound_pairs(before: Column, after: Column) -> Column:
    """How many neighbours in two arrays of role initials don't follow on each other."""
    return F.size(F.filter(F.zip_with(before, after, lambda a, b: F.concat(a, b)), lambda pair: ~_sound(pair)))


def plan_repairs(turns: DataFrame, block_turns: int = 4096) -> tuple[DataFrame, DataFrame]:
    """The state of each conversation and the cheapest edits that repair it.

    ``turns`` has ``conv_id, turn, role, text``; turns are taken in the order of
    ``turn`` (nulls first), equal ones in an order that depends on their content
    only, and nulls as empty strings.  A turn without text, or with a role and
    text seen before, has to be deleted.

    The first table has a row per conversation: ``conv_id, gaps, blank,
    duplicate, truncated, illegal, cost``.  ``gaps`` are numbers missing between
    the first and last turn, ``illegal`` neighbours whose roles don't follow on
    each other.  The second has a row per edit: ``conv_id, place, step, edit,
    copies, role, row``, in the order of ``place`` and ``step``.  ``edit`` is K
    (keep), R (give another role), D (delete) or I (insert); ``copies`` equal
    turns are deleted by one row; ``role`` is the new role, null where the old
    one stays; ``row`` names the turn for :func:`repaired_turns`.
    """
    marked = stored(_faults(turns), "turn_faults")
    letter = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    letter = F.when(F.col("live"), F.when(F.col("cut"), F.upper(letter)).otherwise(letter))
    held = F.sort_array(F.collect_list(F.struct("place", "initial", letter.alias("letter"), "row")))
    # places of one partition follow on each other, so a block is a run of neighbours
    blocks = marked.groupBy("conv_id", (F.col("place") - F.col("place") % block_turns).alias("block")).agg(held.alias("held"))
    size, initials = F.size("held"), F.col("held.initial")
    blocks = stored(blocks.select(
        "conv_id", "block", F.filter("held", lambda t: t["letter"].isNotNull()).alias("live"),
        F.array_join("held.letter", "").alias("letters"), initials[0].alias("opens"), initials[size - 1].alias("closes"),
        _unsound_pairs(F.slice(initials, 1, size - 1), F.slice(initials, 2, size - 1)).alias("illegal")), "turn_blocks")
    parts = F.sort_array(F.collect_list(F.struct("block", "opens", "closes", "table")))
    whole = (blocks.withColumn("table", F.arrow_udf(_block_tables, "array<long>")("letters")).groupBy("conv_id")
             .agg(parts.alias("parts"), F.sum("illegal").alias("illegal")))
    size = F.size("parts")
    between = _unsound_pairs(F.slice("parts.closes", 1, size - 1), F.slice("parts.opens", 2, size - 1))
    whole = stored(whole.select("conv_id", F.col("parts.block").alias("blocks"), (F.col("illegal") + between).alias("illegal"),
                                F.arrow_udf(_conversation_states, "states array<int>, tail string, cost long")("parts.table").alias("way")), "conversation_states")

    copies = F.col("copies")
    counts = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        F.sum(F.when(F.col("blank"), copies).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("blank"), 0).otherwise(copies - F.col("live").cast("int"))).alias("duplicate"),
        F.count_if(F.col("live") & F.col("cut")).alias("truncated"), F.sum(copies - 1).alias("repeats"))
    same = lambda a, b: a["conv_id"].eqNullSafe(b["conv_id"])
    states = counts.join(whole.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", (F.col("illegal") + F.col("repeats")).alias("illegal"),
        (F.col("way.cost") + COST[DELETE] * (F.col("blank") + F.col("duplicate"))).alias("cost"))

    ways = whole.select("conv_id", "way.states", F.posexplode("blocks").alias("at", "block")).select(
        "conv_id", "block", F.get("states", F.col("at")).alias("first"), F.get("states", F.col("at") + 1).alias("last"))
    found = blocks.alias("b").join(ways.alias("w"), same(blocks.alias("b"), ways.alias("w")) & F.expr("b.block = w.block"))
    turn_edits = F.arrow_udf(_turn_edits, "array<struct<edits: string, before: int>>")("letters", "first", "last")
    found = found.select("b.conv_id", "live", turn_edits.alias("edits")).select("conv_id", F.explode(F.arrays_zip("live", "edits")).alias("t"))
    none = F.lit(None)
    edits = found.select("conv_id", "t.live.place", "t.edits.edits", "t.edits.before", F.lit(1).alias("copies"), "t.live.row")
    deleted = marked.select("conv_id", "place", F.lit(DELETE), none.cast("int"), copies - F.col("live").cast("int"), "row")
    last = whole.select("conv_id", F.lit(1 << 62), "way.tail", F.element_at("way.states", -1), F.lit(1), none.cast("binary"))
    edits = edits.union(deleted.where(copies > F.col("live").cast("int"))).union(last.where("way.tail != ''"))
    edits = edits.select("conv_id", "place", "before", "copies", "row", F.posexplode(F.split("edits", "")).alias("step", "edit"))
    # new turns take roles in turn, and so does a turn with a new role after them
    follows = F.when((F.col("before") == USER) == (F.col("step") % 2 == 0), "assistant").otherwise("user")
    # a turn that stays comes before its own deleted copies
    step = F.col("step") + F.when(F.col("edit") == DELETE, 3).otherwise(0)
    return states, edits.select("conv_id", "place", step.alias("step"), "edit", "copies",
                                F.when(F.col("edit").isin(INSERT, REROLE), follows).alias("role"), "row")


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """Carry out the edits of :func:`plan_repairs`: ``conv_id, place, step, edit, copies, role, text``.

    Deleted turns stay as rows with the edit D, without role and text.
    """
    texts = turns.groupBy(_row().alias("row")).agg(F.first("role").alias("old_role"), F.first("text").alias("text"))
    texts = texts.where(F.length("text") > 0)
    stay = F.col("edit").isin(KEEP, REROLE)
    return edits.join(texts, (edits["row"] == texts["row"]) & stay, "left").select(
        "conv_id", "place", "step", "edit", "copies", F.when(F.col("edit") == KEEP, F.col("old_role")).otherwise(F.col("role")).alias("role"),
        F.when(stay, F.col("text")).when(F.col("edit") == INSERT, "").alias("text"))


def repair_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, audit, repaired_sha256``: the edits of each conversation and a digest of its repaired turns.

    The digest covers ``role:text`` of each turn, joined by line ends.  A task
    reads a conversation turn by turn and holds one batch at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        for conversation, edits in groupby(rows, key=lambda row: row[0]):
            audit, digest, between = [], hashlib.sha256(), b""
            for _, edit, copies, role, text in edits:
                audit.append(edit * copies)
                if edit != DELETE:
                    digest.update(between + f"{role}:{text}".encode())
                    between = b"\n"
            yield pa.record_batch({"conv_id": pa.array([conversation], pa.int64()), "audit": pa.array(["".join(audit)]),
                                   "repaired_sha256": pa.array([digest.hexdigest()])})

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return ordered.select("conv_id", "edit", "copies", "role", "text").mapInArrow(
        run, "conv_id long, audit string, repaired_sha256 string")
