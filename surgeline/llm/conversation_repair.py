"""Repairs the turn structure of conversations at the least cost.

A sound conversation has at most one system turn, at the start, and then pairs of a user and an
assistant turn. Turns can be kept, given another role or deleted, and empty turns can be inserted.
Every row and every role that may come last span a lattice of edits; the cheapest way through it is
found from both ends at once.

Long conversations are cut into blocks. A block is searched for every pair of roles it can start and
end with, and one small row for each pair decides how the blocks join, so no task holds more than a
block of turns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgeline.llm.storage import stored

#: Initials of the roles that may follow each role; "" stands for the start.
FOLLOWING = {"": ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}
PRECEDING = {role: [before for before in FOLLOWING if role in FOLLOWING[before]] for role in FOLLOWING}
ROLES = {"u": "user", "a": "assistant"}
INSERT, REROLE, DELETE, FLAW = 3, 3, 4, 3
SOUND, TRUNCATED, REMOVE = "012"
SPACE = r"[\x20\x09-\x0D]"
BLOCK_TURNS = 4096

Edge = tuple[int, str, int, str]  # cost, edit, row, last role


def _onward(roles: str, faults: str, last: bool, row: int, role: str) -> Iterator[Edge]:
    """Edits that lead on from the point before ``row`` whose last turn has ``role``."""
    here = row < len(roles)
    for after in FOLLOWING[role]:
        if after != "s" and (here or last):
            yield INSERT, "I", row, after
        if here and faults[row] != REMOVE:
            flaw = FLAW * (faults[row] == TRUNCATED)
            if after == roles[row]:
                yield flaw, "K", row + 1, after
            elif after != "s":
                yield flaw + REROLE, "R", row + 1, after
    if here:
        yield DELETE, "D", row + 1, role


def _back(roles: str, faults: str, last: bool, row: int, role: str) -> Iterator[Edge]:
    """Edits that lead to that point."""
    for before in PRECEDING[role]:
        if role != "s" and (row < len(roles) or last):
            yield INSERT, "I", row, before
        if row and faults[row - 1] != REMOVE:
            flaw = FLAW * (faults[row - 1] == TRUNCATED)
            if role == roles[row - 1]:
                yield flaw, "K", row - 1, before
            elif role != "s":
                yield flaw + REROLE, "R", row - 1, before
    if row:
        yield DELETE, "D", row - 1, role


@lru_cache(100_000)
def cheapest_edits(roles: str, faults: str, start: str, ends: tuple[str, ...], last: bool) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits, the least in ASCII order among equals, that turn rows
    with these roles and faults into turns that follow ``start`` and end in one of ``ends``; None if
    there are none. Turns are inserted before a row, behind the final row only if it is the ``last``.

    Two searches settle points in order of cost, one from the start and one from the ends, until no
    crossing can be as cheap as the best one met. At equal cost, points nearer to the search's origin
    come first, so that edits without cost never reach a settled point. All edits to a point that
    cost the same differ before the shorter list ends, so the least list of each half is enough.
    """
    found = [{(0, start): (0, "")}, {(len(roles), end): (0, "") for end in ends}]
    queues = [[(0, 0, 0, start)], [(0, -len(roles), len(roles), end) for end in ends]]
    settled, best = [set(), set()], float("inf")
    while queues[0] and queues[1] and queues[0][0][0] + queues[1][0][0] <= best:
        side = int(queues[0][0][0] > queues[1][0][0])
        cost, _, row, role = heappop(queues[side])
        if (row, role) in settled[side]:
            continue
        settled[side].add((row, role))
        edits = found[side][row, role][1]
        for more, edit, *point in (_back if side else _onward)(roles, faults, last, row, role):
            point, way = tuple(point), (cost + more, edit + edits if side else edits + edit)
            if point not in found[side] or way < found[side][point]:
                found[side][point] = way
                heappush(queues[side], (way[0], -point[0] if side else point[0], *point))
                if point in found[1 - side]:
                    best = min(best, way[0] + found[1 - side][point][0])
    crossings = [(found[0][p][0] + found[1][p][0], p) for p in found[0].keys() & found[1].keys()]
    if not crossings:
        return None
    least = min(crossings)[0]
    return least, min(found[0][p][1] + found[1][p][1] for cost, p in crossings if cost == least)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ways through every block. The rank orders the edits of ways that start alike."""
    for batch in batches:
        ways = []
        for block in batch.to_pylist():
            ends = [("", "a")] if block["last"] else [(role,) for role in FOLLOWING]
            for start in [""] if block["first"] else FOLLOWING:
                found = [(way[1], way[0], end[0]) for end in ends
                         if (way := cheapest_edits(block["roles"], block["faults"], start, end, block["last"]))]
                ways += [(block["conv"], block["block"], block["first"] and block["last"], start, end, cost, rank, edits)
                         for rank, (edits, cost, end) in enumerate(sorted(found))]
        kinds = [batch.schema.field("conv").type, pa.int64(), pa.bool_(), pa.string(), pa.string(), pa.int64(), pa.int32(), pa.string()]
        columns = zip(*ways) if ways else [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                         names=["conv", "block", "whole", "start", "end", "cost", "rank", "audit"])


def _join_blocks(ways: pa.Table) -> pa.Table:
    """The way through each block of one conversation that makes the cheapest whole: from the last
    block back, the best way on from every role is known before the block in front needs it."""
    blocks: dict[int, dict[str, list]] = {}
    for way in ways.to_pylist():
        blocks.setdefault(way["block"], {}).setdefault(way["start"], []).append(way)
    onward, choices = {}, []
    for number in sorted(blocks, reverse=True):
        chosen = {}
        for start, options in blocks[number].items():
            costs = [(way["cost"] + (onward.get(way["end"], (float("inf"),))[0] if choices else 0), way["rank"], way["end"]) for way in options]
            chosen[start] = min(costs)
        onward = chosen
        choices.append((number, chosen))
    role, picked = "", []
    for number, chosen in reversed(choices):
        picked.append((number, role, chosen[role][2]))
        role = chosen[role][2]
    columns = [*zip(*picked)]
    return pa.table([pa.array([ways["conv"][0].as_py()] * len(picked), ways["conv"].type), pa.array(columns[0], pa.int64()),
                     pa.array(columns[1]), pa.array(columns[2])], names=["conv", "block", "start", "end"])


def _text(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def _order(turns: DataFrame, id_col: str, turn_col: str) -> DataFrame:
    """Turns with the columns that set their order: turn, role, then digest of the text."""
    return turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv"), F.col(turn_col).alias("turn"), _text("role").alias("role"), _text("text").alias("text"),
        F.unhex(F.sha2(_text("text"), 256)).alias("digest"))


def repair_audits(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", block_turns: int = BLOCK_TURNS) -> DataFrame:
    """What is wrong in every conversation and how to repair it.

    Returns ``id_col``; ``gaps`` (turn numbers missing between the first and the last); the rows that
    are ``blank``, ``duplicate`` (role and text as in an earlier turn) or, if neither, ``truncated``
    (not ended by ``.``, ``!`` or ``?``); ``illegal`` (neighbours whose roles can't follow each
    other); and the ``cost`` and ``audit`` of the cheapest repair: the initials of Keep, Rerole,
    Delete and Insert in order.

    Turns are ordered by number, nulls first, and those that share a number by role and digest of the
    text. Null roles and texts count as empty; other columns are ignored, and so are rows without a
    conversation. An empty table gives none.
    """
    ends = F.regexp_extract(F.col("text"), rf"([^\x20\x09-\x0D]){SPACE}*\z", 1)
    initial = F.substring("role", 1, 1)
    light = stored(_order(turns, id_col, turn_col).select(
        "conv", "turn", "role", "digest", F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"),
        (ends == "").alias("blank"), (~ends.isin(".", "!", "?")).alias("cut"), F.monotonically_increasing_id().alias("row")), "turns")
    order = ["conv", "turn", "role", "digest", "row"]
    placed = stored(light.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "placed-turns")
    first = placed.groupBy("conv", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    fault = (F.when(F.col("blank"), "blank").when(F.col("new").isNull(), "duplicate").when(F.col("cut"), "truncated"))
    marked = placed.join(first, "place", "left").select("conv", "turn", "place", "initial", fault.alias("fault"))

    code = F.when(F.col("fault") == "truncated", TRUNCATED).when(F.col("fault").isNull(), SOUND).otherwise(REMOVE)
    count = lambda name: F.count_if(F.col("fault") == name).alias(name)
    blocks = (marked.groupBy("conv", F.expr(f"place div {block_turns}").alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("place", "initial", code.alias("fault")))).alias("rows"),
                   count("blank"), count("duplicate"), count("truncated")))
    near = Window.partitionBy("conv").orderBy("block")
    roles = F.array_join("rows.initial", "")
    blocks = stored(blocks.select("conv", "block", roles.alias("roles"), F.array_join("rows.fault", "").alias("faults"), "blank", "duplicate", "truncated")
                    .withColumns({"before": F.lag(F.right("roles", F.lit(1))).over(near), "last": F.lead("block").over(near).isNull()})
                    .withColumn("first", F.col("before").isNull()), "blocks")
    joined = F.concat(F.coalesce("before", F.lit("")), "roles")
    illegal = F.length(joined) - 1 - F.regexp_count(joined, F.lit("(?=su|ua|au)"))

    kind = turns.schema[id_col].dataType.simpleString()
    ways = stored(blocks.select("conv", "block", "roles", "faults", "first", "last").mapInArrow(
        _search, f"conv {kind}, block long, whole boolean, start string, end string, cost long, rank int, audit string"), "ways")
    picked = ways.where("NOT whole").drop("audit", "whole").groupBy("conv").applyInArrow(_join_blocks, f"conv {kind}, block long, start string, end string")
    chosen = ways.where("whole").unionByName(ways.join(picked, ["conv", "block", "start", "end"], "left_semi"))
    repairs = chosen.groupBy("conv").agg(F.sum("cost").alias("cost"), F.sort_array(F.collect_list(F.struct("block", "audit"))).alias("parts"))
    faults = blocks.groupBy("conv").agg(*(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")), F.sum(illegal).alias("illegal"))
    gaps = light.groupBy("conv").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    return (gaps.join(faults, "conv").join(repairs, "conv")
            .select(F.col("conv").alias(id_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
                    F.array_join("parts.audit", "").alias("audit")))


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation comes as its audit, followed by its turns in order."""
    conv, edits, role, place = None, iter(""), "", 0

    def edited(turn: dict | None) -> Iterable[tuple]:
        """The turns that the next edits give, up to the one that uses ``turn``."""
        nonlocal role, place
        for edit in edits:
            if edit != "D":
                role = turn["role"][:1] if edit == "K" else "a" if role == "u" else "u"
                yield conv, place, turn["role"] if edit == "K" else ROLES[role], "" if edit == "I" else turn["text"]
                place += 1
            if edit != "I":
                return

    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["audit"] is None:
                out += edited(row)
            else:
                out += edited(None)
                conv, edits, role, place = row["conv"], iter(row["audit"]), "", 0
        yield _turn_batch(out, batch.schema.field("conv").type)
    if conv is not None:
        yield _turn_batch([*edited(None)], batch.schema.field("conv").type)


def _turn_batch(turns: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    columns = [*zip(*turns)] or [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (kind, pa.int64(), pa.string(), pa.string()))],
                                      names=["conv", "place", "role", "text"])


def repaired_turns(turns: DataFrame, audits: DataFrame, id_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """The turns (``id_col``, ``place`` from 0, ``role``, ``text``) after the edits of ``audits``, the
    result of :func:`repair_audits` for the same turns. Those of a conversation stand together and in
    order; they stream through one task, which never holds more than a batch of them."""
    rows = (_order(turns, id_col, turn_col).withColumn("audit", F.lit(None).cast("string"))
            .unionByName(audits.select(F.col(id_col).alias("conv"), "audit"), allowMissingColumns=True))
    kind = turns.schema[id_col].dataType.simpleString()
    return (rows.repartition("conv").sortWithinPartitions("conv", F.col("audit").asc_nulls_last(), "turn", "role", "digest")
            .select("conv", "audit", "role", "text").mapInArrow(_apply_edits, f"conv {kind}, place long, role string, text string")
            .withColumnRenamed("conv", id_col))


def _digest_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, state = None, None
    for batch in batches:
        done = []
        for key, role, text in zip(*(batch.column(k).to_pylist() for k in range(3))):
            if state is None or key != conv:
                done += [(conv, state.hexdigest())] if state else []
                conv, state = key, sha256()
            else:
                state.update(b"\n")
            state.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], batch.schema.field(0).type), pa.array([d for _, d in done], pa.string())],
                                         names=["conv", "digest"])
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([conv], batch.schema.field(0).type), pa.array([state.hexdigest()])], names=["conv", "digest"])


def turn_digests(repaired: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(``id_col``, ``repaired_sha256``): digest of each conversation's ``role:text`` lines. Takes
    the result of :func:`repaired_turns` as it comes; a conversation without turns has no row."""
    kind = repaired.schema[id_col].dataType.simpleString()
    return (repaired.select(id_col, "role", "text").mapInArrow(_digest_turns, f"conv {kind}, digest string")
            .toDF(id_col, "repaired_sha256"))
