"""Conversation repair, curve shards and the Merkle manifest against brute force, on odd rows too.
All texts and chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from surgeline.llm.conversation_repair import cheapest_edits, repair_audits, repaired_turns, turn_digests
from surgeline.llm.curve_shards import curve_shards, hilbert_index, write_shards
from surgeline.llm.merkle_manifest import merkle_manifest

TURNS = "conv_id long, turn long, role string, text string, audit string"
ROLE_NAMES = {"s": "system", "u": "user", "a": "assistant"}


def all_repairs(roles: str, faults: str):
    """Every repair with at most two inserts between rows: (cost, audit, roles left)."""
    def inserts():
        return [(3 * n, "I" * n, list(new)) for n in range(3) for new in itertools.product("ua", repeat=n)]

    ways = inserts()
    for role, fault in zip(roles, faults):
        edits = [(4, "D", [])]
        if fault != "2":
            flaw = 3 * (fault == "1")
            edits += [(flaw, "K", [role])] + [(flaw + 3, "R", [new]) for new in "ua"]
        ways = [(a + b + c, x + y + z, p + q + r) for a, x, p in ways for b, y, q in edits for c, z, r in inserts()]
    return ways


def sound(roles: list[str]) -> bool:
    pairs = roles[1:] if roles[:1] == ["s"] else roles
    return not roles or bool(pairs) and pairs == ["u", "a"] * (len(pairs) // 2)


@pytest.mark.parametrize("length", [1, 2])
def test_cheapest_edits_against_all_edits(length):
    for roles in itertools.product("sua-", repeat=length):
        for faults in itertools.product("012", repeat=length):
            expected = min((cost, audit) for cost, audit, left in all_repairs("".join(roles), "".join(faults)) if sound(left))
            assert cheapest_edits("".join(roles), "".join(faults), "", ("", "a"), True) == expected, (roles, faults)


def test_repair_of_odd_conversations(spark):
    rows = [(1, 0, "user", "Hello there."), (1, 1, "assistant", "Good day."), (1, 1, "assistant", "Good day."), (1, 4, "user", "What is"),
            (2, None, None, None), (3, 0, "assistant", "\t\n "), (3, None, "system", "Be kind."), (None, 0, "user", "Lost."),
            (4, 7, "user", "long " * 50_000 + "!"), (4, 8, "robot", "Yes!")]
    turns = spark.createDataFrame([(*row, "unrelated") for row in rows], TURNS)
    audits = repair_audits(turns).cache()
    got = {row["conv_id"]: tuple(row)[1:] for row in audits.collect()}
    assert got == {1: (2, 0, 1, 1, 1, 8, "KKDD"), 2: (0, 1, 0, 0, 0, 4, "D"), 3: (0, 1, 0, 0, 1, 8, "DD"), 4: (0, 0, 0, 0, 1, 3, "KR")}
    left = {(r["conv_id"], r["place"]): (r["role"], r["text"]) for r in repaired_turns(turns, audits).collect()}
    assert left == {(1, 0): ("user", "Hello there."), (1, 1): ("assistant", "Good day."),
                    (4, 0): ("user", "long " * 50_000 + "!"), (4, 1): ("assistant", "Yes!")}
    digests = {r[0]: r[1] for r in turn_digests(repaired_turns(turns, audits)).collect()}
    assert digests.keys() == {1, 4} and digests[1] == hashlib.sha256(b"user:Hello there.\nassistant:Good day.").hexdigest()
    assert repair_audits(turns.limit(0)).count() == 0


def test_blocks_of_long_conversations_join_to_the_same_repair(spark):
    rng = random.Random(3)
    rows = [(conv, turn, ROLE_NAMES[rng.choice("uuaas")], rng.choice(["Yes.", "No", "", f"Turn {turn}."]), None)
            for conv in range(40) for turn in range(rng.randint(1, 60))]
    turns = spark.createDataFrame(rows, TURNS)
    whole = {tuple(r) for r in repair_audits(turns).collect()}
    assert {tuple(r) for r in repair_audits(turns, block_turns=4).collect()} == whole
    for row in repaired_turns(turns, repair_audits(turns)).groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "role"))).alias("t")).collect():
        assert sound([role[0] for _, role in row["t"]])


@pytest.mark.parametrize("dims,bits", [(2, 3), (3, 2), (4, 2)])
def test_the_curve_visits_every_cell_by_steps_of_one(spark, dims, bits):
    cells = spark.createDataFrame([*itertools.product(range(1 << bits), repeat=dims)], ", ".join(f"c{k} int" for k in range(dims)))
    rows = sorted((row[-1], row[:-1]) for row in cells.withColumn("h", hilbert_index(F.array(*cells.columns), dims, bits)).collect())
    assert [h for h, _ in rows] == [*range(1 << bits * dims)]
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for (_, p), (_, q) in zip(rows, rows[1:]))


def test_shards_hold_equal_counts_and_skip_files(spark, tmp_path):
    rng = random.Random(4)
    rows = [(i, rng.choice(["news", "forum", None]), rng.randint(0, 10_000), "kept") for i in range(3000)] + [(None, None, None, "kept")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, source string, n_chars long, slot_name string")
    sharded = curve_shards(docs, ["n_chars", "doc_id"], shards=16)
    placed = sharded.groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("slots")).collect()
    assert {row["shard"] for row in placed} == {*range(16)} and {len(row["slots"]) for row in placed} == {187, 188}
    assert all(row["slots"] == [*range(len(row["slots"]))] for row in placed)
    write_shards(sharded, f"{tmp_path}/out")
    files = [pq.ParquetFile(f).metadata for f in tmp_path.glob("out/shard=*/*.parquet")]
    for column in ("n_chars", "doc_id"):
        def may_hold(meta, value):
            at = meta.schema.names.index(column)
            stats = [meta.row_group(g).column(at).statistics for g in range(meta.num_row_groups)]
            return any(s.min <= value <= s.max for s in stats)
        assert sum(may_hold(f, 1500) for f in files) <= len(files) / 2


def test_shards_of_few_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "doc_id long, source string")
    assert sorted(r["slot"] for r in curve_shards(docs, ["source"]).collect()) == [0, 0, 0]
    assert curve_shards(docs.limit(0), ["source"]).count() == 0


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def grow(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][k:k + 3]) for k in range(0, len(levels[-1]), 3)])
    return levels


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_manifest_against_brute_force(spark, levels):
    """Groups of 1 to 40 rows, a null group and a repeated row; every third copy has lost its text."""
    rows = [(100 * g + k, None if g == 0 else f"s{g}", f"text é {k}" if k % 5 else None, "x") for g, n in enumerate([4, 1, 40, 9, 10, 3]) for k in range(n)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, source string, text string, leaf string")
    received = {"text": F.when(F.col("doc_id") % 3 == 0, "lost").otherwise(F.col("text"))}
    got = sorted(map(tuple, merkle_manifest(docs, received, ("doc_id", "text"), levels=levels).collect()))

    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {g: sorted((r for r in rows + rows[:1] if r[1] == g), key=lambda r: r[0]) for g in [None, *(f"s{k}" for k in range(1, 6))]}
    trees = {g: grow([sha(value(r[0]), value(r[2])) for r in members]) for g, members in groups.items()}
    top = grow([tree[-1][0] for tree in trees.values()])
    expected = []
    for place, (g, members) in enumerate(groups.items()):
        for k, row in enumerate(members):
            digest, siblings = sha(value(row[0]), value("lost" if row[0] % 3 == 0 else row[2])), []
            for tree, at in ((trees[g], k), (top, place)):
                for nodes in tree[:-1]:
                    run = nodes[at - at % 3:at - at % 3 + 3]
                    siblings += run[:at % 3] + run[at % 3 + 1:]
                    digest, at = sha(*run[:at % 3], digest, *run[at % 3 + 1:]), at // 3
            expected.append((row[0], trees[g][0][k], trees[g][-1][0], top[-1][0], sha(*siblings), digest, digest == top[-1][0]))
    assert got == sorted(expected)
    assert {row[0] for row in got if not row[-1]} == {row[0] for row in rows if row[0] % 3 == 0}


def test_manifest_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert merkle_manifest(docs).count() == 0
