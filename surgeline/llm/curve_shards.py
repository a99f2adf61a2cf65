"""Shards of similar rows: a Hilbert curve through several columns at once, cut into equal runs.

Neighbours on the curve are close in every dimension, so each shard covers a small range of all of
them. A reader that filters on any of the columns can then skip most files by their statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgeline.llm.ordering import numbered

BITS = 4  # every dimension is cut into 2**BITS quantiles


def _turned(value: int, by: int, dims: int) -> int:
    """The lowest ``dims`` bits of ``value``, rotated left."""
    by %= dims
    return (value << by | value >> (dims - by)) & ((1 << dims) - 1)


def _turns(dims: int) -> list[int]:
    """How the curve runs through a cube, for every way the cube can be turned and each of its parts.

    Seen from the corner where the curve enters, the parts follow each other in Gray-code order. An
    entry holds the part's place in that order in its lowest ``dims`` bits and above them the turn of
    the part itself, a number made of its entry corner and the axis along which the curve leaves it.
    """
    parts = 1 << dims
    gray = [i ^ (i >> 1) for i in range(parts)]
    table = []
    for turn in range(parts * dims):
        corner, axis = turn % parts, turn // parts
        for part in range(parts):
            place = gray.index(_turned(part ^ corner, dims - 1 - axis, dims))
            entry = gray[(place - 1) // 2 * 2] if place else 0
            odd = place if place % 2 else place - 1
            leaves = ((odd + 1) & -(odd + 1)).bit_length() - 1 if place else 0  # ones at the end of ``odd``
            turn_of_part = (axis + leaves + 1) % dims * parts + (corner ^ _turned(entry, axis + 1, dims))
            table.append(turn_of_part << dims | place)
    return table


def _table(values) -> Column:
    return F.array(*(F.lit(v) for v in values))


def hilbert_index(point: Column, dims: int, bits: int = BITS) -> Column:
    """Place on the Hilbert curve of ``point``, an array of ``dims`` coordinates below ``2**bits``.
    From the highest bit down, one bit of every coordinate names a part of the current cube, and the
    part's place on the curve is the next digit of the index."""
    turns, digit = _table(_turns(dims)), F.lit((1 << dims) - 1)

    def with_digit(cube: Column) -> Column:
        return F.shiftleft(cube["index"], dims) + cube["way"].bitwiseAND(digit)

    def index(point: Column) -> Column:
        def descend(cube: Column, bit: Column) -> Column:
            part = sum((F.shiftleft(F.call_function("shiftright", point[k], bit).bitwiseAND(F.lit(1)), k) for k in range(dims)), F.lit(0))
            turn = F.shiftright(cube["way"], dims)
            return F.struct(with_digit(cube).alias("index"), F.element_at(turns, F.shiftleft(turn, dims) + part + 1).alias("way"))

        start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("way"))
        return F.aggregate(_table(reversed(range(bits))), start, descend, with_digit)

    # As an element of an array the point is worked out once, not again for each of its bits.
    return F.transform(F.array(point), index)[0]


def _measure(docs: DataFrame, column: str) -> Column:
    """A number in the order of the column's values; of texts, the first six bytes count."""
    if isinstance(docs.schema[column].dataType, T.StringType):
        return F.conv(F.rpad(F.hex(F.substring(F.col(column).cast("binary"), 1, 6)), 12, "0"), 16, 10).cast("double")
    return F.col(column).cast("double")


def quantiles(docs: DataFrame, dimensions: list[str], bits: int = BITS) -> Column:
    """The quantile, from 0 to ``2**bits - 1``, that each row belongs to in every dimension. The
    bounds are a few numbers for each dimension, whatever the size of ``docs``. Null counts as lowest."""
    shares = [k / (1 << bits) for k in range(1, 1 << bits)]
    measures = [_measure(docs, d) for d in dimensions]
    bounds = docs.agg(*(F.percentile_approx(m, shares).alias(str(i)) for i, m in enumerate(measures))).first()
    none = F.array().cast("array<double>")
    return F.zip_with(F.array(*(_table(found) if found else none for found in bounds)), F.array(*measures),
                      lambda found, measure: F.size(F.filter(found, lambda bound: bound < measure)))


def curve_shards(docs: DataFrame, dimensions: list[str], shards: int = 16, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``curve`` (place on the Hilbert curve through ``dimensions``), ``shard`` and
    ``slot`` (place within the shard, from 0).

    Shards are runs of the curve whose row counts differ by one at most; with fewer rows than shards,
    some stay empty. Rows in the same cell are ordered by the dimensions themselves, then by id.
    Repeated rows each get a slot. Nulls come first in every dimension. Further columns are kept.
    """
    placed = docs.withColumn("curve", hilbert_index(quantiles(docs, dimensions), len(dimensions)))
    order = ["curve", *(d for d in dimensions if d != id_col), id_col]
    ranked = numbered(placed.withColumn("_all", F.lit(0)), ["_all"], order)
    shard = F.expr(f"position * {shards} div group_rows")
    first = F.expr(f"(shard * group_rows + {shards - 1}) div {shards}")
    return (ranked.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("position") - first)
            .drop("_all", "position", "group_rows"))


def write_shards(sharded: DataFrame, path: str, files: int = 16) -> None:
    """Write a folder for each shard, its rows in the order of their slots and spread over about
    ``files`` files in all, so that the statistics of each file cover a short run of the curve."""
    (sharded.repartitionByRange(files, "shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
