"""Near-duplicate documents by HyperMinHash signatures.

1. Every text becomes the set of its five-word shingles (64-bit hashes). Documents with the same
   set form one class, and only the smallest id of a class goes on.
2. For each class, minimum hashes are kept as HyperMinHash registers: the number of leading zeros
   and the next ten bits, 16 bits in all. Six registers make one band. The lower the similarity
   asked for, the more bands there are (21 for 0.85, 33 for 0.8), so that two sets which just
   reach it share a band with a probability above 0.9999.
3. Classes that share a band are linked to the smallest id of that band's bucket, never to each
   other, so a bucket of n classes gives n links. The components of these links are the
   neighbourhoods in which all similar pairs lie.
4. Inside a neighbourhood, the share of equal registers, corrected for accidental collisions,
   estimates the similarity of two classes; likely pairs are confirmed on the full sets. A large
   neighbourhood is cut into blocks, and each pair of blocks is one piece of work, so no task
   holds more than two blocks. Only links that join separate groups leave the task.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgeline.llm.components import connected_components
from surgeline.llm.storage import stored
from surgeline.llm.words import as_bytes, run_hashes, word_hashes

SHINGLE_WORDS = 5
BAND_ROWS = 6
MISSED_SHARE = 5e-5  # of the pairs that just reach the similarity asked for
MANTISSA_BITS = 10
#: Classes in one block of a neighbourhood of n classes: twice the root of n, within these bounds.
BLOCK_CLASSES = (128, 2048)
ESTIMATE_MARGIN = 5.0  # standard errors by which an estimate may fall short before a pair is skipped


def band_count(percent: int) -> int:
    """Bands by which all but ``MISSED_SHARE`` of the pairs with ``percent`` % similarity meet."""
    agree = min(max(percent, 1) / 100, 0.999) ** BAND_ROWS
    return math.ceil(math.log(MISSED_SHARE) / math.log1p(-agree))


@functools.lru_cache(maxsize=8)
def _odd_numbers(seed: int, *shape: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 63, shape, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of the five-word runs of ``text``."""
    return np.unique(run_hashes(word_hashes(text), SHINGLE_WORDS))


def registers(items: np.ndarray, bands: int) -> np.ndarray:
    """HyperMinHash registers of a non-empty set: leading zeros, then mantissa bits, of each minimum."""
    multipliers = _odd_numbers(7, bands * BAND_ROWS)
    low = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(items), 2048):
        np.minimum(low, (items[start: start + 2048, None] * multipliers).min(axis=0), out=low)
    mantissa, exponent = np.frexp(low.astype(np.float64) + 1)
    return ((np.clip(64 - exponent, 0, 63) << MANTISSA_BITS)
            | np.minimum(((mantissa - 0.5) * (2 << MANTISSA_BITS)).astype(np.int64), (1 << MANTISSA_BITS) - 1)).astype(np.uint16)


def band_keys(signature: np.ndarray) -> np.ndarray:
    rows = signature.reshape(-1, BAND_ROWS).astype(np.uint64) + np.uint64(1)
    salt = _odd_numbers(8, len(rows), BAND_ROWS + 1)
    mixed = (rows * salt[:, :BAND_ROWS]).sum(axis=1, dtype=np.uint64) * salt[:, BAND_ROWS]
    mixed ^= mixed >> np.uint64(31)
    return (mixed * np.uint64(0x9E3779B97F4A7C15) + salt[:, 0]).view(np.int64)


@functools.lru_cache(maxsize=4096)
def _accidental(n_step: int, m_step: int) -> float:
    """Probability that one register of two sets without common elements agrees, for sizes given
    in quarter powers of two."""
    parts = 16
    edges = (2.0 ** -np.arange(1, 50))[:, None] * (1 + np.arange(parts + 1) / parts)
    share = [np.exp(-edges[:, :-1] * 2.0 ** (s / 4)) - np.exp(-edges[:, 1:] * 2.0 ** (s / 4)) for s in (n_step, m_step)]
    return float((share[0] * share[1]).sum() * parts / (1 << MANTISSA_BITS))


def estimated_similarity(equal: np.ndarray, n: int, m: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers, corrected for accidental collisions."""
    steps = np.round(4 * np.log2(m)).astype(int)
    chance = np.array([_accidental(round(4 * np.log2(n)), s) for s in steps.tolist()])
    return (equal - chance) / (1 - chance)


def _features(bands: int):
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys = [], [], []
            for text in as_bytes(batch.column(1)):
                items = shingles(text)
                sizes.append(len(items))
                digests.append(hashlib.blake2b(items.tobytes(), digest_size=16).digest() if len(items) else None)
                keys.append(band_keys(registers(items, bands)) if len(items) else np.zeros(0, np.int64))
            offsets = np.concatenate(([0], np.cumsum([len(k) for k in keys]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys or [np.zeros(0, np.int64)])))],
                names=["id", "n_shingles", "digest", "bands"])
    return features


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle sets of (id, text, area, block, blocks) rows, one row for each pair of blocks."""
    for batch in batches:
        for row in range(batch.num_rows):
            one = batch.slice(row, 1)
            items = shingles(as_bytes(one.column(1))[0])
            area, block, blocks = (one.column(k)[0].as_py() for k in (2, 3, 4))
            pairs = [(min(block, other), max(block, other)) for other in range(blocks)]
            for start in range(0, len(pairs), 64):
                part = pairs[start: start + 64]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([one.column(0)[0].as_py()] * len(part), pa.int64()), pa.array([items.tobytes()] * len(part), pa.binary()),
                     pa.array([area] * len(part), pa.int64()), pa.array([p[0] for p in part], pa.int32()),
                     pa.array([p[1] for p in part], pa.int32()), pa.array([block] * len(part), pa.int32())],
                    names=["id", "items", "area", "left", "right", "block"])


def similar_links(ids: np.ndarray, sets: list[np.ndarray], blocks: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all ids whose sets reach ``percent`` % similarity, leaving out links
    inside an already connected group. With two different blocks, only pairs across them count."""
    n = len(ids)
    group = np.arange(n)
    sizes = np.array([len(s) for s in sets])
    signatures = np.stack([registers(s, band_count(percent)) for s in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    codes = [codes[bounds[k]: bounds[k + 1]] for k in range(n)]
    marked = np.zeros(len(values), bool)
    across = blocks.min() != blocks.max()
    floor = percent / 100 - ESTIMATE_MARGIN * np.sqrt(percent / 100 * (1 - percent / 100) / signatures.shape[1])
    links = []
    for i in range(n - 1):
        near = np.flatnonzero((group[i + 1:] != group[i]) & (100 * np.minimum(sizes[i + 1:], sizes[i]) >= percent * np.maximum(sizes[i + 1:], sizes[i]))) + i + 1
        if across:
            near = near[blocks[near] != blocks[i]]
        if len(near):
            equal = (signatures[near] == signatures[i]).mean(axis=1)
            near = near[estimated_similarity(equal, sizes[i], sizes[near]) >= floor]
        if not len(near):
            continue
        marked[codes[i]] = True
        common = np.add.reduceat(marked[np.concatenate([codes[j] for j in near])].astype(np.int64),
                                 np.concatenate(([0], np.cumsum(sizes[near])[:-1])))
        marked[codes[i]] = False
        for j in near[100 * common >= percent * (sizes[near] + sizes[i] - common)]:
            if group[j] != group[i]:
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def _link_group(percent: int):
    def link(key: tuple, table: pa.Table) -> pa.Table:
        order = np.argsort(table["id"].to_numpy())
        table = table.take(pa.array(order))
        sets = [np.frombuffer(x, np.uint64) for x in table["items"].to_pylist()]
        found = similar_links(table["id"].to_numpy(), sets, table["block"].to_numpy(), percent) if len(sets) > 1 else []
        return pa.table({"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64())})
    return link


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """Group documents whose five-word shingle sets reach ``percent`` % Jaccard similarity.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id`` (smallest id reachable over links, itself included) and ``kept``
    (``doc_id = component_id``). Words are separated by ASCII white space and A-Z counts as a-z.
    A text with fewer than five words is one shingle; a null or blank text has none and is linked
    with nothing. Rows that repeat an id count as one document each, and each keeps that id; a row
    without an id gets no component and is kept. Ids are integers. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    features = stored(texts.mapInArrow(_features(band_count(percent)), "id long, n_shingles long, digest binary, bands array<long>"), "near-features")
    classes = stored(features.where("digest IS NOT NULL AND id IS NOT NULL").groupBy("digest")
                     .agg(F.min("id").alias("class_id")), "near-classes")
    members = stored(features.select("id", "n_shingles", "digest").join(classes, "digest", "left"), "near-members")

    heads = stored(features.join(members.where("id = class_id").select("id"), "id", "left_semi")
                   .select("id", F.explode("bands").alias("band")), "near-bands")
    buckets = stored(heads.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high"), "near-buckets")
    areas = connected_components(heads.join(buckets, "band").select(F.col("id").alias("a"), F.col("low").alias("b")))
    links = _confirmed_links(texts, areas, percent)
    groups = connected_components(links)

    joined = members.join(groups, members["class_id"] == groups["node"], "left")
    component = F.coalesce("component", "class_id", "id")
    return joined.select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def _confirmed_links(texts: DataFrame, areas: DataFrame, percent: int) -> DataFrame:
    """Links between classes of one neighbourhood that hold on the full sets."""
    sizes = stored(areas.groupBy("component").agg(F.count("*").alias("others")), "near-areas")
    placed = (areas.unionByName(sizes.select(F.col("component").alias("node"), "component"))
              .join(sizes, "component")
              .withColumn("classes", F.col("others") + 1)
              .withColumn("blocks", F.ceil(F.col("classes") / F.least(F.lit(BLOCK_CLASSES[1]), F.greatest(
                  F.lit(BLOCK_CLASSES[0]), 2 * F.sqrt("classes")))).cast("int"))
              .select(F.col("node").alias("id"), F.col("component").alias("area"),
                      F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"), "blocks"))
    rows = (texts.join(placed, "id").select("id", "text", "area", "block", "blocks")
            .mapInArrow(_sets, "id long, items binary, area long, left int, right int, block int"))
    return rows.groupBy("area", "left", "right").applyInArrow(_link_group(percent), "a long, b long")
