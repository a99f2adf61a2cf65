"""Text quality by a byte-level convolutional network in numpy.

Filters three bytes wide run over every byte of a document. Beside the bytes they see one more
channel: whether the four bytes at a place occurred already shortly before, which marks repetition.
Filter outputs are averaged over chunks of 128 bytes that overlap by half and cover the whole
document; the maximum of each filter over all chunks is combined into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgeline.llm.labelled import labelled_sample
from surgeline.llm.words import as_bytes

FILTERS, WIDTH = 16, 3
HALF = 64  # bytes; two halves make a chunk
PIECE_HALVES = 2048  # halves of a long text that are held at a time
REPEAT_WITHIN = 64  # bytes between repeats that count as repetition


def repeats(data: np.ndarray) -> np.ndarray:
    """1 where the four bytes that start here also started at most ``REPEAT_WITHIN`` bytes before."""
    out = np.zeros(len(data), np.float32)
    if len(data) > 4:
        codes = data[:-3].astype(np.uint32) | data[1:-2].astype(np.uint32) << 8 | data[2:-1].astype(np.uint32) << 16 | data[3:].astype(np.uint32) << 24
        codes = (codes * np.uint32(2654435761) >> np.uint32(16)).astype(np.uint16)
        order = np.argsort(codes, kind="stable")
        near = (codes[order[1:]] == codes[order[:-1]]) & (order[1:] - order[:-1] <= REPEAT_WITHIN)
        out[order[1:][near]] = 1
    return out


class ByteConvNet:
    """``taps``: weight of each byte at each filter place; ``repeat``: of the repetition channel."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.parameters = {
            "taps": draw.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), "repeat": draw.normal(0, 0.5, FILTERS).astype(np.float32),
            "shift": np.zeros(FILTERS, np.float32), "combine": draw.normal(0, 0.5, FILTERS).astype(np.float32), "bias": np.zeros(1, np.float32)}

    def _pieces(self, text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Bytes and repetition channel of pieces that overlap by half a chunk; zeros fill up the end."""
        halves = max(2, -(-len(text) // HALF))
        for start in range(0, halves - 1, PIECE_HALVES - 1):
            size = min(PIECE_HALVES, halves - start) * HALF
            data = np.frombuffer(text, np.uint8)[start * HALF: start * HALF + size + WIDTH - 1]
            data = np.concatenate([data, np.zeros(size + WIDTH - 1 - len(data), np.uint8)])
            yield data, repeats(data)[:size]

    def _active(self, data: np.ndarray, repeated: np.ndarray) -> np.ndarray:
        p = self.parameters
        out = repeated[:, None] * p["repeat"] + p["shift"]
        for k in range(WIDTH):
            out += p["taps"][k].take(data[k: k + len(repeated)], axis=0)
        return np.maximum(out, 0, out=out)

    def pooled(self, text: bytes) -> np.ndarray:
        """The maximum over all chunks of every filter's mean."""
        best = np.zeros(FILTERS, np.float32)
        for data, repeated in self._pieces(text):
            halves = self._active(data, repeated).reshape(-1, HALF, FILTERS).sum(axis=1)
            np.maximum(best, (halves[1:] + halves[:-1]).max(axis=0), out=best)
        return best / (2 * HALF)

    def score(self, text: bytes) -> float:
        z = float(self.pooled(text) @ self.parameters["combine"] + self.parameters["bias"][0])
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def _gradient(self, pieces: list[tuple[np.ndarray, np.ndarray]], label: float, sums: dict[str, np.ndarray]) -> None:
        p, filters = self.parameters, np.arange(FILTERS)
        pooled = np.full(FILTERS, -1, np.float32)
        # The bytes, repetition channel and outputs of each filter's best chunk in the whole text.
        best = np.zeros((2 * HALF + WIDTH - 1, FILTERS), np.int64)
        best_repeated, best_active = np.zeros((2, 2 * HALF, FILTERS), np.float32)
        for data, repeated in pieces:
            active = self._active(data, repeated)
            halves = active.reshape(-1, HALF, FILTERS).sum(axis=1)
            chunks = (halves[1:] + halves[:-1]) / (2 * HALF)
            at = chunks.argmax(axis=0)
            found = chunks[at, filters]
            place = at * HALF + np.arange(2 * HALF + WIDTH - 1)[:, None]
            inside = place[:2 * HALF]
            better = found > pooled
            pooled = np.where(better, found, pooled)
            best = np.where(better, data[place], best)
            best_repeated = np.where(better, repeated[inside], best_repeated)
            best_active = np.where(better, active[inside, filters], best_active)
        error = 1 / (1 + np.exp(-np.clip(pooled @ p["combine"] + p["bias"][0], -30, 30))) - label
        sums["combine"] += error * pooled
        sums["bias"] += error
        back = (best_active > 0) * (error * p["combine"] / (2 * HALF))
        sums["shift"] += back.sum(axis=0)
        sums["repeat"] += (back * best_repeated).sum(axis=0)
        for k in range(WIDTH):
            cell = best[k: k + 2 * HALF] * FILTERS + filters
            sums["taps"][k] += np.bincount(cell.ravel(), back.ravel(), 256 * FILTERS).reshape(256, FILTERS)

    def fit(self, texts: list[bytes], labels: list[int], epochs: int = 10, batch: int = 32, rate: float = 0.02, seed: int = 0) -> ByteConvNet:
        """Train with Adam on whole texts; both labels weigh the same."""
        draw = np.random.default_rng(seed)
        inputs = [[(data, repeated.astype(bool)) for data, repeated in self._pieces(t)] for t in texts]
        share = min(0.95, max(0.05, float(np.mean(labels)))) if labels else 0.5
        first, second = ({k: np.zeros_like(v, np.float64) for k, v in self.parameters.items()} for _ in range(2))
        step = 0
        for epoch in range(epochs):
            order = draw.permutation(len(inputs))
            for start in range(0, len(order), batch):
                sums = {k: np.zeros_like(v, np.float64) for k, v in self.parameters.items()}
                weights = 0.0
                for weight, rows in ((0.5 / share, [i for i in order[start: start + batch] if labels[i]]),
                                     (0.5 / (1 - share), [i for i in order[start: start + batch] if not labels[i]])):
                    part = {k: np.zeros_like(v, np.float64) for k, v in self.parameters.items()}
                    for i in rows:
                        self._gradient(inputs[i], labels[i], part)
                    weights += weight * len(rows)
                    for k in sums:
                        sums[k] += weight * part[k]
                step += 1
                for k, value in self.parameters.items():
                    g = sums[k] / max(weights, 1e-9) + 1e-5 * value
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.01 * (g * g - second[k])
                    value -= (rate * (1 - epoch / epochs) * (first[k] / (1 - 0.9 ** step))
                              / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
        return self


def train_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_rows: int = 1500) -> ByteConvNet:
    """Fit on at most ``max_rows`` labelled documents for which ``learn_from`` holds."""
    return ByteConvNet().fit(*labelled_sample(docs, labels, learn_from, id_col, text_col, label_col, max_rows))


def quality_scores(docs: DataFrame, model: ByteConvNet, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text. Returns one row per row of ``docs``: ``doc_id`` and ``score``, the
    probability that the text is good. Null and empty texts are scored as a chunk of zero bytes.
    Repeated rows are scored each; other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [float(shared.value.score(text)) for text in as_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(score, "doc_id long, score double")
