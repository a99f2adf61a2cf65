"""Toxicity by weak supervision.

Many cheap voters look at a document: lexicons of words and word beginnings, and patterns such as
shouting. A generative label model estimates, by expectation-maximisation, how accurate each voter
is and how strongly voters repeat each other, and turns the votes into a probability. A linear
classifier over words and word beginnings is then trained on these probabilities, so it also knows
expressions that no voter has.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgeline.llm.labelled import labelled_sample
from surgeline.llm.words import PUNCTUATION_TABLE, as_bytes, word_and_prefix_hashes, word_hashes

PREFIXES = (4, 5, 6, 7, 8)  # bytes
FEATURE_BITS = 20
#: Common insults in English, the starting lexicon.
INSULTS = ["clown", "disgusting", "dumb", "fool", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "ugly", "vermin", "worthless"]
PATTERNS = [re.compile(p) for p in (rb"[!?]{3,}", rb"\b[A-Z]{4,} [A-Z]{4,} [A-Z]{4,}", rb"(?i)\byou(?: are|'re) (?:an?|so)\b", rb"(?i)\b(?:shut up|go away|get lost)\b")]
FEATURE_SUPPORT, FEATURE_ODDS = 6, 3.0  # documents with an expression, and how much commoner it is in toxic ones
ANNOTATION_ACCURACY = 0.99
LEXICON_SUPPORT = 4  # labelled toxic documents in which a mined expression must occur


def features(text: bytes, useful: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers, their weights and their kinds (0: word, else which prefix length);
    ``useful`` marks the numbers to keep."""
    hashes = word_and_prefix_hashes(text, PREFIXES, PUNCTUATION_TABLE)
    numbers = (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    kinds, columns = np.nonzero(hashes if useful is None else useful[numbers] & (hashes != 0))
    numbers, first, counts = np.unique(numbers[kinds, columns], return_index=True, return_counts=True)
    return numbers, np.log1p(counts).astype(np.float32), kinds[first]


class LabelModel:
    """Generative model of votes (+1 toxic, -1 clean, 0 abstains): accuracies of the voters, and
    the correlations of their errors, by which repeated opinions are discounted. Annotations
    (+1, -1, or 0 for none) anchor it: they are right up to ``ANNOTATION_ACCURACY``, and all
    voters together can soften but not overturn one."""

    def fit(self, votes: np.ndarray, annotations: np.ndarray, prior: float = 0.1, rounds: int = 30) -> LabelModel:
        n, width = votes.shape
        self.accuracy, self.discount, self.prior = np.full(width, 0.8), np.ones(width), prior
        cast = votes != 0
        for _ in range(rounds if n else 0):
            truth = self.posterior(votes, annotations)
            right = np.where(votes > 0, truth[:, None], 1 - truth[:, None]) * cast
            self.accuracy = np.clip((right.sum(axis=0) + 4) / (cast.sum(axis=0) + 5), 0.5, 0.99)
            self.prior = float(np.clip(truth.mean(), 0.01, 0.99))
            errors = np.where(cast, right - self.accuracy, 0)
            scale = np.sqrt((errors ** 2).sum(axis=0)) + 1e-9
            self.correlation = (errors.T @ errors) / scale / scale[:, None]
            self.discount = 1 / np.maximum(1, np.maximum(self.correlation, 0).sum(axis=0))
        return self

    def posterior(self, votes: np.ndarray, annotations: np.ndarray) -> np.ndarray:
        odds = np.log(self.prior / (1 - self.prior)) + votes @ (np.log(self.accuracy / (1 - self.accuracy)) * self.discount)
        trust = np.log(ANNOTATION_ACCURACY / (1 - ANNOTATION_ACCURACY))
        odds = np.where(annotations == 0, odds, annotations * trust + np.clip(odds, -trust / 2, trust / 2))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


class ToxicityClassifier:
    """A linear classifier over word and word-beginning features."""

    def __init__(self):
        self.weights, self.bias = np.zeros(1 << FEATURE_BITS, np.float32), 0.0
        self.useful = np.zeros(1 << FEATURE_BITS, bool)

    def score(self, text: bytes) -> float:
        numbers, values, _ = features(text, self.useful)
        return float(1 / (1 + np.exp(-np.clip(self.weights[numbers] @ values + self.bias, -30, 30))))

    def fit(self, texts: list[bytes], labels: list[int], epochs: int = 15, rate: float = 0.3, seed: int = 0) -> ToxicityClassifier:
        """Mine lexicons from labelled texts, let all voters vote, and learn the label model's
        probabilities."""
        rows = [features(t) for t in texts]
        votes = self._votes(texts, rows, np.array(labels, np.int64))
        annotations = np.where(np.array(labels, np.int64) == 1, 1, -1)
        self.label_model = LabelModel().fit(votes, annotations)
        truth = self.label_model.posterior(votes, annotations)
        seen, toxic = (np.zeros(len(self.weights)) for _ in range(2))
        for (numbers, _, _), p in zip(rows, truth):
            seen[numbers] += 1
            toxic[numbers] += p
        odds = (toxic + 0.5) / (truth.sum() + 1) / ((seen - toxic + 0.5) / (len(rows) - truth.sum() + 1))
        self.useful = (seen >= FEATURE_SUPPORT) & (odds > FEATURE_ODDS)
        rows = [(n[self.useful[n]], v[self.useful[n]]) for n, v, _ in rows]
        draw = np.random.default_rng(seed)
        squares = np.full(len(self.weights), 1e-2, np.float32)
        square = 1e-2
        for _ in range(epochs):
            for i in draw.permutation(len(rows)):
                numbers, values = rows[i]
                error = 1 / (1 + np.exp(-np.clip(self.weights[numbers] @ values + self.bias, -30, 30))) - truth[i]
                error *= 1 + 3 * truth[i]  # toxic documents are few, so they weigh more
                step = error * values + 1e-5 * self.weights[numbers]
                squares[numbers] += step * step
                self.weights[numbers] -= rate * step / np.sqrt(squares[numbers])
                square += error * error
                self.bias -= rate * error / np.sqrt(square)
        return self

    def _votes(self, texts: list[bytes], rows: list[tuple], labels: np.ndarray) -> np.ndarray:
        toxic, clean, kind_of = (np.zeros(1 << FEATURE_BITS, np.int32) for _ in range(3))
        for (numbers, _, kinds), label in zip(rows, labels):
            (toxic if label else clean)[numbers] += 1
            kind_of[numbers] = kinds
        odds = (toxic + 0.5) / (labels.sum() + 1) / ((clean + 0.5) / (len(labels) - labels.sum() + 1))
        mined = (toxic >= LEXICON_SUPPORT) & (odds > 8)
        seeds = (word_hashes(" ".join(INSULTS).encode()) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        votes = []
        for text, (numbers, _, _) in zip(texts, rows):
            hits = numbers[mined[numbers]]
            by_kind = np.bincount(kind_of[hits], minlength=1 + len(PREFIXES))
            votes.append([*np.where(by_kind > 1, 1, np.where(by_kind == 0, -1, 0)), 1 if np.isin(numbers, seeds).any() else 0,
                          *(1 if p.search(text) else 0 for p in PATTERNS)])
        return np.array(votes, np.int64).reshape(len(texts), len(PREFIXES) + 2 + len(PATTERNS))


def train_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", max_rows: int = 4000) -> ToxicityClassifier:
    """Fit on at most ``max_rows`` labelled documents for which ``learn_from`` holds."""
    return ToxicityClassifier().fit(*labelled_sample(docs, labels, learn_from, id_col, text_col, label_col, max_rows))


def toxicity_scores(docs: DataFrame, model: ToxicityClassifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text. Returns one row per row of ``docs``: ``doc_id`` and ``score``, the
    probability that the text is toxic. Null and empty texts get the score of a text without any
    known expression. Repeated rows are scored each; other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(text) for text in as_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(score, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityClassifier, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([shared.value.score(text) < threshold for text in as_bytes(batch.column(place))], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
