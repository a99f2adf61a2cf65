"""Language-model scores by a hidden Markov model over words.

1. Words of the training documents are counted; every text ends with an end token.
2. Every word has emission probabilities of its own. Those of the commonest words travel to the
   executors in a table of bounded size; all others stay in a distributed table.
3. Baum-Welch: each task runs the forward and backward recursions over its documents and returns
   expected counts; their sums over all partitions give the next transition and emission
   probabilities. It starts from a model of a small sample and repeats until the likelihood of the
   training texts hardly rises. Rarer words share one symbol meanwhile; the expected counts by word
   and state under the finished model then give each its own probabilities.
4. The scaled forward recursion gives the exact likelihood of each whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgeline.llm.storage import stored
from surgeline.llm.words import as_bytes, word_hashes

STATES = 6
HEAD_WORDS = 1 << 18  # words whose counts and emissions every executor holds
SAMPLE_TOKENS = 500_000  # about as many tokens does the driver learn the first model from
LEAST_RISE = 1e-3  # rise of the log10 likelihood a token below which the training ends
SAMPLE_LEAST_RISE = 2e-4  # the same for the first model, on average over its last five steps
SEGMENT = 64  # tokens that the recursions of the training run over at a time
END = np.array([1], np.uint64)  # the end token; no word hash is 1 but by chance
BY_STATE = [f"state_{k}" for k in range(STATES)]
COUNTED = 4_000_000  # tokens that a counting task holds before it passes sums on


@dataclass
class Vocabulary:
    """Head words, sorted by hash, with their counts and symbols."""
    hashes: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    tokens: int
    words: int

    @property
    def tail(self) -> int:
        """The symbol of all other words."""
        return len(self.hashes)

    @property
    def kinds(self) -> np.ndarray:
        """Words behind each symbol; a word never seen is one of the others."""
        return np.append(np.ones(self.tail), self.words - self.tail + 1)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of ``words`` in the head, and whether they are there."""
        if not len(self.hashes):
            return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return at, self.hashes[at] == words


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def sums() -> pa.RecordBatch:
        words, counts = np.unique(np.concatenate([*held, np.zeros(0, np.uint64)]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts.astype(np.int64))], names=["word", "n"])

    for batch in batches:
        for text in as_bytes(batch.column(0)):
            held += [word_hashes(text), END]
            size += len(held[-2]) + 1
            if size >= COUNTED:
                yield sums()
                held, size = [], 0
    yield sums()


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """The head of the counts (``word``, ``n``) with its symbols."""
    total = counts.agg(F.sum("n").alias("tokens"), F.count("*").alias("words")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(HEAD_WORDS).toArrow()
    hashes, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], n[order], order.astype(np.int32), total["tokens"] or 0, total["words"])


class HiddenMarkov:
    """Start, transition and emission probabilities."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = start, move, emit

    @classmethod
    def initial(cls, symbols: int, states: int = STATES, seed: int = 3) -> HiddenMarkov:
        draw = np.random.default_rng(seed)
        return cls(np.full(states, 1 / states), draw.dirichlet(np.full(states, 5.0), states), draw.dirichlet(np.full(symbols, 1.0), states))

    @classmethod
    def from_counts(cls, counts: np.ndarray, symbols: int, states: int = STATES, kinds: np.ndarray | float = 1.0) -> HiddenMarkov:
        """From expected counts: starts, transitions, then emissions. Every word counts once more,
        dealt to the states by their shares of all tokens; ``kinds``: words behind each symbol."""
        start, move, emit, _ = np.split(counts, np.cumsum([states, states * states, states * symbols]))
        start, move, emit = start + 0.1, move.reshape(states, states) + 0.1, emit.reshape(states, symbols)
        sums = emit.sum(axis=1)
        share = (sums + 1) / (sums.sum() + states)
        mass = sums + share * np.broadcast_to(kinds, symbols).sum()
        model = cls(start / start.sum(), move / move.sum(axis=1, keepdims=True), (emit + share[:, None] * kinds) / mass[:, None])
        model.share = share
        return model

    def expected_counts(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Forward and backward recursions over segments of the sequences. A segment that continues
        a text starts from the long-run mix of states. The last value is the log10 likelihood."""
        states = len(self.start)
        pieces = [(s[k: k + SEGMENT], k == 0) for s in sequences for k in range(0, len(s), SEGMENT)]
        starts, moves, emits = np.zeros(states), np.zeros((states, states)), np.zeros((states, self.emit.shape[1]))
        likelihood = 0.0
        usual = np.linalg.matrix_power(self.move, 64)[0]
        emission = np.ascontiguousarray(self.emit.T).astype(np.float32)
        move = self.move.astype(np.float32)
        pieces.sort(key=lambda p: -len(p[0]))
        for begin in range(0, len(pieces), 4096):
            part = pieces[begin: begin + 4096]
            lengths = np.array([len(p) for p, _ in part])
            grid = np.zeros((lengths[0], len(part)), np.int64)
            grid[np.arange(lengths[0])[:, None] < lengths] = 0
            for column, (piece, _) in enumerate(part):
                grid[: len(piece), column] = piece
            fresh = np.array([f for _, f in part])
            alive = (lengths[None, :] > np.arange(lengths[0])[:, None]).sum(axis=1)
            seen = emission[grid]  # step, sequence, state
            forward = np.zeros_like(seen)
            state = np.where(fresh[:, None], self.start, usual).astype(np.float32)
            for t, n in enumerate(alive):
                state = (state if t == 0 else state[:n] @ move) * seen[t, :n]
                scale = state.sum(axis=1, keepdims=True)
                likelihood += float(np.log10(scale).sum(dtype=np.float64))
                state /= scale
                forward[t, :n] = state
            backward = np.ones((len(part), states), np.float32)
            for t in range(len(alive) - 1, -1, -1):
                n = alive[t]
                weight = forward[t, :n] * backward[:n]
                weight /= weight.sum(axis=1, keepdims=True)
                if t:
                    ahead = seen[t, :n] * backward[:n]
                    before = forward[t - 1, :n]
                    scale = ((before @ move) * ahead).sum(axis=1, keepdims=True)
                    moves += (before / scale).T @ ahead * move
                    backward[:n] = ahead @ move.T / scale
                else:
                    starts += weight[fresh].sum(axis=0)
                forward[t, :n] = weight
            places = (np.arange(lengths[0])[:, None] < lengths)
            for s in range(states):
                emits[s] += np.bincount(grid[places], forward[places, s], emits.shape[1])
        return np.concatenate([starts, moves.ravel(), emits.ravel(), [likelihood]])

    def log10_likelihoods(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Exact log10 probability of each sequence by the scaled forward recursion."""
        out = np.zeros(len(sequences))
        order = sorted(range(len(sequences)), key=lambda k: -len(sequences[k]))
        emission = np.ascontiguousarray(self.emit.T)
        for begin in range(0, len(order), 2048):
            part = order[begin: begin + 2048]
            lengths = np.array([len(sequences[k]) for k in part])
            joined = np.concatenate([sequences[k] for k in part])
            first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
            alive = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right")
            total, state = np.zeros(len(part)), np.tile(self.start, (len(part), 1))
            for t, n in enumerate(alive.tolist()):
                state = (state if t == 0 else state[:n] @ self.move) * emission[joined[first[:n] + t]]
                scale = state.sum(axis=1)
                total[:n] += np.log10(scale)
                state /= scale[:, None]
            out[part] = total
        return out


def _packed(symbols: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on: the high bytes are mostly 0 and compress well."""
    return symbols.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<i4").ravel()


def _symbols(batch: pa.RecordBatch, name: str) -> list[np.ndarray]:
    return [_unpacked(x) for x in batch.column(batch.schema.get_field_index(name)).to_pylist()]


def _encoder(vocabulary):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, row = vocabulary.value, TaskContext.get().partitionId() << 40
        logs = np.log10(v.counts + 1.0)
        for batch in batches:
            columns = [[] for _ in range(5)]
            for text in as_bytes(batch.column(2)):
                words = np.concatenate([word_hashes(text), END])
                at, known = v.find(words)
                found = at[known]
                symbols = np.full(len(words), v.tail, np.int32)
                if len(found):
                    symbols[known] = v.symbols[found]
                for column, value in zip(columns, (len(words), len(found), logs[found].sum(), _packed(symbols), words[~known].view(np.int64))):
                    column.append(value)
            rows = pa.array(np.arange(row, row + batch.num_rows))
            row += batch.num_rows
            ends = np.concatenate(([0], np.cumsum([len(x) for x in columns[4]]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows, batch.column(0), batch.column(1), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.float64()), pa.array(columns[3], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*columns[4], np.zeros(0, np.int64)])))],
                names=["row", "doc_id", "held_out", "n_tokens", "head_known", "head_log", "symbols", "tail"])
    return encode


def _first_model(training: DataFrame, vocabulary: Vocabulary) -> HiddenMarkov:
    """A model of a sample of the training texts, from a random start."""
    symbols, texts, size = vocabulary.tail + 1, [], 0
    part = max(1, vocabulary.tokens // SAMPLE_TOKENS)
    rows = training.where(F.pmod(F.xxhash64("row"), F.lit(part)) == 0).select("symbols")
    for row in rows.toLocalIterator():
        texts.append(_unpacked(row["symbols"])[: SAMPLE_TOKENS // 10])
        size += len(texts[-1])
        if size >= 2 * SAMPLE_TOKENS:
            break
    model, reached = HiddenMarkov.initial(symbols), []
    while size and (len(reached) < 6 or reached[-1] - reached[-6] > 5 * SAMPLE_LEAST_RISE * size):
        counts = model.expected_counts(texts)
        reached.append(counts[-1])
        model = HiddenMarkov.from_counts(counts, symbols, kinds=vocabulary.kinds)
    return model


def _baum_welch(training: DataFrame, vocabulary: Vocabulary) -> HiddenMarkov:
    symbols, last = vocabulary.tail + 1, -np.inf
    model = _first_model(training, vocabulary)
    fixed = 1 + STATES  # rows of starts and transitions, in front of those of the symbols
    while True:
        shared = training.sparkSession.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(STATES * (fixed + symbols) + 1)
            for batch in batches:
                counts += shared.value.expected_counts(_symbols(batch, "symbols"))
            rows = np.concatenate([counts[: STATES * fixed].reshape(fixed, STATES), counts[STATES * fixed: -1].reshape(STATES, symbols).T,
                                   np.full((1, STATES), counts[-1])])
            cells = np.flatnonzero(rows.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), *(pa.array(rows[cells, k].astype(np.float32)) for k in range(STATES))],
                                             names=["cell", *BY_STATE])

        sums = (training.select("symbols").mapInArrow(expect, "cell int, " + ", ".join(f"{c} float" for c in BY_STATE))
                .groupBy("cell").agg(*(F.sum(c).alias(c) for c in BY_STATE)).toArrow())
        rows = np.zeros((fixed + symbols + 1, STATES))
        rows[sums["cell"].to_numpy()] = np.stack([sums[c].to_numpy() for c in BY_STATE], axis=1)
        counts = np.concatenate([rows[:fixed].ravel(), rows[fixed:-1].T.ravel(), rows[-1, :1]])
        model = HiddenMarkov.from_counts(counts, symbols, kinds=vocabulary.kinds)
        shared.unpersist()
        if counts[-1] - last <= LEAST_RISE * vocabulary.tokens:
            return model
        last = counts[-1]


def _rare_words(training: DataFrame, model: HiddenMarkov, tail: int) -> DataFrame:
    """Count and expected emissions by state of every training word outside the head."""
    shared = training.sparkSession.sparkContext.broadcast(model)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            texts = _symbols(batch, "symbols")
            words, codes, n = np.unique(batch.column(1).flatten().to_numpy(), return_inverse=True, return_counts=True)
            joined = np.concatenate([*texts, np.zeros(0, np.int32)])
            joined[joined == tail] = tail + codes  # a symbol for each rare word of the batch
            own = HiddenMarkov(m.start, m.move, np.concatenate([m.emit[:, :tail], np.repeat(m.emit[:, tail:], len(words), axis=1)], axis=1))
            counts = own.expected_counts(np.split(joined, np.cumsum([len(t) for t in texts])[:-1])) if len(words) else np.zeros(1)
            by_state = counts[STATES * (1 + STATES): -1].reshape(STATES, -1)[:, tail:]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.int64()), pa.array(n, pa.int64()), *(pa.array(c.astype(np.float32)) for c in by_state)],
                                             names=["word", "n", *BY_STATE])

    return (training.where(F.size("tail") > 0).select("symbols", "tail")
            .mapInArrow(expect, "word long, n long, " + ", ".join(f"{c} float" for c in BY_STATE))
            .groupBy("word").agg(F.sum("n").alias("n"), *(F.sum(c).cast("float").alias(c) for c in BY_STATE)))


def tail_emissions(words: DataFrame, model: HiddenMarkov, kinds: float) -> tuple[DataFrame, np.ndarray]:
    """Emission probabilities of the rare ``words``, and those of a word never seen. They deal out what the
    model's last symbol has, so that with all other symbols they sum to 1 in every state. ``kinds``: number of
    rare words and the unseen one."""
    total = np.array([value or 0.0 for value in words.agg(*(F.sum(F.col(c).cast("double")) for c in BY_STATE)).first()])
    scale = model.emit[:, -1] / (total + model.share * kinds)
    return words.select("word", "n", *(((F.col(c) + float(model.share[k])) * float(scale[k])).cast("float").alias(c)
                                       for k, c in enumerate(BY_STATE))), model.share * scale


def language_model_scores(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on the documents for which ``held_out`` is false and score all of them.

    Tokens are the words between ASCII white space, A-Z taken as a-z, then one end token. Returns
    one row per row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that
    occur in training), ``train_tokens``, ``base_score`` (log10 probability by single-word counts
    plus one) and ``score`` (log10 probability of the text by the hidden Markov model). A null text
    counts as empty and has only its end token. Repeated rows count and are scored each; other
    columns are ignored. Without training documents every word is equally unknown.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), held_out.alias("held_out"), F.col(text_col).alias("text"))
    counts = stored(texts.where(~F.col("held_out")).select("text").mapInArrow(_count, "word long, n long")
                    .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    vocabulary = build_vocabulary(counts)
    context = docs.sparkSession.sparkContext
    encoded = stored(texts.mapInArrow(_encoder(context.broadcast(vocabulary)),
                                      "row long, doc_id long, held_out boolean, n_tokens long, head_known long, head_log double, "
                                      "symbols binary, tail array<long>"), "encoded-texts")
    training, tail = encoded.where(~F.col("held_out")), vocabulary.tail
    model = _baum_welch(training, vocabulary)
    words, unseen = tail_emissions(stored(_rare_words(training, model, tail), "rare-words"), model, float(vocabulary.kinds[tail]))
    rare = (encoded.select("row", F.posexplode("tail").alias("place", "word")).join(words, "word")
            .groupBy("row").agg(F.count("*").alias("tail_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("tail_log"),
                                F.collect_list(F.struct("place", *BY_STATE)).alias("rare")))
    model.emit[:, tail] = unseen  # from here on the symbol of words never seen
    shared = context.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            likelihood = np.zeros(0)
            if batch.num_rows:
                texts = _symbols(batch, "symbols")
                found = batch.column(batch.schema.get_field_index("rare"))
                ends = np.cumsum(found.value_lengths().fill_null(0).to_numpy())
                places, *by_state = (c.to_numpy() for c in found.flatten().flatten())
                for text, begin, end in zip(texts, [0, *ends[:-1]], ends):
                    if end > begin:
                        text[np.flatnonzero(text == tail)[places[begin:end]]] = np.arange(tail + 1 + begin, tail + 1 + end)
                likelihood = HiddenMarkov(m.start, m.move, np.concatenate([m.emit, np.stack(by_state)], axis=1)).log10_likelihoods(texts)
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in range(7)), pa.array(likelihood)],
                                             names=["doc_id", "held_out", "n_tokens", "head_known", "head_log", "tail_known", "tail_log", "score"])

    scored = (encoded.drop("tail").join(rare, "row", "left")
              .select("doc_id", "held_out", "n_tokens", "head_known", "head_log", "tail_known", "tail_log", "symbols", "rare")
              .mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, head_known long, head_log double, tail_known long, "
                                 "tail_log double, score double"))
    each = float(np.log10(vocabulary.tokens + vocabulary.words + 1.0))
    return scored.select(
        "doc_id", "held_out", "n_tokens", (F.col("head_known") + F.coalesce("tail_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("head_log") + F.coalesce("tail_log", F.lit(0.0)) - F.col("n_tokens") * each).alias("base_score"), "score")
