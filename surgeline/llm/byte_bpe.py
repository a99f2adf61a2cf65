"""Byte-level BPE encoding and decoding with a transducer of frequent words.

A text is cut into words that keep their leading white space; the tokenizer's own split pattern
never joins across these cuts. The words that occur most often in the corpus are encoded once and
compiled, with their ids, into a minimal acyclic transducer that every executor memory-maps. All
other words are merged exactly, pair by pair in order of rank, many words at a time.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
import struct
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.llm.byte_pieces import ByteVocabulary, read_vocabulary
from surgeline.llm.storage import shared_path
from surgeline.llm.transducer import Transducer, compile_transducer

#: The split pattern of byte-level BPE vocabularies: contractions, letters, digits, other, white space.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
WHITE_RUN = re.compile(r"\s[ \n]")
SPACED_WORD = regex.compile(r"\s*\S+|\s+")
LEXICON_WORDS = 65_536
COUNTED_WORDS = 200_000  # words that a task counts at a time; rarer ones give way (lossy counting)
CACHED_WORDS = 1_000_000  # words whose ids a worker remembers; then it forgets the later half
LONG_PIECE = 64  # bytes from which a piece is merged by itself
ROWS = 500  # texts whose words are merged together


def cut_words(text: str) -> list[str]:
    """Words with their leading white space; joined they give the text. A cut never falls inside a
    run of white space, so each word has the same ids wherever it stands."""
    if "\0" in text or WHITE_RUN.search(text):
        return SPACED_WORD.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


class ByteBpe(dict):
    """Encodes and decodes texts. As a dictionary it maps the words met so far to their ids, as
    32-bit little-endian bytes."""

    def __init__(self, vocabulary: ByteVocabulary, lexicon: Transducer | None = None):
        self.pieces, self.ranks, self.results = vocabulary.pieces, vocabulary.ranks, vocabulary.results
        self.special = {word: struct.pack("<I", i) for word, i in vocabulary.special.items()}
        super().__init__(self.special)
        self.lexicon = lexicon
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.single = np.zeros(256, np.int64)
        for i, piece in self.pieces.items():
            if len(piece) == 1:
                self.single[piece[0]] = i
        pairs = np.array([*self.ranks], np.int64).reshape(-1, 2)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.pair_ranks = np.append(np.array([*self.ranks.values()], np.int32)[order], len(self.results)).astype(np.int32)
        self.merged_ids = np.array(self.results, np.int64)

    def learn(self, words: Iterable[str]) -> None:
        """Find the ids of ``words``: those of the lexicon there, all others by merging."""
        words = [*words]
        known = self.lexicon.get_all([w.encode() for w in words]) if self.lexicon else [None] * len(words)
        self.update((w, ids) for w, ids in zip(words, known) if ids is not None)
        cut = {w: PATTERN.findall(w) for w, ids in zip(words, known) if ids is None}
        merged = self.merge({piece for pieces in cut.values() for piece in pieces})
        self.update((w, b"".join(map(merged.__getitem__, pieces))) for w, pieces in cut.items())

    def merge(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """Ids of every piece: its bytes are merged pairwise, lowest rank first, leftmost first among
        equals. Pieces of similar length are merged together."""
        by_size: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            data = piece.encode()
            by_size.setdefault(min(len(data), LONG_PIECE).bit_length(), []).append((piece, data))
        merged = {p: np.array(self._merge_long(self.single[[*data]].tolist()), "<u4").tobytes()
                  for p, data in by_size.pop(LONG_PIECE.bit_length(), [])}
        for group in by_size.values():
            merged.update(zip([p for p, _ in group], self._merge_short([data for _, data in group])))
        return merged

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of ids; the number of merges where there is none."""
        keys = left << 32 | right
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], np.int32(len(self.results)))

    def _merge_short(self, pieces: list[bytes]) -> list[bytes]:
        """One row of ids for each piece, -1 behind its end; every round merges one pair in each row."""
        lengths = np.array([*map(len, pieces)])
        columns = np.arange(lengths.max() + 1)
        ids = np.full((len(pieces), len(columns)), -1, np.int64)
        ids[columns < lengths[:, None]] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = np.full(ids.shape, len(self.results), np.int32)
        ranks[:, :-1] = self._rank(ids[:, :-1], ids[:, 1:])
        done, rows = ids.copy(), np.arange(len(pieces))
        while len(rows):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            more = best < len(self.results)
            done[rows[~more]] = ids[~more]
            rows, at, best = rows[more], at[more], best[more]
            kept = np.minimum(columns + (columns > at[:, None]), columns[-1])  # all but the pair's right side
            ids, ranks = np.take_along_axis(ids[more], kept, 1), np.take_along_axis(ranks[more], kept, 1)
            row = np.arange(len(rows))
            ids[row, at] = self.merged_ids[best]
            ranks[row, at] = self._rank(ids[row, at], ids[row, at + 1])
            row, at = row[at > 0], at[at > 0]
            ranks[row, at - 1] = self._rank(ids[row, at - 1], ids[row, at])
        real = done >= 0
        ends, data = (np.cumsum(real.sum(1)) * 4).tolist(), done[real].astype("<u4").tobytes()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a heap of pairs over a linked list, for pieces of any length."""
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        heap = [(self.ranks[pair], k, pair) for k, pair in enumerate(zip(ids, ids[1:])) if pair in self.ranks]
        heapq.heapify(heap)
        while heap:
            rank, k, pair = heapq.heappop(heap)
            right = after[k]
            if right < 0 or (ids[k], ids[right]) != pair:
                continue
            ids[k], ids[right] = self.results[rank], -1
            after[k] = after[right]
            if after[k] >= 0:
                before[after[k]] = k
            after[right] = -1
            for left, other in ((before[k], k), (k, after[k])):
                if left >= 0 and other >= 0 and (pair := (ids[left], ids[other])) in self.ranks:
                    heapq.heappush(heap, (self.ranks[pair], left, pair))
        return [i for i in ids if i >= 0]

    def words(self, text: str) -> list[str]:
        """The words of ``text``, with the strings of special tokens as words of their own."""
        if not any(word in text for word in self.special):
            return cut_words(text)
        return [w for part in self.special_pattern.split(text) for w in ([part] if part in self.special else cut_words(part))]

    def encode(self, text: str) -> bytes:
        """Ids as 32-bit little-endian integers. A special token's string gives its id."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Encode every text; words not met before are looked up and merged together."""
        if len(self) > CACHED_WORDS:  # common words were met first, so they are the ones to keep
            kept = dict(islice(self.items(), CACHED_WORDS // 2))
            self.clear()
            self.update(kept)
        texts = [*map(self.words, texts)]
        self.learn(set().union(*texts) - self.keys())
        return [b"".join(map(self.__getitem__, words)) for words in texts]

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


_coders: dict[str, ByteBpe] = {}


def _worker_coder(lexicon: str, vocabulary: Broadcast) -> ByteBpe:
    """The coder of this worker process. It outlives the task, so that later tasks of the job know the
    words that earlier ones merged; a coder for another lexicon takes its place."""
    if lexicon not in _coders:
        _coders.clear()
        _coders[lexicon] = ByteBpe(vocabulary.value, Transducer(SparkFiles.get(lexicon)))
    return _coders[lexicon]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts of a partition, with words that stay rare dropped whenever too many are held."""
    counts, dropped = Counter(), 1
    for batch in batches:
        for text in batch.column(0).to_pylist():
            counts.update(cut_words(text or ""))
            while len(counts) > COUNTED_WORDS:
                counts = Counter({w: n for w, n in counts.items() if n > dropped})
                dropped *= 2
    kept = [(w, n) for w, n in counts.items() if n > 1 and w and len(w) < 100]
    yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())],
                                     names=["word", "n"])


def frequent_words(docs: DataFrame, text_col: str = "text", words: int = LEXICON_WORDS) -> list[str]:
    """The ``words`` most frequent words over all documents. Counts are lossy for rare words, which
    only decides what the lexicon holds, never how a text is encoded."""
    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(_count_words, "word string, n long")
    top = counts.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(words)
    return [row.word for row in top.select("word").collect()]


def share_lexicon(spark: SparkSession, vocabulary: ByteVocabulary, words: list[str]) -> str:
    """Compile ``words`` and hand the file to every executor; returns its name."""
    coder = ByteBpe(vocabulary)
    coder.learn(set(words) - coder.keys())
    content = compile_transducer((w.encode(), coder[w]) for w in words)
    path = spark._jvm.org.apache.hadoop.fs.Path(shared_path(spark, "lexicon"))
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(content))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return path.getName()


def encode_documents(docs: DataFrame, vocabulary_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                     with_ids: bool = True, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Encode every text to token ids and decode the ids again.

    Returns one row per row of ``docs``: ``doc_id``, ``ids`` (if ``with_ids``), ``n_tokens``, and
    the SHA-256 digests ``ids_sha256`` (of the ids as little-endian 32-bit integers) and
    ``decoded_sha256`` (of the decoded text). A null text counts as empty and has no ids. Repeated
    rows are encoded each; other columns are ignored. ``vocabulary_path`` is a byte-level tokenizer
    file, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """
    vocabulary = read_vocabulary(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    spark = docs.sparkSession
    lexicon = share_lexicon(spark, vocabulary, frequent_words(docs, text_col, lexicon_words))
    shared = spark.sparkContext.broadcast(vocabulary)
    names = ["doc_id", *["ids"] * with_ids, "n_tokens", "ids_sha256", "decoded_sha256"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _worker_coder(lexicon, shared)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                ids = coder.encode_all([text or "" for text in part.column(1).to_pylist()])
                columns = [part.column(0)]
                if with_ids:
                    ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4"))))
                columns += [pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array([hashlib.sha256(i).hexdigest() for i in ids]),
                            pa.array([hashlib.sha256(coder.decode(i).encode()).hexdigest() for i in ids])]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "doc_id long, " + "ids array<int>, " * with_ids + "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(encode, schema)
