"""Reads the vocabulary of a byte-level BPE tokenizer file (the JSON of the tokenizers library)."""

from __future__ import annotations

import json
from dataclasses import dataclass


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte: itself where printable, else the next
    free one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(hidden)}


@dataclass(frozen=True)
class ByteVocabulary:
    pieces: dict[int, bytes]  # id to bytes, special tokens included
    ranks: dict[tuple[int, int], int]  # pair of ids to the rank of its merge
    results: list[int]  # the merged id of each rank
    special: dict[str, int]  # special token to id


def read_vocabulary(path: str) -> ByteVocabulary:
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    alphabet, ids = byte_alphabet(), content["model"]["vocab"]
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    pieces = {i: bytes(alphabet[c] for c in piece) for piece, i in ids.items() if piece not in special}
    pairs = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
    ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
    return ByteVocabulary(pieces | {i: t.encode() for t, i in special.items()}, ranks, [ids[a + b] for a, b in pairs], special)
