"""Counting the tokens of a text without encoding it.

Most pieces of a text are vocabulary entries that encode as themselves. Which
entries do is proved once, by running the merges over the whole vocabulary; a
piece found among them counts as one token, and merges run only for the rest.
"""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.bpe import MAX_PIECES, SPLIT_PATTERN, Words, merge
from ledgerline.session import ship_package


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {byte: chr(byte) for byte in plain} | {byte: chr(256 + i) for i, byte in enumerate(others)}


@dataclass(frozen=True)
class Vocabulary:
    """What counting needs: merge ranks, pieces proved to be one token, special strings."""

    merges: dict[tuple[str, str], int]
    whole: frozenset[str]
    special: tuple[str, ...]
    digest: str


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE ``tokenizer.json`` and prove its whole-token pieces."""
    with open(path, encoding="utf-8") as file:
        content = file.read()
    tokenizer = json.loads(content)
    merges = {tuple(pair): rank for rank, pair in enumerate(tokenizer["model"]["merges"])}
    to_byte = {letter: byte for byte, letter in byte_letters().items()}
    whole = set()
    for token in tokenizer["model"]["vocab"]:
        if len(merge(list(token), merges.get)) == 1:
            try:
                whole.add(bytes(to_byte[letter] for letter in token).decode())
            except UnicodeDecodeError:
                continue  # part of a character: never a piece of its own
    special = tuple(entry["content"] for entry in tokenizer["added_tokens"])
    return Vocabulary(merges, frozenset(whole), special, hashlib.sha256(content.encode()).hexdigest())


class Counter(dict):
    """Maps a piece to its number of tokens."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(dict.fromkeys(vocabulary.whole, 1))
        self.vocabulary = vocabulary
        self.letters = byte_letters()
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.words = Words(self.count_part)
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, longest_first)) or r"(?!)")

    def __missing__(self, piece: str) -> int:
        if len(self) >= MAX_PIECES:
            self.clear()
            self.update(dict.fromkeys(self.vocabulary.whole, 1))
        letters = [self.letters[byte] for byte in piece.encode()]
        count = self[piece] = len(merge(letters, self.vocabulary.merges.get))
        return count

    def count_part(self, text: str) -> int:
        return sum(map(self.__getitem__, self.split(text)))

    def count(self, text: str) -> int:
        """Special strings are one token each and separate what stands around them."""
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(self.words.results(part)) for part in parts)


_COUNTERS: dict[str, Counter] = {}


def count_tokens(df: DataFrame, text: str, vocabulary: Vocabulary, out: str = "n_tokens") -> DataFrame:
    """Add ``out``, the number of tokens of the whole text. Null and empty texts have none."""
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)  # as large as the vocabulary
    digest = vocabulary.digest

    @F.arrow_udf("bigint")
    def tokens_of(texts: pa.Array) -> pa.Array:
        if digest not in _COUNTERS:
            _COUNTERS[digest] = Counter(shared.value)
        count = _COUNTERS[digest].count
        return pa.array([count(value.as_py() or "") for value in texts], pa.int64())

    return df.withColumn(out, tokens_of(F.col(text)))
