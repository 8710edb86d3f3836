"""Counting the tokens of byte-level byte-pair vocabularies.

A text is split into words as the vocabulary's own library does. Each distinct word is
merged once: its bytes form a linked list, a heap holds the adjacent pairs by rank, and
the lowest pair is merged until none is left. Every merge takes one symbol away, so a
word has as many tokens as it has bytes, less the merges; no token ids are looked up.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies split texts: endings, letters, digits, other signs, space.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Where a text can be cut without changing its words: before space that ends a word.
SEAM = regex.compile(r"(?<=\S)\s")
#: Characters that are split at a time, and distinct words whose counts a task remembers.
PIECE_CHARS, KEPT_WORDS = 1 << 20, 400_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary files: visible Latin-1 characters
    stand for themselves, the other bytes take the letters from U+0100 on in order."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(other)) for b in range(256)]


@dataclass(frozen=True)
class MergeRules:
    """What merges, in symbols numbered from 0, of which the first 256 are the bytes."""

    pairs: dict[int, tuple[int, int]]  # left << 32 | right -> rank, merged symbol
    special: tuple[str, ...]  # strings that are one token wherever they stand

    @classmethod
    def load(cls, path: str) -> MergeRules:
        """Reads a tokenizer's JSON file."""
        with open(path, encoding="utf-8") as file:
            given = json.load(file)
        number = {letter: b for b, letter in enumerate(byte_letters())}
        pairs: dict[int, tuple[int, int]] = {}
        for rank, pair in enumerate(given["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            merged = number.setdefault(left + right, len(number))
            pairs.setdefault(number[left] << 32 | number[right], (rank, merged))
        return cls(pairs, tuple(t["content"] for t in given["added_tokens"]))


def merged_length(word: bytes, pairs: dict[int, tuple[int, int]]) -> int:
    """Number of tokens of one word."""
    symbols, end = list(word), len(word)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    heap = [(found[0], i) for i in range(end - 1) if (found := pairs.get(symbols[i] << 32 | symbols[i + 1]))]
    heapq.heapify(heap)
    left = end
    while heap:
        rank, i = heapq.heappop(heap)
        j = after[i]
        if symbols[i] < 0 or j >= end:
            continue
        found = pairs.get(symbols[i] << 32 | symbols[j])
        if found is None or found[0] != rank:
            continue  # one of the two has merged since
        symbols[i], symbols[j] = found[1], -1
        after[i] = k = after[j]
        left -= 1
        if k < end:
            before[k] = i
            if found := pairs.get(symbols[i] << 32 | symbols[k]):
                heapq.heappush(heap, (found[0], i))
        if (h := before[i]) >= 0 and (found := pairs.get(symbols[h] << 32 | symbols[i])):
            heapq.heappush(heap, (found[0], h))
    return left


class Counter(dict):
    """Token counts by word, worked out when first asked for."""

    def __init__(self, rules: MergeRules):
        super().__init__()
        self.pairs = rules.pairs
        self.special = regex.compile("|".join(map(regex.escape, rules.special)) or "(?!)")

    def __missing__(self, word: str) -> int:
        count = merged_length(word.encode(), self.pairs)
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = count
        return count

    def tokens(self, text: str) -> int:
        total, start = 0, 0
        for found in self.special.finditer(text):
            total += 1 + self.ordinary(text[start:found.start()])
            start = found.end()
        return total + self.ordinary(text[start:] if start else text)

    def ordinary(self, text: str) -> int:
        total, start = 0, 0
        while len(text) - start > PIECE_CHARS and (seam := SEAM.search(text, start + PIECE_CHARS)):
            total += sum(map(self.__getitem__, WORD.findall(text[start:seam.start()])))
            start = seam.start()
        return total + sum(map(self.__getitem__, WORD.findall(text, start)))


def token_counter(rules: MergeRules):
    """A column function from texts to their number of tokens."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = Counter(rules)
        for texts in batches:
            yield pa.array([counter.tokens(t.as_py() or "") for t in texts], pa.int64())

    return count


def count_tokens(docs: DataFrame, rules: MergeRules, text_col: str = "text", n_bytes: str = "n_bytes",
                 n_tokens: str = "n_tokens") -> DataFrame:
    """``docs`` with the UTF-8 bytes and the tokens of each text.

    No begin or end token is added; strings of special tokens inside a text count as one
    token each. Null and empty texts have 0 of both. Rows may repeat; columns that have the
    new ones' names are replaced. An empty table gives no rows.
    """
    text: Column = F.col(text_col)
    return docs.withColumns({n_bytes: F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
                             n_tokens: token_counter(rules)(text)})


def default_rules() -> MergeRules:
    """The merges of byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    return MergeRules.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
