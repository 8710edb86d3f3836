"""Encoding texts into SentencePiece vocabularies, with the N best segmentations.

A text's pieces form a lattice. Forward Viterbi scores give the best way to every
position; they are exact heuristics for an A* search from the end, which yields the
segmentations in order of score. No piece holds a space behind another character, so
words can be segmented apart: each distinct word of a block of texts is solved once,
all words together in array operations, and the few words whose second choice costs
least are the only ones a text's next best segmentations can change.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.llm.common import text_blocks

SPACE = "\u2581"
#: Stands for a literal U+2581, as texts do not hold this code point; it is spelled in bytes.
LITERAL = "\ufdd0"
NBEST = 2
BLOCK_CHARS = 1_000_000
#: Solved words that a task remembers before it starts afresh.
KEPT_WORDS = 300_000
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


@dataclass(frozen=True)
class PieceModel:
    text: list[str]  # the pieces that match text, by id; '' for all others
    spelled: list[bytes]  # what each id decodes to
    score: np.ndarray  # log-probabilities
    byte_ids: np.ndarray  # ids of the 256 single bytes
    byte_score: float

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Reads a model file that has byte pieces.

        Files of merge-based vocabularies hold ranks instead of log-probabilities;
        there a piece's frequency is taken to fall with its rank (Zipf's law)."""
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_file=path)
        n = len(sp)
        special = [sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) for i in range(n)]
        pieces = [sp.id_to_piece(i) for i in range(n)]
        score = np.array([sp.get_score(i) for i in range(n)])
        normal = np.flatnonzero(~np.array(special))
        if (score[normal] == np.round(score[normal])).all():
            rank = np.argsort(np.argsort(-score[normal], kind="stable")) + 1.0
            score[normal] = -np.log(rank) - np.log(np.sum(1 / rank))
        byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        spelled = [b"" if s else p.replace(SPACE, " ").encode() for p, s in zip(pieces, special)]
        for b, i in enumerate(byte_ids):
            spelled[i] = bytes([b])
        if any(SPACE in p.lstrip(SPACE) for p, s in zip(pieces, special) if not s):
            raise ValueError("a piece has a space behind another character; words can't be segmented apart")
        return cls(["" if s else p for p, s in zip(pieces, special)], spelled, score, byte_ids,
                   float(score[normal].min()) - 10)


def spell(char: str) -> bytes:
    return (SPACE if char == LITERAL else char).encode("utf-8", "surrogatepass")


def marked(text: str) -> str:
    """The text as pieces see it: a space in front, and spaces visible."""
    return SPACE + text.replace(SPACE, LITERAL).replace(" ", SPACE)


def best_segmentations(word: str, vocabulary: dict[str, tuple[int, float]], longest: int, model: PieceModel,
                       n: int) -> list[tuple[float, list[int]]]:
    """The ``n`` best (score, ids) of one word, best first."""
    into: list[list[tuple[int, float, list[int]]]] = [[] for _ in range(len(word) + 1)]
    for start in range(len(word)):
        for end in range(start + 1, min(start + longest, len(word)) + 1):
            if (found := vocabulary.get(word[start:end])) is not None:
                into[end].append((start, found[1], [found[0]]))
        if word[start] not in vocabulary:
            data = spell(word[start])
            into[start + 1].append((start, model.byte_score * len(data), model.byte_ids[list(data)].tolist()))
    forward = [0.0] + [-np.inf] * len(word)
    for end in range(1, len(word) + 1):
        forward[end] = max(forward[start] + score for start, score, _ in into[end])
    found, count = [], 0
    heap = [(-forward[-1], 0, len(word), 0.0, ())]
    while heap and len(found) < n:
        _, _, at, behind, path = heapq.heappop(heap)
        if at == 0:
            ids: list[int] = []
            while path:
                ids, path = ids + path[0], path[1]
            found.append((behind, ids))
            continue
        for start, score, ids in into[at]:
            count += 1
            heapq.heappush(heap, (-(forward[start] + score + behind), count, start, behind + score, (ids, path)))
    return found


class WordLattice:
    """Finds the best segmentation of many words at once, and the score of the second."""

    def __init__(self, model: PieceModel):
        self.model = model
        states, links = {"": 0}, {}
        ends = [-1]
        for i, piece in enumerate(model.text):
            for k in range(1, len(piece) + 1):
                if piece[:k] not in states:
                    states[piece[:k]] = len(states)
                    ends.append(-1)
                    links[states[piece[:k - 1]] << 21 | ord(piece[k - 1])] = states[piece[:k]]
            if piece:
                ends[states[piece]] = i
        self.keys = np.array(sorted(links), np.int64)
        self.next = np.array([links[k] for k in self.keys.tolist()])
        self.ends = np.array(ends)

    def edges(self, codes: np.ndarray, word_end: np.ndarray):
        """All pieces in the words: start, end and unit. Units from the vocabulary's size
        on are characters spelled in bytes; their ids come last."""
        at, state = np.arange(len(codes)), np.zeros(len(codes), np.int64)
        parts, length = [], 0
        single = np.zeros(len(codes), bool)
        while len(at):
            key = state << 21 | codes[at + length]
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[place] == key
            at, state = at[hit], self.next[place[hit]]
            length += 1
            unit = self.ends[state]
            whole = unit >= 0
            parts.append((at[whole], at[whole] + length, unit[whole]))
            if length == 1:
                single[at[whole]] = True
            more = at + length < word_end[at]
            at, state = at[more], state[more]
        odd = np.flatnonzero(~single)
        chars, which = np.unique(codes[odd], return_inverse=True)
        spelled = [self.model.byte_ids[list(spell(chr(c)))] for c in chars.tolist()]
        parts.append((odd, odd + 1, which + len(self.model.text)))
        start, end, unit = (np.concatenate(c) for c in zip(*parts))
        score = np.concatenate([self.model.score, [self.model.byte_score * len(s) for s in spelled]])
        return start, end, unit, score[unit], spelled

    @staticmethod
    def best_scores(source: np.ndarray, target: np.ndarray, score: np.ndarray, step: np.ndarray,
                    n: int) -> np.ndarray:
        """Viterbi: the best sum on the way to each node, edges taken by ``step``."""
        order = np.argsort(step.astype(np.uint16) if step.max(initial=0) < 1 << 16 else step, kind="stable")
        source, target, score = source[order], target[order], score[order]
        best = np.full(n, -np.inf)
        best[source[step[order] == 1]] = 0.0  # where words begin; inner nodes are set before they are read
        bounds = np.searchsorted(step[order], np.arange(1, step.max(initial=0) + 2))
        for low, high in zip(bounds[:-1], bounds[1:]):
            t = target[low:high]
            np.maximum.at(best, t, best[source[low:high]] + score[low:high])
        return best

    def solve(self, words: list[str]):
        """Offsets into the ids of all words, the ids, and each word's best and second score."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        lengths = np.array([len(w) for w in words])
        word_end = np.cumsum(lengths)
        word_of = np.repeat(np.arange(len(words)), lengths)
        start, end, unit, score, spelled = self.edges(codes, word_end[word_of])
        # Node k of a word is at its first character + k + the word's number.
        word = word_of[start]
        a, b, n = start + word, end + word, len(codes) + len(words)
        first, last = word_end - lengths + np.arange(len(words)), word_end + np.arange(len(words))
        forward = self.best_scores(a, b, score, b - first[word], n)
        backward = self.best_scores(b, a, score, last[word] - a, n)

        through = forward[a] + score
        choice = np.full(n, -1)
        ideal = np.flatnonzero(through == forward[b])
        choice[b[ideal]] = ideal  # ties: the longest piece, as longer ones come later
        best, taken, nodes, path = forward[last], np.zeros(len(start), bool), last, []
        active = np.arange(len(words))
        while len(active):
            edge = choice[nodes]
            path.append((active, edge))
            taken[edge] = True
            nodes = a[edge]
            more = nodes > first[active]
            active, nodes = active[more], nodes[more]
        second = np.full(len(words), -np.inf)
        other = np.flatnonzero(~taken)
        np.maximum.at(second, word[other], (through + backward[b])[other])

        owner, edge = (np.concatenate(c) for c in zip(*path))
        steps = np.concatenate([np.full(len(p[0]), k) for k, p in enumerate(path)])
        order = np.empty(len(owner), np.int64)
        order[np.cumsum(np.bincount(owner))[owner] - 1 - steps] = np.arange(len(owner))
        owner, unit = owner[order], unit[edge[order]]
        size = len(self.model.text)
        if (unit >= size).any():
            counts = np.concatenate([np.ones(size, int), [len(s) for s in spelled]])
            offset = np.concatenate([np.arange(size), size + np.cumsum([0, *counts[size:]])[:-1]])
            flat = np.concatenate([np.arange(size), *spelled])
            owner = np.repeat(owner, counts[unit])
            unit = flat[gathered(offset[unit], counts[unit])]
        return np.searchsorted(owner, np.arange(len(words) + 1)), unit.astype(np.int32), best, second


def gathered(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions ``start, start + 1, ...`` of several runs, one after the other."""
    if not len(starts):
        return np.empty(0, np.int64)
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


class Encoder:
    """Encodes texts and remembers the words that it has solved, up to ``KEPT_WORDS``."""

    def __init__(self, model: PieceModel, nbest: int):
        self.model, self.nbest, self.lattice = model, nbest, WordLattice(model)
        self.vocabulary = {p: (i, float(model.score[i])) for i, p in enumerate(model.text) if p}
        self.longest = max(map(len, self.vocabulary))
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.options: dict[str, list[tuple[float, list[int]]]] = {}
        self.solved = np.zeros(1, np.int64), np.empty(0, np.int32), np.empty(0), np.empty(0)

    def encode(self, texts: list[str]) -> list[list[tuple[float, np.ndarray]]]:
        """For each text its best (score, ids), best first."""
        if len(self.index) > KEPT_WORDS:
            self.forget()
        index, known = self.index, len(self.index)
        tokens = [np.array([index.setdefault(w, len(index)) for w in WORDS.findall(marked(t))]) for t in texts]
        words = list(index)
        if len(words) > known:
            offset, ids, best, second = self.solved
            more = self.lattice.solve(words[known:])
            self.solved = (np.concatenate([offset, more[0][1:] + offset[-1]]), np.concatenate([ids, more[1]]),
                           np.concatenate([best, more[2]]), np.concatenate([second, more[3]]))
        offset, ids, best, second = self.solved
        counts, gap = np.diff(offset), best - second
        out = []
        for own in tokens:
            size = counts[own]
            whole = ids[gathered(offset[own], size)]
            found = [(float(best[own].sum()), whole)]
            if self.nbest > 1:
                ends = np.cumsum(size)
                near = np.argsort(gap[own], kind="stable")[:self.nbest - 1] if len(own) < 4 * self.nbest else \
                    np.argpartition(gap[own], self.nbest - 1)[:self.nbest - 1]
                choices = [(0.0, {})]  # loss, and the words that differ with their ids
                for k in near.tolist():
                    word = words[own[k]]
                    if (options := self.options.get(word)) is None:
                        options = self.options[word] = best_segmentations(
                            word, self.vocabulary, self.longest, self.model, self.nbest)
                    choices = heapq.nsmallest(self.nbest, (
                        (loss + options[0][0] - score, changed | ({k: other} if rank else {}))
                        for loss, changed in choices for rank, (score, other) in enumerate(options)), key=lambda c: c[0])
                for loss, changed in choices[1:]:
                    parts, done = [], 0
                    for k in sorted(changed):
                        parts += [whole[done:ends[k] - size[k]], np.array(changed[k], np.int32)]
                        done = ends[k]
                    found.append((found[0][0] - loss, np.concatenate([*parts, whole[done:]])))
            out.append(found)
        return out


def encode(docs: DataFrame, model: PieceModel, nbest: int = NBEST, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """(doc_id, segmentations) for each text: up to ``nbest`` structs (score, ids), best
    first. Null and empty texts give one segmentation, that of a single space, as the
    vocabulary puts a space before every text. Texts longer than a block are encoded in
    pieces cut at a space, and have only their best segmentation."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model, nbest)
        kind = pa.list_(pa.struct([("score", pa.float64()), ("ids", pa.list_(pa.int32()))]))
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            low = 0
            while low < len(texts):
                high, room = low, BLOCK_CHARS
                while high < len(texts) and (high == low or room > 0):
                    room -= len(texts[high])
                    high += 1
                found = encoder.encode(texts[low:high])
                flat = [s for f in found for s in f]
                ids = pa.ListArray.from_arrays(
                    np.cumsum([0, *(len(s[1]) for s in flat)]).astype(np.int32), np.concatenate([s[1] for s in flat]))
                pairs = pa.StructArray.from_arrays([pa.array([s[0] for s in flat]), ids], ["score", "ids"])
                lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)]).astype(np.int32), pairs)
                yield pa.RecordBatch.from_arrays([batch.column(0)[low:high], lists.cast(kind)], ["doc_id", "segmentations"])
                low = high

    given = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = given.schema["doc_id"].dataType.simpleString()
    return given.mapInArrow(run, f"doc_id {kind}, segmentations array<struct<score double, ids array<int>>>")


def decode(rows: DataFrame, model: PieceModel, ids_col: str, text_col: str = "text") -> DataFrame:
    """``rows`` with the text that the ids in ``ids_col`` spell, in place of the ids. Null
    gives null; ids outside the vocabulary and control pieces spell nothing."""
    keep = [c for c in rows.columns if c not in (ids_col, text_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled, size = model.spelled, len(model.spelled)
        for batch in batches:
            texts = []
            for ids in batch.column(len(keep)):
                data = None if not ids.is_valid else b"".join(
                    [spelled[i] for i in ids.values.to_pylist() if i is not None and 0 <= i < size])
                texts.append(data and data[data[:1] == b" ":].decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(
                ["" if t == b"" else t for t in texts], pa.string())], [*keep, text_col])

    given = rows.select(*keep, ids_col)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema.fields[:-1])
    return given.mapInArrow(run, f"{schema}, `{text_col}` string")


def default_model() -> PieceModel:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
