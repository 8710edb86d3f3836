"""Toxicity scores from a subsequence string kernel.

Two words are alike by the four-letter subsequences they share, where every
skipped letter costs a factor: ``idxiot`` keeps most of ``idiot``. A support vector
machine with this kernel learns from labelled sentences; Nystroem landmarks reduce
it to a few kernel columns. The kernel is a product of subsequence weights, so the
trained machine folds into one weight per subsequence, and scoring a text is a
handful of table lookups per character, whatever the number of landmarks.

A text's score follows from its worst word, the sum of its toxic words' values and its
length: one doubtful word in a long text says little, several say a lot.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from playpulse.llm.common import SPACE, sample_per_class, stored, text_blocks

#: Labelled texts learned from, for each label; these bound all that fitting reads.
SAMPLE_DOCS = 3000
#: Words of each label that the machine is fitted on, and landmarks of each label.
TRAIN_WORDS, LANDMARKS = 3000, 400
#: Factor for each skipped letter, and the most letters skipped in a subsequence.
DECAY, MAX_SKIPPED = 0.5, 2
#: A run of so many letters is a toxic witness if its toxic share is above this one by so
#: many standard deviations of chance.
RUN, WITNESS_SHARE, DEVIATIONS = 5, 0.5, 4.0
#: Times that wrongly accused words are added to the negative examples.
HARD_ROUNDS = 4
RIDGE = 1e-6
BLOCK_CHARS = 1 << 20
#: Words that fitting compares with the landmarks at a time.
BLOCK_WORDS = 256

#: Distances from the first letter to the second, third and fourth, with their weight.
STEPS = [(a, b, c, DECAY ** (c - 3)) for c in range(3, 4 + MAX_SKIPPED) for b in range(2, c) for a in range(1, b)]
#: Subsequences are told apart by a hash of so many bits.
HASH_BITS = 20


def symbol_table() -> np.ndarray:
    """Symbols of UTF-8 bytes: 0 white space, 1-26 letters, 27-36 digits, 37 other
    ASCII, 38-63 for the bytes of all other letters."""
    table = np.full(256, 37, np.uint8)
    table[[0, 9, 10, 11, 12, 13, 32]] = 0
    for k in range(26):
        table[[65 + k, 97 + k]] = 1 + k
    table[48:58] = np.arange(27, 37)
    table[128:] = 38 + np.arange(128) % 26
    return table


SYMBOLS = symbol_table()


def letters(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The text as symbols, where one 0 stands before and after each word, and the
    byte in the text from which each symbol comes.

    Punctuation at the edge of a word ends it. Single characters inserted between
    letters, as in ``i.d.i.o.t`` or ``i d i o t``, are left out.
    """
    s = SYMBOLS[np.frombuffer(b"  " + data + b"  ", np.uint8)]
    word = (s > 0) & (s != 37)
    inner = ~word[1:-1] & word[:-2] & word[2:]  # one odd character between two letters
    alone = np.zeros(len(s), bool)  # letters with no letter beside them
    alone[1:-1] = word[1:-1] & ~word[:-2] & ~word[2:]
    filler = np.zeros(len(s), bool)
    filler[1:-1] = inner & ((s[1:-1] == 37) | (alone[:-2] & alone[2:]))
    at = np.flatnonzero(~filler)
    s = np.where(word, s, 0)[at]
    kept = np.ones(len(s), bool)
    kept[1:-1] = (s[1:-1] > 0) | (s[:-2] > 0)
    return s[kept], at[kept] - 2


def norm(length: np.ndarray) -> np.ndarray:
    """Size of a word's subsequence weights, were all its subsequences different."""
    total = sum(np.maximum(length - c, 0) * w * w for _, _, c, w in STEPS)
    return np.sqrt(np.maximum(total, 1))


def subsequences(s: np.ndarray, a: int, b: int, c: int) -> np.ndarray:
    """The hash of the subsequence that begins at each of the 32-bit symbols ``s``."""
    n = max(len(s) - c, 0)
    letters = s[:n] << 18 | s[a:a + n] << 12 | s[b:b + n] << 6 | s[c:c + n]
    return letters * np.uint32(2654435769) >> np.uint32(32 - HASH_BITS)


def word_features(word: str) -> dict[int, float]:
    """Subsequence weights of one word, scaled by ``norm``."""
    s, _ = letters(word.encode())
    out: dict[int, float] = {}
    for a, b, c, weight in STEPS:
        for t in subsequences(s.astype(np.uint32), a, b, c).tolist():
            out[t] = out.get(t, 0.0) + weight
    size = float(norm(np.array(len(s))))
    return {t: v / size for t, v in out.items()}


def feature_rows(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features of all ``words`` as three columns: the word's place, subsequence, weight."""
    found = [word_features(w) for w in words]
    return (np.repeat(np.arange(len(found)), [len(f) for f in found]),
            np.array([t for f in found for t in f], np.int64), np.array([v for f in found for v in f.values()], float))


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray  # one for each hashed subsequence
    bias: float
    curve: tuple[float, ...] = (0.0,) * 4  # logistic weights of ``evidence`` and their constant

    def evidence(self, texts: list[bytes]) -> np.ndarray:
        """For each text the machine's highest value over its words, the sum of the
        values above 0 and the number of words. Texts without words get the value of a
        word like no other."""
        starts = np.cumsum([0, *(len(t) + 2 for t in texts)])
        out = np.tile([self.bias, 0.0, 0.0], (len(texts), 1))
        s, at = letters(b"  ".join(texts))
        ends = np.flatnonzero(s == 0)
        ends = ends[np.concatenate([[True], np.diff(ends) > 1])] if len(ends) else ends
        if len(ends) < 2:
            return out
        s, at = s[ends[0]:ends[-1] + 1], at[ends[:-1] + 1]
        ends = ends - ends[0]
        to_end = np.repeat(ends[1:], np.diff(ends)) - np.arange(ends[-1])  # to the 0 that closes the word
        total = np.zeros(len(to_end), np.float32)
        s = s.astype(np.uint32)
        for a, b, c, weight in STEPS:
            t = subsequences(s, a, b, c)
            total[:len(t)] += self.weights[t] * np.float32(weight) * (to_end[:len(t)] >= c)
        values = np.add.reduceat(total, ends[:-1]) / norm(np.diff(ends) + 1) + self.bias
        text = np.searchsorted(starts, at, "right") - 1
        first = np.flatnonzero(np.diff(text, prepend=-1))
        out[text[first], 0] = np.maximum.reduceat(values, first)
        out[text[first], 1] = np.add.reduceat(np.maximum(values, 0), first)
        out[text[first], 2] = np.diff(first, append=len(text))
        return out


def fit_machine(toxic: dict[str, int], clean: dict[str, int], landmarks: int = LANDMARKS) -> ToxicityModel:
    """Linear support vector machine on Nystroem features of labelled words, each
    weighted by the number of texts that use it."""
    words = [*toxic, *clean]
    y = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    marks = [*words[:min(len(toxic), landmarks)], *words[len(toxic):len(toxic) + landmarks]]
    mark, part, size = feature_rows(marks)
    by_part = np.argsort(part, kind="stable")
    mark, part, size = mark[by_part], part[by_part], size[by_part]

    def to_landmarks(some: list[str]) -> np.ndarray:
        row, t, value = feature_rows(some)
        first = np.searchsorted(part, t)
        n = np.searchsorted(part, t, "right") - first
        at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())  # entries of all landmarks with that part
        cell = np.repeat(row, n) * len(marks) + mark[at]
        return np.bincount(cell, np.repeat(value, n) * size[at], len(some) * len(marks)).reshape(len(some), -1)

    among = to_landmarks(marks)
    spread, axes = np.linalg.eigh((among + among.T) / 2)
    kept = spread > 1e-6
    whiten = axes[:, kept] / np.sqrt(spread[kept])
    # The largest table here: everything else is made for a block of words at a time.
    z = np.ones((len(words), whiten.shape[1] + 1))
    blocks = [slice(i, i + BLOCK_WORDS) for i in range(0, len(words), BLOCK_WORDS)]
    for block in blocks:
        z[block, :-1] = to_landmarks(words[block]) @ whiten

    each = np.concatenate([np.sqrt(list(side.values())) for side in (toxic, clean)])
    each /= np.where(y > 0, each[y > 0].sum(), each[y < 0].sum())  # both labels weigh alike
    w = np.zeros(z.shape[1])
    for _ in range(20):  # Newton steps on the squared hinge loss
        active = y * (z @ w) < 1
        left, right = RIDGE * np.eye(len(w)), np.zeros(len(w))
        for block in blocks:
            za, ea = z[block][active[block]], each[block][active[block]]
            left += (za * ea[:, None]).T @ za
            right += za.T @ (ea * y[block][active[block]])
        new = np.linalg.solve(left, right)
        if np.allclose(new, w):
            break
        w = new
    weights = np.bincount(part, size * (whiten @ w[:-1])[mark], 1 << HASH_BITS)
    return ToxicityModel(weights.astype(np.float32), float(w[-1]))


def word_counts(texts: DataFrame) -> DataFrame:
    """For each word of the labelled ``texts`` the number ``n`` of texts that use it and
    how many are ``toxic``. A text counts only if it has the word in a context of its
    own, that is with other neighbours in the sentence than in texts before it, so
    copied passages weigh no more than others. A context found under both labels is
    clean."""
    sentences = texts.select("id", "label", F.explode(F.split(F.lower("text"), r"[.!?\n]+")).alias("sentence"))
    words = sentences.select("id", "label", F.split(F.concat(F.lit("< "), F.btrim("sentence"), F.lit(" >")),
                                              f"[{SPACE}]+").alias("w")).where("size(w) > 2")
    contexts = words.select("id", "label", F.explode(F.expr(
        "transform(sequence(2, size(w) - 1), i -> struct(w[i - 2] as before, w[i - 1] as word, w[i] as after))"
    )).alias("c")).groupBy("c").agg(F.min("label").alias("label"), F.min("id").alias("id"))
    word = F.regexp_replace("c.word", r"^[^\p{L}]+|[^\p{L}]+$", "")
    used = contexts.groupBy(word.alias("word"), "id").agg(F.max("label").alias("label"))
    return used.groupBy("word").agg(
        F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n")).where("word != ''")


def mainly_toxic() -> Column:
    """Whether ``toxic`` of ``n`` uses are surely more than their share: the lower bound of
    the interval that chance allows."""
    share, n, z = F.col("toxic") / F.col("n"), F.col("n"), DEVIATIONS
    low = (share + z * z / (2 * n) - z * F.sqrt(share * (1 - share) / n + z * z / (4 * n * n))) / (1 + z * z / n)
    return low > WITNESS_SHARE


def witness_words(counts: DataFrame) -> DataFrame:
    """``counts`` (word, toxic, n) with ``witness``: whether the word is found mainly in toxic
    sentences, or some run of ``RUN`` letters in it is, edges included. Insults come with
    many endings, each of them rare; what they share is a run. Words that are witnesses by
    themselves say nothing about their runs, which harmless words may have too."""
    edged = F.concat(F.lit("<"), "word", F.lit(">"))
    starts = F.sequence(F.lit(1), F.greatest(F.length(edged) - RUN + 1, F.lit(1)))
    run = F.explode(F.array_distinct(F.transform(starts, lambda i: F.substring(edged, i, F.lit(RUN))))).alias("run")
    others = counts.where(~mainly_toxic())
    runs = others.select(run, "toxic", "n").groupBy("run").agg(
        F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    words = others.where(F.col("toxic") > WITNESS_SHARE * F.col("n")).select("word", run).join(
        runs.where(mainly_toxic()).select("run"), "run", "left_semi").select("word").distinct()
    return counts.join(words.withColumn("by_run", F.lit(True)), "word", "left").withColumn(
        "witness", mainly_toxic() | F.col("by_run").isNotNull()).drop("by_run")


def with_evidence(rows: DataFrame, text_col: str, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """Columns ``keep`` and the ``worst``, ``total`` and ``words`` of each text."""
    given = rows.select(*keep, F.col(text_col).cast("binary").alias("_text"))
    found = ["worst", "total", "words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(len(keep)).to_pylist()]
            out = np.tile([model.bias, 0.0, 0.0], (len(texts), 1))
            for block in text_blocks(texts, BLOCK_CHARS, overlap=32):
                at, pieces = zip(*block)
                seen = model.evidence(pieces)
                np.maximum.at(out[:, 0], list(at), seen[:, 0])
                np.add.at(out[:, 1:], list(at), seen[:, 1:])
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *map(pa.array, out.T)], [*keep, *found])

    return given.mapInArrow(run, StructType([*given.schema.fields[:-1], *(StructField(c, DoubleType()) for c in found)]))


def fit_curve(worst: np.ndarray, total: np.ndarray, words: np.ndarray, y: np.ndarray,
              weight: np.ndarray) -> tuple[float, ...]:
    """Logistic regression of the labels on the evidence, by Newton's method. Whether the
    worst word is toxic at all counts more than how much."""
    x = np.column_stack([worst / (1 + np.abs(worst)), np.log1p(total), np.log1p(words), np.ones(len(y))])
    w = np.zeros(4)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - 1e-2 * w
        w = w + np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(4), slope)
    return tuple(map(float, w))


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", sample_docs: int = SAMPLE_DOCS) -> ToxicityModel | None:
    """Learns from sentences of up to ``sample_docs`` labelled texts of each label.

    Words with a run of letters found mainly in toxic sentences are the positive examples. The negative
    ones are the commonest other words, then those that the machine so far takes for
    toxic. The curve from evidence to score is fitted on the sampled texts, weighted
    to the labels' shares of all labelled rows. None if no word tells the labels apart.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("label in (0, 1)")
    picked = stored(sample_per_class(known, "label", "id", sample_docs))
    texts = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                   .join(F.broadcast(picked), "id"))
    counts = stored(witness_words(stored(word_counts(texts))))
    witnesses = counts.where("witness").orderBy(F.desc("toxic"), "word")
    others = counts.where("not witness")

    def top(rows: DataFrame) -> dict[str, int]:
        return {r.word: r.n for r in rows.select("word", "n").limit(TRAIN_WORDS).collect()}

    toxic, clean = top(witnesses), top(others.orderBy(F.desc("n"), "word"))
    if not toxic or not clean:
        return None
    model = fit_machine(toxic, clean)
    for _ in range(HARD_ROUNDS):
        hard = top(with_evidence(others, "word", model, ["word", "n"]).orderBy(F.desc("worst"), "word"))
        common = dict(list(clean.items())[:LANDMARKS // 2])  # landmarks of both kinds
        clean = common | hard | clean
        model = fit_machine(toxic, clean)
    seen = with_evidence(texts, "text", model, ["label"]).toPandas()  # four numbers for each sampled text
    share = {r.label: r.n for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    weight = seen.label.map(share) / seen.groupby("label").label.transform("size")
    weight = weight / weight.mean()
    return replace(model, curve=fit_curve(*(seen[c].to_numpy(float) for c in ("worst", "total", "words", "label")),
                                          weight.to_numpy()))


def score(docs: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) for each text; the score is between 0 and 1, and from 0.5 on
    the text counts as toxic. Null, empty and wordless texts score as a word
    like no other; without a model every score is 0."""
    given = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    if model is None:
        return given.select("doc_id", F.lit(0.0).alias("score"))
    a, b, c, d = model.curve
    z = a * F.col("worst") / (1 + F.abs("worst")) + b * F.log1p("total") + c * F.log1p("words") + d
    return with_evidence(given, "text", model, ["doc_id"]).select("doc_id", (1 / (1 + F.exp(-z))).alias("score"))
