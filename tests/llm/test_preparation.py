"""Token counts, filling in the middle and whitening against plain versions, on small rows
made up for the tests."""

import hashlib
import os
import random
import tracemalloc

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playpulse.llm import fill_in_middle, near_dedup, queries, surrogates, token_counts, toxicity, whitening
from playpulse.llm.common import text_blocks
from tests.llm.test_operators import ODD, documents, prose


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def counter():
    return token_counts.Counter(token_counts.default_rules())


MIXED = [*ODD, "<|endoftext|>", "a<|endoftext|> b<|endoftext|><|endoftext|>", "<|endoftext|", "don't  stop\n\n  now \t",
         "x" * 5000 + " " * 5000 + "!?" * 3000, "русский 中文字 12345² \U0001f600\U0001f600", "\x00\x1c\x1d\x1e\x1f\x85   ", "<P>", "a<S>b"]


def test_token_counts(spark, library):
    docs = documents(spark, MIXED).withColumn("n_tokens", F.lit("clash"))
    rows = token_counts.count_tokens(docs, token_counts.default_rules()).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == {
        i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
        for i, t in enumerate(MIXED)}
    assert token_counts.count_tokens(docs.limit(0), token_counts.default_rules()).count() == 0


def test_words_split_and_merge_as_in_the_library(library, counter):
    draw = random.Random(1)
    letters = [c for c in map(chr, range(0x3000)) if regex.match(r"\p{Assigned}", c)] + list("  \n\t'st") * 200
    for _ in range(300):
        text = "".join(draw.choices(letters, k=200))
        assert counter.tokens(text) == len(library.encode(text, add_special_tokens=False).ids), text


def test_long_texts_are_cut_between_words(library, counter, monkeypatch):
    monkeypatch.setattr(token_counts, "PIECE_CHARS", 7)
    monkeypatch.setattr(token_counts, "KEPT_WORDS", 5)
    text = "one  two\n\n three   don't  \n x" * 20 + "   "
    assert counter.tokens(text) == len(library.encode(text, add_special_tokens=False).ids)


def plain_cut(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    low, high = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    prefix, middle, suffix = f"<P>{text[:low]}", f"<M>{text[low:high]}", f"<S>{text[high:]}"
    form = "spm" if h[3] % 100 < 20 else "psm"
    return form, low, high - low, (suffix + prefix + middle if form == "spm" else prefix + suffix + middle)


def test_fill_in_middle(spark):
    scripts = ["abc", "аб c", "中文字a", "\U0001f600aé <PSM>"]
    texts = MIXED + [prose(k, 60, scripts[k % 4]) for k in range(60)] + ["".join(prose(k, 300, s) for s in scripts) for k in range(5)]
    rows = fill_in_middle.fill_in_middle(documents(spark, texts)).withColumn(
        "text", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    assert {r.doc_id: (r.form, r.prefix_chars, r.middle_chars, r.output) for r in rows} == {
        i: plain_cut(i, t) for i, t in enumerate(texts)}
    assert {r.doc_id: (r.n, r.text) for r in rows} == {i: (len(t or ""), t or "") for i, t in enumerate(texts)}
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_boundary_index_is_exact(monkeypatch):
    monkeypatch.setattr(fill_in_middle, "BLOCK_BYTES", 1000)
    text = prose(1, 300) + prose(2, 300, "中文") + prose(3, 300, "a\U0001f600") + "z" * 3000
    index = fill_in_middle.BoundaryIndex(np.frombuffer(text.encode(), np.uint8))
    assert [index.offset(k) for k in range(len(text) + 1)] == [len(text[:k].encode()) for k in range(len(text) + 1)]
    assert len(index.first) < len(text) / 50


def plain_whitening(vectors):
    """(distinct x, x of each row) in whole numbers, and the covariance in exact fractions."""
    x = [tuple(int(np.floor(64 * float(c))) + 1_000_000 for c in v) for v in vectors]
    return np.array(sorted(set(x)), object), x


def test_whitening(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(300, 20)) @ draw.normal(size=(20, 20))).astype("float32").tolist()
    odd = [None, [], [None] * 20, [float("nan")] * 20, [1.0] * 19 + [float("inf")], [1.0] * 3]
    rows = [(i, v, 5) for i, v in enumerate(vectors + vectors[:1] * 150 + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int").repartition(3)
    out = whitening.whitened_components(table).toPandas()
    fit, x = plain_whitening(vectors + vectors[:1] * 150)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (fit - sums / n).astype(float)
    cov = centred.T @ centred / n
    values = np.linalg.eigvalsh(cov)[::-1]
    assert len(out) == 450 * 16 and set(out.component) == set(range(1, 17)) and set(out.n) == {n}
    assert dict(zip(out.vec_id, out.deviation)) == {i: sum((n * a - s) ** 2 for a, s in zip(v, sums)) for i, v in enumerate(x)}
    shares = out.groupby("component").explained.agg(["min", "max"])
    assert np.allclose(shares["min"], values[:16] / values.sum(), rtol=1e-9) and (shares["min"] == shares["max"]).all()
    white = out.pivot(index="vec_id", columns="component", values="whitened").to_numpy()[:300]
    assert np.abs(white.T @ white / 300 - np.eye(16)).max() < 1e-9 and out.identity_error.max() < 1e-9
    direction = np.linalg.lstsq(white, (np.array(x[:300], object) - sums / n).astype(float), rcond=None)[0]
    assert np.allclose(direction @ cov, values[:16, None] * direction, atol=1e-6 * values[0])


def test_whitening_of_few_and_of_huge_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    for vectors, components in (([], 0), ([None], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 2.0], [2.0, 2.0]], 1)):
        rows = spark.createDataFrame(list(enumerate(vectors)), schema)
        assert whitening.whitened_components(rows).count() == components * len(vectors)
    rows = spark.createDataFrame([(1, [1e30, 0.0]), (2, [-1e30, 0.0]), (3, [0.0, 1e3])], schema)
    out = whitening.whitened_components(rows).collect()
    assert {r.vec_id for r in out if r.deviation is None} == {1, 2} and out[0].identity_error < 1e-6


def test_queries_return_every_row(spark, tmp_path):
    documents(spark, MIXED).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 5.0])], "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet")
    tokens = queries.document_tokens(spark, str(tmp_path)).collect()
    assert len(tokens) == len(MIXED) and all(r.over_limit == (r.n_tokens > 1024) for r in tokens)
    for r in queries.documents_to_fill(spark, str(tmp_path)).collect():
        assert r.restored_sha256 == hashlib.sha256((MIXED[r.doc_id] or "").encode()).hexdigest()
    assert queries.whitened_embeddings(spark, str(tmp_path)).count() == 2


def test_very_long_tokens_are_replaced(spark):
    long = "aB3" * 33_334
    texts = [f"token={long} end", f"Mr. A{long.replace('3', 'c').lower()} left", f"write to me@{long}.com", f'"password": "{long}" end',
             f"write to me@{'ab.' * 50_000}com"]  # made-up secrets, names and addresses
    rows = surrogates.replace_entities(documents(spark, texts), "key").collect()
    assert all(r.n_found >= 1 and r.text != texts[r.doc_id] for r in rows)


def test_near_duplicates_with_very_long_words(spark):
    long = "w" * 600_000
    texts = [f"{prose(1, 100)} {long} {prose(2, 100)}", f"{prose(1, 100)} {long} {prose(2, 100)} {'v' * 500_000}"]
    assert {r.component_id for r in near_dedup.near_duplicates(documents(spark, texts)).collect()} == {0}


def test_toxic_stems_with_many_endings_are_found(spark):
    draw = random.Random(2)
    ends = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 4))) for _ in range(400)]
    # Made-up insults: a stem that no harmless text has, with an ending that hardly repeats.
    texts = [f"{prose(k, 30)} {'vorzk' + ends[k] if k % 2 else ''} {prose(k + 1000, 30)}" for k in range(400)]
    docs = documents(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    model = toxicity.learn(docs.where("doc_id < 300"), labels.where("doc_id < 300"))
    right = [(r.score >= 0.5) == bool(r.doc_id % 2) for r in toxicity.score(docs.where("doc_id >= 300"), model).collect()]
    assert sum(right) >= 95


def test_fitting_the_toxicity_machine_needs_little_memory():
    draw = random.Random(5)
    words = lambda n, end: {"".join(draw.choices("abcdefghijklmnop", k=9)) + end: draw.randint(1, 9) for _ in range(n)}
    tracemalloc.start()
    model = toxicity.fit_machine(words(1500, "xyz"), words(6500, "rst"))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 2.5 * 8000 * 2 * toxicity.LANDMARKS * 8  # a table of words by landmarks, and room to work
    assert model.evidence([b"abcdefxyz"])[0, 0] > 0 > model.evidence([b"abcdefrst"])[0, 0]


def test_scores_do_not_depend_on_batches():
    texts = [prose(k, 50) for k in range(20)] + ["x" * 250]
    blocks = list(text_blocks(texts, 100, overlap=5))
    assert [b for b in blocks if len(b[0][1]) > 105 or len(b) > 1 and b[0][0] == 20] == []
    whole = [texts[20][max(0, s - 5):s + 100] for s in (0, 100, 200)]
    assert [p for b in blocks for i, p in b if i == 20] == whole
