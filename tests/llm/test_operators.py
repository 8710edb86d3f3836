"""Each corpus operator against a plain version, on small rows made up for the tests."""

import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playpulse.llm import (
    exact_dedup, language_id, line_dedup, mixing, near_dedup, pieces, surrogates, syncmers, toxicity, url_filter,
)

SCHEMA = "doc_id long, text string, source string, lang string, keep_id long, n int"


def documents(spark, texts, sources=None, langs=None):
    """Rows with columns that clash with names the operators use inside."""
    n = len(texts)
    rows = [(i, t, (sources or [None] * n)[i], (langs or [None] * n)[i], 7, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def prose(seed, n, letters="abcdefgh"):
    """Made-up words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(n))


ODD = [None, "", " \n\t", "a", "A", "one two", prose(1, 30000), "x" * 70000, "é▁ 日本語\n\n", "same", "same", "SAME"]


def test_fingerprint_composes():
    data = random.Random(3).randbytes(200_001)
    tables = [exact_dedup.powers(b, m, exact_dedup.CHUNK_BYTES) for b, m in zip(exact_dedup.BASES, exact_dedup.MODULI)]
    whole = exact_dedup.fingerprint(data, tables)
    for cut in (0, 1, 65536, 70_000, len(data)):
        parts = (exact_dedup.fingerprint(p, tables) for p in (data[:cut], data[cut:]))
        assert exact_dedup.combine(*parts) == whole
    short = data[:300]
    assert exact_dedup.fingerprint(short, tables)[1:] == tuple(
        sum((x + 1) * pow(base, len(short) - 1 - i, m) for i, x in enumerate(short)) % m
        for base, m in zip(exact_dedup.BASES, exact_dedup.MODULI))


def exact_groups(texts):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault((t or "").encode().lower(), []).append(i)
    return {i: (max(g), len(g), i == max(g), hashlib.sha256(k).hexdigest()) for k, g in groups.items() for i in g}


def test_exact_dedup(spark):
    rows = exact_dedup.duplicate_groups(documents(spark, ODD)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == exact_groups(ODD)


def test_exact_dedup_tells_texts_with_equal_fingerprints_apart(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BASES", (1, 1))  # now anagrams collide
    texts = ["ab", "ba", "ab", "BA", "abc"]
    rows = exact_dedup.duplicate_groups(documents(spark, texts)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == exact_groups(texts)


def test_near_duplicates(spark):
    draw, texts = random.Random(5), list(ODD)
    for group in range(4):
        base = prose(100 + group, draw.choice([6, 40, 300])).split()
        for _ in range(12):
            words = list(base)
            for _ in range(draw.randint(0, max(1, len(words) // 60))):
                words[draw.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [f"{prose(7, 40)} {prose(200 + k, 30)}" for k in range(10)]  # a shared passage

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    rows = near_dedup.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_signatures_of_similar_sets_meet():
    draw = np.random.default_rng(1)
    for n in (3, 5, 9, 40, 300):
        for common in (0.0, 0.5, 1.0):  # part of the shingles that counts as frequent
            for _ in range(20):
                pool = draw.integers(1, 2 ** 62, 2 * n).astype(np.uint64)
                a = np.unique(pool[:n])
                b = np.unique(np.concatenate([pool[:n - n // 10], pool[n:n + n // 10]]))
                counts = np.where(np.arange(near_dedup.CELLS) < common * near_dedup.CELLS, 100, 0)
                if near_dedup.similar(len(np.intersect1d(a, b)), len(a), len(b)) and len(a) != 1:
                    assert np.intersect1d(near_dedup.signatures(a, counts, 50), near_dedup.signatures(b, counts, 50)).size


def test_signatures_lead_to_partners_of_fitting_size():
    draw, counts = np.random.default_rng(2), np.zeros(near_dedup.CELLS, np.int64)
    for n in (5, 9, 40, 300):
        for part in (0.0, 0.5, 1.0):
            for own, others in itertools.product((0, n // 20, n // 10), repeat=2):
                core = draw.integers(1, 2 ** 62, n).astype(np.uint64)
                a, b = (np.unique(np.concatenate([core, draw.integers(1, 2 ** 62, k).astype(np.uint64)])) for k in (own, others))
                counts[:] = np.where(np.arange(near_dedup.CELLS) < part * near_dedup.CELLS, 100, 0)
                assert near_dedup.similar(n, len(a), len(b))
                (x, to_b), (y, to_a) = (near_dedup.limited_signatures(h, counts, 50) for h in (a, b))
                _, i, j = np.intersect1d(x, y, return_indices=True)
                assert ((to_b[i] >= len(b)) & (to_a[j] >= len(a))).any()


def test_versions_that_share_too_little_are_no_candidates(spark, monkeypatch):
    # Made up: 60 versions of one text, each with an eighth of its shingles of its own.
    base = prose(11, 204).split()
    texts = [" ".join(base[:-25] + [f"version{k}x{i}" for i in range(25)]) for k in range(60)]
    members, link = [], near_dedup.link_candidates
    monkeypatch.setattr(near_dedup, "link_candidates", lambda m, *rest: members.append(m.count()) or link(m, *rest))
    rows = near_dedup.near_duplicates(documents(spark, texts)).collect()
    assert {r.component_id for r in rows} == set(range(60)) and members == [0]


def test_line_dedup_and_undoing(spark):
    shared, rare = "A line that many documents share", "  A line that two documents share"
    texts = [f"{shared}\none", f"two\n  {shared.upper()} \n{rare}", f"{rare}\n{shared}", f"{shared}\n{shared}\nend", None, ""]
    docs = documents(spark, texts)
    index = line_dedup.build_index(docs)

    def lines(index):
        return {r.doc_id: (r.n_dropped, r.text) for r in line_dedup.drop_repeated_lines(docs, index).collect()}

    found = lines(index)
    assert found[0] == (1, "one") and found[1] == (1, f"two\n{rare}") and found[3] == (0, texts[3])
    assert found[4] == found[5] == (0, "")
    fewer = index.without_documents(docs.where("doc_id in (0, 3)").select(F.col("doc_id").alias("id")))
    assert all(n == 0 for n, _ in lines(fewer).values())
    assert lines(fewer.with_documents(docs.where("doc_id in (0, 3)"))) == found


def test_cuckoo_filter_forgets():
    draw = random.Random(2)
    keys = [(draw.getrandbits(63) - 2 ** 62, draw.getrandbits(63) - 2 ** 62) for _ in range(3000)]
    cuckoo = line_dedup.CuckooFilter()
    for k in keys:
        cuckoo.add(*k)
    assert not cuckoo.full and all(cuckoo.holds(*k) for k in keys)
    for k in keys[:1500]:
        cuckoo.remove(*k)
    assert all(cuckoo.holds(*k) for k in keys[1500:])
    assert sum(cuckoo.holds(*k) for k in keys[:1500]) < 15


def test_cuckoo_filter_in_sql_misses_no_key(spark):
    keys = np.random.default_rng(2).integers(-2 ** 63, 2 ** 63 - 1, (5, 2000, 2)).tolist()
    rows = []
    for own in keys:
        cuckoo = line_dedup.CuckooFilter()
        for a, b in own:
            cuckoo.add(a, b)
        assert not cuckoo.full
        rows.append((own, cuckoo.slots.reshape(-1).view(np.int64).tolist()))
    asked = spark.createDataFrame(rows, "keys array<array<bigint>>, buckets array<bigint>").select(
        F.explode("keys").alias("key"), "buckets").select(
        F.col("key")[0].alias("key_a"), F.col("key")[1].alias("key_b"), "buckets")
    assert asked.where(line_dedup.probably_held(F.col("buckets"))).count() == 10_000


def test_targets_and_mix(spark):
    sources = ["a"] * 4 + ["b"] * 20 + [None] * 5
    texts = [prose(i, 500 if i < 4 else 3000) for i in range(28)] + [None]
    known, mixed = mixing.mix(documents(spark, texts, sources))
    rows = mixing.taken_words(known, mixed).collect()
    size = {i: len((t or "").split()) for i, t in enumerate(texts)}
    assert {r.doc_id: r["size"] for r in rows} == size and all(r.taken <= 3 * r["size"] for r in rows)
    total = {s: sum(size[i] for i, x in enumerate(sources) if x == s) for s in set(sources)}
    # Two sources are capped at three times their size.
    target = {"a": 3 * total["a"], None: 3 * total[None], "b": sum(size.values()) - 3 * total["a"] - 3 * total[None]}
    for s in target:
        assert abs(sum(r.taken for r in rows if sources[r.doc_id] == s) - target[s]) <= mixing.BLOCK_WORDS
    drawn = mixing.mixed_documents(documents(spark, texts, sources), mixed)
    words = drawn.groupBy("doc_id").agg(F.sum(F.size(F.split(F.trim("text"), " "))).alias("n"))
    assert {r.doc_id: r.n for r in words.collect()} == {r.doc_id: r.taken for r in rows if r.taken}


def test_leaf_quotas_use_every_block_once():
    quotas, shards = [1000, 0, 37, 5], 7
    leaves = [mixing.leaf_quotas(quotas, s, shards, 9) for s in range(shards)]
    assert sum(h for h, _ in leaves).tolist() == quotas
    assert all((b + h == n).all() for (h, b), (_, n) in zip(leaves, leaves[1:]))


@pytest.fixture(scope="module")
def model():
    return pieces.default_model()


def test_pieces_round_trip_and_order(spark, model):
    encoder = pieces.Encoder(model, 3)
    texts = ["", "a", " two  spaces ", "The quick brown fox", "日本語 \U0001f642 ▁ x\n\n\ty", prose(1, 9)]
    for text, found in zip(texts, encoder.encode(texts)):
        whole = pieces.best_segmentations(pieces.marked(text), encoder.vocabulary, encoder.longest, model, 3)
        assert [round(s, 6) for s, _ in found] == [round(s, 6) for s, _ in whole]
    encoded = pieces.encode(documents(spark, ODD), model).select("doc_id", F.explode("segmentations.ids").alias("ids"))
    for r in pieces.decode(encoded, model, "ids").collect():
        assert r.text == (ODD[r.doc_id] or "")


def test_best_segmentations_are_the_best(model):
    vocabulary = {p: (i, -float(i)) for i, p in enumerate(["a", "b", "ab", "ba", "aba"], 1)}

    def ways(word):
        return [[p, *rest] for p in vocabulary if word.startswith(p) for rest in ways(word[len(p):])] if word else [[]]

    scores = sorted((sum(vocabulary[p][1] for p in way) for way in ways("ababa")), reverse=True)
    assert [s for s, _ in pieces.best_segmentations("ababa", vocabulary, 3, model, 5)] == scores[:5]


def test_syncmers(spark):
    texts = [*ODD, prose(2, 400), prose(2, 400)]
    rows = {r.doc_id: r for r in syncmers.compare_with_edits(documents(spark, texts)).collect()}
    order = sorted(rows, reverse=True)
    for i, following in zip(order, [*order[1:], order[0]]):
        text, other = texts[i] or "", texts[following] or ""
        cut = len(text) // 3
        edited = text[:len(text) - cut] + other[:cut]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
    assert rows[len(texts) - 1].near_next == 1 and rows[len(texts) - 1].fingerprint == rows[len(texts) - 2].fingerprint
    assert 0.3 < rows[6].near_edited < 0.7


def test_languages(spark):
    kinds = {"xx": "abcdef", "yy": "efghij", "zz": "ijklmn"}
    langs = [lang for lang in kinds for _ in range(30)] + [None] * 3
    texts = [prose(i, 60, kinds[lang]) if lang else None for i, lang in enumerate(langs)]
    texts[-2:] = ["123 !?", prose(999, 60, "ijklmn")]
    docs = documents(spark, texts, langs=langs)
    found = {r.doc_id: r.lang_pred for r in language_id.identify(docs, language_id.learn(docs.where("doc_id % 3 > 0"))).collect()}
    assert found == {i: lang or ("zz" if i == len(langs) - 1 else "und") for i, lang in enumerate(langs)}
    assert {r.lang_pred for r in language_id.identify(docs, language_id.learn(docs.limit(0))).collect()} == {"und"}


def test_toxicity(spark):
    # "zonkwit" and "quibbler" stand for insults.
    draw = random.Random(4)
    texts, labels = [], []
    for i in range(240):
        words = prose(1000 + i, 40).split()
        if i % 3 == 0:
            words[draw.randrange(40)] = draw.choice(["zonkwit", "quibbler"])
        texts.append(" ".join(words))
        labels.append(int(i % 3 == 0))
    docs = documents(spark, [*texts, None, "", "you are a zonkxwit"])
    known = spark.createDataFrame([(i, y) for i, y in enumerate(labels) if i % 4], "doc_id long, toxic int")
    model = toxicity.learn(docs, known)
    found = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert [int(found[i] >= 0.5) for i in range(240)] == labels
    assert found[240] == found[241] < 0.5
    value = lambda w: model.evidence([w.encode()])[0, 0]
    assert value("z.o.n.k.w.i.t") == value("z o n k w i t") == value("zonkwit") > value("zonkxwit") > value("abcdefg")


def test_urls(spark):
    urls = [None, "no url", "http://A.Example.net/en/1?x=/fr/", "https://x.example.net/de/2#a", "http://net", "http://net/",
            "http://notnet/", "http://www.example.com/de/", "http://b.org/fr/x", "http://b.org/frx"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages).collect()}
    assert found[0][:3] == found[1][:3] == ("", "", None)
    assert found[2] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert found[3][2:] == ("net/", "block") and found[4][1:3] == ("", None) and found[5][2] == "net/"
    assert found[6][2] is None and found[7][2:] == ("example.com/de/", "block")
    assert found[8][2:] == ("org/fr/", "allow") and found[9][2] is None
    assert url_filter.judge(pages.limit(0)).count() == 0


def test_url_templates_learn_from_blocked_pages(spark):
    rows = [(i, f"http://h.test/{'bad' if i % 2 else 'good'}/{i}") for i in range(100)]
    pages = spark.createDataFrame([*rows, (100, "http://h.test/bad/x/1")], "page_id long, url string")
    rules = tuple(("h.test", f"/bad/{i}", "block") for i in range(1, 10))
    found = {r.page_id: r for r in url_filter.judge(pages, rules=rules).collect()}
    assert found[0].verdict == "allow" and found[95].verdict == found[97].verdict == "block"


def test_surrogates(spark):
    # Made-up people, numbers and secrets.
    texts = ["Write to Ann.B@mail.test or ann.b@mail.test.", "Mr. John Smith, +1 (473) 555-2164, 10.1.2.3", "Mrs. Jane Smith",
             "password=abc123def", "card 4041 8949 7460 8795, again 10.1.2.3", "no 12 data 2024-01-02", None, ""]
    docs = documents(spark, texts)
    found = {r.doc_id: (r.n_found, r.text) for r in surrogates.replace_entities(docs, "k").collect()}
    assert found[5] == (0, texts[5]) and found[6] == (0, None) and found[7] == (0, "")
    assert found[0][0] == 2 and "mail.test" not in found[0][1]
    first, second = (w.strip(".") for w in found[0][1].split() if "@" in w)
    assert first == second
    assert found[1][1].startswith("Mr. ") and found[1][1].split(", ")[2] == found[4][1].split("again ")[1] != "10.1.2.3"
    assert found[2][1].split()[1] in surrogates.FIRST["woman"] and found[3][1].startswith("password=")
    assert [len(w) for w in found[4][1].split()[1:5]] == [4, 4, 4, 5]
    assert found == {r.doc_id: (r.n_found, r.text) for r in surrogates.replace_entities(docs, "k").collect()}


def test_surrogates_do_not_run_out(spark):
    # Made-up secrets and people.
    texts = ["password: ********", "password: пароль-мой", "password: 我的密码很长", "password: !!!???!"]
    found = {r.doc_id: r.text for r in surrogates.replace_entities(documents(spark, texts), "k").collect()}
    assert found[0] == texts[0]
    for i in (1, 2, 3):
        assert found[i].startswith("password: ") and not set(texts[i][10:]) <= set(found[i][10:])
    people = spark.range(70_000).select(F.lit("family").alias("kind"), F.translate(
        F.col("id").cast("string"), "0123456789", "abcdefghij").alias("entity"))
    assert surrogates.surrogates(people, "k").select("surrogate").distinct().count() == 70_000


def test_surrogates_follow_the_entity_and_not_its_spelling(spark):
    # Made-up people, numbers and secrets.
    secrets = ["API_KEY=abc123def", "DB_PASSWORD=abc123def", "access_token=abc123def", '{"token": "abc123def"}']
    texts = [*secrets, "Mr. John Smith came. Then John Smith left, and Smith's dog too.", "Mr. Smith", "Mary Jones met Jones",
             "+1 (473) 555-2164", "473-555-2164", "(473) 555-2164 on 2024-01-02", "г-жа Иванова", "г-н Иванов", "SMITH and John"]
    found = [r.text for r in surrogates.replace_entities(documents(spark, texts), "k").orderBy("doc_id").collect()]
    assert all("abc123def" not in t for t in found[:4]) and found[3].startswith('{"token": "') and found[3].endswith('"}')
    words = found[4].split()
    first, family = words[1], words[2]
    assert found[4] == f"Mr. {first} {family} came. Then {first} {family} left, and {family}'s dog too."
    assert first != "John" and family != "Smith" and found[5] == f"Mr. {family}"
    assert not {"Mary", "Jones"} & set(found[6].split()) and found[6].split()[1] == found[6].split()[3]
    national = "".join(c for c in found[8] if c.isdigit())
    assert national != "4735552164" and found[7] == f"+1 ({national[:3]}) {national[3:6]}-{national[6:]}"
    assert found[9] == f"({national[:3]}) {national[3:6]}-{national[6:]} on 2024-01-02"
    assert found[10].split()[1] == found[11].split()[1] + "а" and found[12] == texts[12]


def test_pipeline_stages_tell_rows_with_one_id_apart(spark):
    rows = [(1, "same text"), (1, "same text"), (1, "another text"), (2, "SAME text"), (3, prose(1, 90)), (3, prose(1, 90) + " end")]
    docs = spark.createDataFrame([(i, t, "web", len(t)) for i, t in rows], "doc_id long, text string, source string, n_chars long")
    found = lambda stage, given: sorted((r.doc_id, r.text) for r in stage(spark, given, "").collect())
    assert found(corpus_pipeline.drop_exact_copies, docs) == sorted([rows[2], rows[3], *rows[4:]])
    near = found(corpus_pipeline.drop_near_copies, docs)
    assert len(near) == 3 and rows[2] in near and (1, "same text") in near
    assert found(corpus_pipeline.mix_sources, docs) == sorted(rows)


def test_empty_tables(spark):
    docs = documents(spark, ["x"]).limit(0)
    for frame in (exact_dedup.duplicate_groups(docs), near_dedup.near_duplicates(docs), syncmers.compare_with_edits(docs),
                  line_dedup.drop_repeated_lines(docs, line_dedup.build_index(docs)), surrogates.replace_entities(docs, "k"),
                  mixing.taken_words(*mixing.mix(docs)), toxicity.score(docs, None)):
        assert frame.count() == 0
