"""Corpus operators on small invented texts: nulls, empty and repeated rows, further columns, empty tables."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from offerlytics.llm import (components, fingerprints, html_pages, language_id, mixing, near_duplicates, quality, sentencepieces,
                             suffixes, toxicity, vectors)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string, size string"


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abdeiklmnorstu", k=draw.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    shared, base = words(1, 90), words(2, 120)
    texts = [None, "", " \n\t", "One", "one", base, base, base.replace(" ", "  ", 3), base + " more", shared,
             words(3, 60) + " " + shared + " " + words(4, 50), words(5, 3000), "naïve ½ 日本語   x\ny", "9 + 9"]
    return spark.createDataFrame(
        [(k, text, ["en", "fr", None][k % 3], ["b", None, "a"][k % 3], None, "x", "y") for k, text in enumerate(texts)],
        SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library_and_cover_the_source(docs, texts, model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = sentencepieces.encode_documents(docs, model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]]
        assert row["ids"] == library.encode(text) and row["decoded"] == library.decode(row["ids"])
        assert row["offsets"] == sorted(row["offsets"]) and row["offsets"][-1] == len(text.encode())


def test_normalisation_follows_the_character_map(model):
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    proto = sentencepieces.sentencepiece_model_pb2.ModelProto.FromString(open(model, "rb").read())
    proto.normalizer_spec.CopyFrom(sentencepieces.sentencepiece_model_pb2.ModelProto.FromString(
        rules.serialized_model_proto()).normalizer_spec)
    encoder = sentencepieces.Encoder(proto.SerializeToString())
    for text in ("ｱﾊﾟｰﾄ  Ⅷ x½", " a  b ", "ﬁ ㍿\tx", ""):
        ids, offsets = encoder.encode([text])
        assert ids[0].tolist() == encoder.decoder.encode(text)
        assert offsets[0].max() <= len(text.encode())


def test_wrapper_extracts_the_article(spark):
    page = ('<html><head><title>t</title><script>var a="<p>no</p>";</script></head><body><nav><li>Home<li>News</nav>'
            '<div class="cookie-notice">We use</div><article><h1>{0} &amp; co</h1><p>First <b>b</b>old<p>{1}</article>'
            '<section id="comments"><p>Nice</p></section><footer>(c)</footer></body></html>')
    rows = [(k, f"http://h.example/{k}", page.format(f"T{k}", words(k, 5)), 1) for k in range(30)]
    pages = spark.createDataFrame([*rows, (98, None, None, 1), (99, "x", "plain  text", 1)],
                                  "page_id long, url string, html string, text int")
    wrappers = html_pages.infer_wrappers(pages)
    assert wrappers.where("host = 'h.example'").first()["trees"] == 30
    found = {r["page_id"]: r["text"] for r in html_pages.main_texts(pages, wrappers).collect()}
    assert found[7] == f"T7 & co First bold {words(7, 5)}" and found[98] == "" and found[99] == "plain text"
    assert html_pages.infer_wrappers(pages.limit(0)).count() == 0


@pytest.mark.parametrize("pages", [1, 2, 12])
def test_the_whole_article_stays_however_many_pages_there_are(spark, pages):
    page = ('<nav>Menu</nav><article><h2>Conclusion</h2><section class="commentary"><p>{}</section>'
            '<div class="legal-analysis">Same everywhere</div><div class="ad-box">Buy</div></article>')
    rows = [(k, "http://a.example/", page.format(words(k, 9))) for k in range(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = html_pages.main_texts(table, html_pages.infer_wrappers(table)).collect()
    assert {r["page_id"]: r["text"] for r in found} == {
        k: f"Conclusion {words(k, 9)} Same everywhere" for k in range(pages)}


def test_wrapper_finds_the_text_where_no_tag_names_it(spark):
    page = ('<div><ul><li>Home<li>News<li>Contact</ul></div><h3>The Daily</h3><table><tr><td><h1>{}</h1>{}</table>'
            '<div>All rights reserved</div>')
    rows = [(k, "http://b.example/", page.format(words(k, 3), "".join(f"<p>{words(100 * k + n, 20)}" for n in range(k % 4 + 1))))
            for k in range(60)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = html_pages.main_texts(table, html_pages.infer_wrappers(table)).collect()
    assert {r["page_id"]: r["text"] for r in found} == {
        k: " ".join([words(k, 3), *(words(100 * k + n, 20) for n in range(k % 4 + 1))]) for k in range(60)}


def test_mix_takes_exact_quotas_and_repeats(docs, texts):
    sized = mixing.sized_documents(docs, (5, 2, 1), 1.5, 2.0)
    pieces = mixing.mixed_pieces(sized, block_words=64, shards=4)
    rows = mixing.taken_words(sized, pieces).collect()
    assert len(rows) == len(texts) and all(r["taken"] <= 2 * r["size"] for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r["source_size"]] += r["taken"]
        target[r["source_size"]] = r["target"]
    assert all(abs(taken[k] - target[k]) <= 0.02 * target[k] + 1 for k in target)
    assert sorted(mixing.mixed_pieces(sized, 64, 4).collect()) == sorted(pieces.collect())
    mixed = mixing.mixed_texts(docs, pieces)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(taken.values())
    order, shards = [r["doc_id"] for r in mixed.collect()], {}
    assert {(r["doc_id"], k) for r in rows for k in r["shards"]} == {(r["doc_id"], r["shard"]) for r in pieces.collect()}
    for r in pieces.groupBy("shard", "doc_id", "round").agg(F.min("place").alias("place")).orderBy("place").collect():
        shards.setdefault(r["shard"], []).append(r["doc_id"])
    assert len(order) == sum(map(len, shards.values())) and len(shards) == 4
    assert all(any(order[k:k + len(own)] == own for k in range(len(order))) for own in shards.values())
    empty = mixing.sized_documents(docs.limit(0), (5, 2, 1), 1.5, 2.0)
    assert mixing.taken_words(empty, mixing.mixed_pieces(empty)).count() == 0


def test_fingerprints_tell_and_locate_edits():
    text = "\n".join(words(k, 12) for k in range(40))
    lines = text.split("\n")
    lines[20] = words(99, 12)
    old, new = map(fingerprints.fingerprint, (text, "\n".join(lines)))
    assert fingerprints.fingerprint(text) == old and fingerprints.likeness(old, old) == 1
    assert 0.9 < fingerprints.likeness(old, new) < 1 and fingerprints.edited_paragraphs(old, new) == [20]
    assert fingerprints.likeness(old, fingerprints.fingerprint(words(7, 90))) < 0.05
    assert fingerprints.fingerprint(None) == fingerprints.fingerprint("")
    assert fingerprints.likeness(fingerprints.fingerprint(""), old) < 0.01


def shingles(text: str, width: int) -> set:
    found = text.translate({c: c + 32 for c in range(65, 91)}).encode().split()
    return {tuple(found[k:k + width]) for k in range(max(1, len(found) - width + 1))} if found else set()


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = {k: shingles(text, 3) for k, text in texts.items()}
    group = {k: k for k in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_duplicates.near_duplicates(docs, 3, 85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        k: (len(sets[k]), group[k], group[k] == k) for k in texts}


def test_near_duplicates_are_complete_among_many_similar_documents(spark):
    """Variants of one form are alike, but only the two copies of each variant are near duplicates."""
    draw, form, rows = random.Random(6), words(6, 150).split(), []
    for variant in range(400):
        text = list(form)
        for copy in range(2):
            for place in draw.sample(range(150), 4 - copy):
                text[place] = f"v{variant}c{copy}p{place}"
            rows.append((2 * variant + copy, " ".join(text)))
    sets = [shingles(text, 3) for _, text in rows]
    group = list(range(len(rows)))
    for _ in range(2):
        for a, one in enumerate(sets):
            for b in range(a):
                both = len(one & sets[b])
                if 100 * both >= 85 * (len(one) + len(sets[b]) - both):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == dict(enumerate(group))


def counted(monkeypatch, module) -> list[tuple[str, int]]:
    """Name and number of rows of each table that ``module`` stores from now on."""
    found, store = [], module.stored

    def stored(df, name):
        out = store(df, name)
        found.append((name, out.count()))
        return out

    monkeypatch.setattr(module, "stored", stored)
    return found


def test_variants_of_one_form_are_compared_few_times(spark, monkeypatch):
    draw, form, rows = random.Random(8), words(8, 150).split(), []
    for variant in range(600):
        text = list(form)
        for place in draw.sample(range(150), 6):
            text[place] = f"v{variant}p{place}"
        rows.append((variant, " ".join(text)))
    tables = counted(monkeypatch, near_duplicates)
    near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85)
    assert sum(count for name, count in tables if name == "candidates") < 20 * len(rows)


def test_signatures_join_once_per_document(spark, monkeypatch):
    """However many trees a document shares a region in, it is one row of the table that its signature is joined to."""
    tables = counted(monkeypatch, near_duplicates)
    common = " ".join(f"w{k}" for k in range(80))
    rows = [(k, f"{common} end{k}") for k in range(5)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85)
    assert {r["component_id"] for r in found.collect()} == {0}
    assert dict(tables)["places"] == 5 < dict(tables)["shared_regions"]


def test_components_of_paths_and_stars(spark):
    path = [(k, k + 1) for k in range(1000, 1200)]
    links = path + [(5, k) for k in range(6, 300)] + [(299, 3), (2000, 2000), (1200, 1000), (1, 2), (2, 1)]
    found = components.components(spark.createDataFrame(links, "one long, other long")).collect()
    group = dict.fromkeys(range(1000, 1201), 1000) | dict.fromkeys([3, *range(5, 300)], 3) | {1: 1, 2: 1}
    assert sorted(tuple(row) for row in found) == sorted(group.items())
    assert not components.components(spark.createDataFrame([], "one long, other long")).count()


def test_starts_of_passages_are_stored_only_once_sorted(spark, monkeypatch):
    shared, tables, store = words(9, 100), [], suffixes.stored
    monkeypatch.setattr(suffixes, "stored", lambda df, name: tables.append(df.columns) or store(df, name))
    rows = [(k, f"{words(100 + k, 30)} {shared[10 * k:10 * k + 90]} {words(200 + k, 30)}") for k in range(20)]
    assert suffixes.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), 60).count()
    assert not [columns for columns in tables if "start" in columns and "repeated" not in columns]


def test_repeated_passages_equal_brute_force(docs, texts):
    length, raw = 60, {k: text.encode() for k, text in texts.items()}
    seen = Counter(text[k:k + length] for text in raw.values() for k in range(len(text) - length + 1))
    for row in suffixes.without_repeats(docs, length).collect():
        text = raw[row["doc_id"]]
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - length + 1):
            if seen[text[k:k + length]] > 1:
                gone[k:k + length] = True
        assert row["kept"] == bytes(b for b, out in zip(text, gone) if not out) and row["n_removed"] == gone.sum()


def test_frequent_kinds_join_like_others(spark):
    rows = suffixes.stored(spark.createDataFrame([(k % 3 if k < 3000 else k, k) for k in range(5000)], "key long, n long"), "test_rows")
    kinds = suffixes.stored(rows.groupBy("key").agg(F.count("*").alias("rows"), F.min("n").alias("low")).where("key % 2 = 0"),
                            "test_kinds")
    assert kinds.where(F.col("rows") * suffixes.FREQUENT > 5000).count() == 2
    found = suffixes.with_kinds(rows, kinds, ["key"], 5000)
    assert sorted(found.collect()) == sorted(rows.join(kinds.drop("rows"), "key").collect())


def test_multikey_quicksort_orders_rows():
    rows = np.random.default_rng(3).integers(0, 9, (5000, 3))
    assert (rows[suffixes.multikey_quicksort(rows)] == rows[np.lexsort(rows.T[::-1])]).all()


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    x = centres[rng.integers(0, 12, 300)] + rng.normal(size=(300, 8)) * 0.2
    x[10:20] = x[3]
    rows = [(k, v.tolist(), k % 2) for k, v in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, x[3].tolist(), None), (904, [], 0)]
    found = vectors.linked_vectors(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int"),
                                   0.93, rows_per_cell=50)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2) & ~np.eye(300, dtype=bool)
    group = np.arange(300)
    for _ in range(300):
        group = np.minimum(group, np.where(linked, group, 999).min(1))
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found.collect()}
    assert got == {k: (int(linked[k].sum()), int(group[k])) for k in range(300)} | {row[0]: (0, row[0]) for row in odd}


def test_models_learn_and_stay_defined(docs):
    profiles = np.array([language_id.trigrams(words(k, 40).replace("a", "ä" if k % 2 else "a")) for k in range(60)])
    known = language_id.fit(profiles, np.array(["de" if k % 2 else "en" for k in range(60)]))
    assert known.predict([words(77, 40).replace("a", "ä"), None, "9 + 9"])[0][0] == "de"
    assert known.predict([None, "9 + 9"]) == [("und", 0.0)] * 2
    assert language_id.train(docs.limit(0)).predict(["text"]) == [("und", 0.0)]

    rows = [toxicity.terms(words(k, 50) + (" idiot" if k % 3 == 0 else "")) for k in range(300)]
    toxic = toxicity.fit(rows, np.array([float(k % 3 == 0) for k in range(300)]))
    assert toxic.score(words(999, 50) + " idiot") > 0.5 > toxic.score(words(999, 50)) and 0 <= toxic.score(None) <= 1
    assert toxicity.fit([], np.zeros(0)).score("text") == 0.5

    labelled = docs.crossJoin(docs.select(F.col("doc_id").alias("k"))).select(
        quality.text_statistics(F.when(F.col("k") % 2 == 0, F.upper("text")).otherwise(F.col("text"))).alias("statistics"),
        (F.col("k") % 2).cast("int").alias("quality"))
    judge = quality.train(labelled)
    good, bad, empty = judge.score(np.stack([quality.statistics(t) for t in (words(8, 80), words(8, 80).upper(), None)]))
    assert good > 0.7 > bad and 0 <= empty <= 1
    assert 0 <= quality.train(labelled.limit(0)).score(np.stack([quality.statistics("text")]))[0] <= 1


def test_toxicity_learns_pairs_of_terms_that_tell_nothing_alone():
    """Invented texts: each insult is toxic with one of two groups only, and all four words are as common in clean texts."""
    def rows(seeds):
        for k in seeds:
            insult, group = k % 2, k // 2 % 2
            text = words(k, 30).split()
            text[k % 7] = ("grobian", "tolpatsch")[insult]
            text[10 + k % 11] = ("bakers", "sailors")[group]
            yield " ".join(text), float(insult == group)

    texts, toxic = zip(*rows(range(800)))
    model = toxicity.fit([toxicity.terms(text) for text in texts], np.array(toxic))
    assert np.mean([(model.score(text) >= 0.5) == mark for text, mark in rows(range(1000, 1400))]) > 0.98
