"""Line removal, rearranged texts and the source audit against brute force on small invented texts."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from offerlytics.llm import divergence, infilling, repeated_lines
from tests.llm.test_corpus import SCHEMA, words

MENU = "  Home | NEWS\t"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    shared = [MENU, "home | news", "Ärger", "ärger", "x", "", " \t", "(c) 2020"] + [words(k, 2) for k in range(40)]
    texts = [None, "", "\n", MENU, "a\n\nb\n", "no line feed", words(1, 20000).replace(" b", "\nb"), "<P>\nx\n", "\r\n\x0b\n"]
    texts += ["\n".join(draw.choices(shared, k=draw.randint(1, 30))) for _ in range(300)]
    texts += ["\n".join(["home | news"] * 500 + [words(k, 9)]) for k in range(5)]
    found = [(k, text, ["en", "fr", None, "de"][k % 4], ["b", None, "a"][k % 3], None, "x", "y") for k, text in enumerate(texts)]
    return found + found[9:12] + [(None, "home | news", "en", "b", None, "x", "y"), (9, "another\nx", "en", "b", None, "x", "y")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_common_lines_go_from_every_document(spark, docs, rows):
    def key(line):
        return line.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)})

    found = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            found[key(line)].add((doc_id, text))
    for least, chars, batch in ((10, 1, 1000), (60, 1, 7), (10, 6, 7)):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)  # keys go on over many batches
        expected = []
        for doc_id, text, *_ in rows:
            lines = (text or "").split("\n")
            kept = [line for line in lines if len(key(line)) < chars or len(found[key(line)]) < least]
            expected.append((str(doc_id), len(lines), len(lines) - len(kept), "\n".join(kept)))
        bitmaps = repeated_lines.keep_bitmaps(docs, least, chars)
        got = [(str(r["doc_id"]), *r[1:]) for r in repeated_lines.without_lines(docs, bitmaps).collect()]
        assert sorted(got) == sorted(expected)
    assert repeated_lines.keep_bitmaps(docs.limit(0)).count() == 0


def test_rearranged_texts_are_cut_at_lines_and_restored(docs, rows):
    texts = {(str(r[0]), r[1] or "") for r in rows}
    found = infilling.infilling_texts(docs, seed=7, rate=80, suffix_first=50)
    found = found.withColumn("restored", infilling.original_of(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows) and {(str(r["doc_id"]), r["restored"]) for r in found} == texts
    assert Counter(r["form"] for r in found).keys() == {"plain", "psm", "spm"}
    for r in found:
        text = r["restored"]
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        draws = sha256(f"7:{'' if r['doc_id'] is None else r['doc_id']}".encode()).hexdigest()
        one, other, chance, order = (int(draws[k:k + 8], 16) for k in (0, 8, 16, 24))
        assert r["n"] == len(lines)
        if not text or "<P>" in text or chance % 100 >= 80:
            assert tuple(r)[2:5] == ("plain", None, None) and r["output"] == text
            continue
        low, high = sorted((one % (len(lines) + 1), other % (len(lines) + 1)))
        prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
        assert (r["prefix_chars"], r["middle_chars"]) == (len(prefix), len(middle))
        assert r["output"] == (f"<S>{suffix}<P>{prefix}<M>{middle}" if order % 100 < 50
                               else f"<P>{prefix}<S>{suffix}<M>{middle}")
    assert infilling.infilling_texts(docs.limit(0)).count() == 0


def audit(rows, least, most):
    """The same report by counting everything."""
    documents, times, out = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [term.translate({c: c + 32 for c in range(65, 91)}) for term in terms]
        documents[lang or ""].update(set(terms))
        times[lang or "", source or ""].update(terms)
    for lang, found in documents.items():
        kept = [term for term, n in found.items() if n >= least]
        own = {source: counts for (of, source), counts in times.items() if of == lang}

        def share(counts):
            total = sum(counts[term] for term in kept)
            return {term: 1 + 1000000000 * (counts[term] + 5) // (total + 5 * len(kept)) for term in kept}

        whole = share(sum(own.values(), Counter()))
        for source, counts in own.items():
            p = share(counts)
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), other.encode()) for other, q in
                     ((other, share(own[other])) for other in own if other != source)]
            terms = [(whole[t] - p[t], t.encode()) for t in kept if counts[t] and p[t] > whole[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                out |= {(lang, source, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(ranked)}
    return out


def test_source_audit_equals_a_full_count(spark, docs, rows):
    long_terms = [(k, f"Überall {'verylongword' * 4} {'verylongword' * 3}x{k % 2} w{k}", "en", "a", None, "", "") for k in range(40)]
    table = docs.unionByName(spark.createDataFrame(long_terms, SCHEMA))
    for least, most in ((10, 50), (30, 3), (10**6, 5)):
        found = divergence.source_divergence(table, least, most).collect()
        assert len(found) == len(set(found)) and set(map(tuple, found)) == audit(rows + long_terms, least, most)
    assert divergence.source_divergence(table.limit(0)).count() == 0
