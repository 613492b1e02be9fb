"""Common lines, phrases and periodic runs of small made-up texts against plain versions of the same rules."""

import collections
import hashlib
import random
import re
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerframe.llm import skew
from ledgerframe.llm.line_dedup import common_lines_report, drop_common_lines
from ledgerframe.llm.periodic_runs import collapse_runs, find_runs, periodic_runs
from ledgerframe.llm.phrases import collocations

SCHEMA = "doc_id bigint, text string, lang string, places int, found int, n int, phrase int, of_id int, key int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    vocabulary = ["Tree", "tree", "house", "river", "É", "é", "road.", "a,b", "stone!", "İx", "of", "the"]
    some = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    texts = ["\n".join(some(rng.randint(0, 6)) + rng.choice(["", " ", "\t", "\r"]) for _ in range(rng.randint(1, 9))) for _ in range(150)]
    texts += [f"{some(5)} " + f"{some(k)} " * 25 for k in (1, 2, 7, 17, 40)] + ["x" * 300_000, "ab cd " * 30_000, "menu\n" * 20]
    texts += [None, "", "\n", " \n\t", *[f"Menu \n{i}" for i in range(12)]]
    out = [(i, t, (None, "en", "de")[i % 3], 1, 2, 3, 4, 5, 6) for i, t in enumerate(texts)]
    return out + [(None, "no id\nmenu", None, *[None] * 6)] + out[-3:] * 4


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("frequent", [10_000, 20])
def test_lines_of_many_documents_go(docs, rows, monkeypatch, frequent):
    monkeypatch.setattr(skew, "FREQUENT", frequent)
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    documents = {r[:2] for r in rows}
    seen = collections.Counter(k for _, text in documents for k in set(map(key, (text or "").split("\n"))))
    expected = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or seen[key(x)] < 10]
        expected.append((doc_id, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    got = [tuple(r) for r in common_lines_report(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    left = drop_common_lines(docs)
    assert left.columns == docs.columns
    assert collections.Counter(sha(r.text or "") for r in left.collect()) == collections.Counter(e[3] for e in expected)
    assert left.filter("text is null").count() == docs.filter("text is null").count()


def plain_collocations(rows, most, least, top, percent):
    f, n = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            w = re.findall("[^\x20\x09]+", piece)
            n[lang or "und"] += len(w)
            for k in range(1, most + 1):
                f[lang or "und"].update(tuple(w[i : i + k]) for i in range(len(w) - k + 1))
    out = []
    for lang, c in f.items():
        phrases = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        longer = collections.Counter()
        for p, a in phrases.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                longer[part] = max(longer[part], a)
        best = []
        for p, a in phrases.items():
            if not longer[p] or 100 * longer[p] < percent * a:
                score, k = min((1_000_000 * a * a // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("most, least, top, percent", [(3, 10, 2000, 50), (4, 3, 15, 80)])
def test_phrases_match_a_plain_count(docs, rows, most, least, top, percent):
    got = sorted(map(tuple, collocations(docs, most, least, top, percent).collect()))
    assert got == plain_collocations(rows, most, least, top, percent) and got


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    from ledgerframe.llm import phrases

    # made-up counts of a very large corpus
    many = 3_000_000_019
    counts = [("en", "", 0, 9 * many), ("en", "new", 1, many + 7), ("en", "york", 1, many + 1), ("en", "new york", 2, many)]
    frame = spark.createDataFrame(counts, "lang string, phrase string, words int, f bigint")
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: frame)
    (row,) = collocations(frame).collect()
    assert (row.score, row.n) == (1_000_000 * many**2 // ((many + 7) * (many + 1)), 9 * many)


def plain_runs(w):
    found = {}
    for q in range(1, len(w) // 3 + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            if j > i and j + q - i >= max(24, 3 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def test_runs_match_a_comparison_at_every_distance():
    rng = random.Random(3)
    for _ in range(400):
        letters, w = rng.choice([1, 2, 3, 30]), []
        while len(w) < rng.choice([30, 150, 600]):
            short = [rng.randrange(letters) for _ in range(rng.randint(1, 4))] * 40
            part = rng.choice([short[: rng.randint(1, 70)] + [letters], [rng.randrange(letters) for _ in range(rng.randint(1, 90))]])
            w += (part * 8)[: int(len(part) * rng.uniform(0.5, 7))]
        hashes = np.array([(x + 1) * 0x9E3779B97F4A7C15 % 2**64 for x in w], np.uint64)
        assert [tuple(r) for r in find_runs(hashes, len(w)).tolist()] == plain_runs(w)


def test_runs_of_documents(docs, rows):
    expected = []
    for doc_id, text, *_ in rows:
        w = re.findall("[^\x20\x09-\x0d]+", text or "")
        runs = plain_runs(w) if len(w) < 5000 else [(0, len(w), 2)]
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        lines = "".join("%d,%d,%d\n" % r for r in runs)
        expected.append((doc_id, len(runs), *(best or [None] * 3), 1000 * best[1] // best[2] if best else None, sha(lines), sha(kept)))
    assert sum(e[1] for e in expected) > 5
    assert sorted(map(tuple, periodic_runs(docs).collect()), key=str) == sorted(expected, key=str)
    left = collapse_runs(docs)
    assert left.columns == docs.columns
    changed = {e[0]: e[-1] for e in expected if e[1]}
    before = {r[0]: r[1] for r in rows}
    for r in left.collect():
        assert sha(r.text) == changed[r.doc_id] if r.doc_id in changed else r.text == before[r.doc_id]


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (common_lines_report(none), drop_common_lines(none), collocations(none), periodic_runs(none), collapse_runs(none)):
        assert result.count() == 0
