"""Each corpus operator on small made-up rows against a plain version of the same rule."""

import collections
import hashlib
import os
import random
import re
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerframe.llm import near_duplicates as near
from ledgerframe.llm import substring_dedup, vector_duplicates, vector_search
from ledgerframe.llm.licenses import find_licenses
from ledgerframe.llm.mixing import FRAME, frame_schedule, mixed_documents, mixing_order
from ledgerframe.llm.near_duplicates import drop_near_duplicates, near_duplicates
from ledgerframe.llm.packing import TOKENIZER_FILE, pack_documents, pack_stretches, two_fit_plan
from ledgerframe.llm.personal_data import personal_data_report, redact_documents
from ledgerframe.llm.quality import good_documents, score_documents
from ledgerframe.llm.sharding import shard_documents
from ledgerframe.llm.vector_duplicates import linked_pairs
from ledgerframe.llm.vector_search import nearest_vectors
from ledgerframe.llm.words import mix, words

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard string, spans string"


def make_texts() -> dict[int, str | None]:
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("aeiou") + rng.choice("nrstl") for _ in range(rng.randint(1, 4)))
    long = [word() for _ in range(300)]
    passage = " ".join(word() for _ in range(40))
    texts = [" ".join(word() for _ in range(rng.randint(1, 120))) for _ in range(30)]
    texts += [" ".join(long)] * 3 + [" ".join(w if i % k else "x" for i, w in enumerate(long)) for k in (50, 60, 70)]
    texts += [f"{word()} {passage} {word()}" for _ in range(4)] + ["ab " * 100, "", "  \n", None, "one", "One", "é\tü", "İ İstanbul Kİ"]
    # made-up personal data and license lines
    texts += ["call +1 (202) 555-0147 or a.b@c.example.org_x@y.example", "ip 10.0.0.1.2.3.4.5 and 999.1.1.1.1, card 4111 1111-1111 1111"]
    texts += ["Licensed under CC BY-NC 4.0. All rights reserved.", "GNU General Public License, released under the MIT license"]
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return make_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i == 3 else "en", f"s{i % 3}" if i % 7 else None, None, "x", "y") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return re.findall("[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("hot", [1000, 2])
def test_repeated_windows_are_removed(docs, texts, monkeypatch, hot):
    monkeypatch.setattr(substring_dedup, "HOT", hot)
    seen = collections.Counter(tuple(w[i : i + 35]) for w in map(split, texts.values()) for i in range(len(w) - 34))
    for row in substring_dedup.repeated_words(docs).collect():
        w = split(texts[row.doc_id])
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        assert tuple(row)[1:] == (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = [x.lower() for x in split(t)]
        sets[i] = set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set()
    root = {i: i for i in texts}
    for i in texts:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = {k: a if r == b else r for k, r in root.items()}
    got = near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), root[i], root[i] == i) for i in texts}
    assert len(got) == len(texts)


@pytest.mark.parametrize("size", [1, 2, 5])
def test_shingle_sets_match_a_plain_version(texts, size):
    # long texts in between, so that the sets are made in several steps
    texts = [*texts.values(), "a b " * 40000, "", None, "c d e " * 30000, "one two"]
    got = list(near._sets(pa.array(texts), size))
    assert len(got) == len(texts)
    for text, found in zip(texts, got):
        h = words(pa.array([text], pa.string()), lower=True).hash
        plain = set()
        for i in range(max(1, len(h) - size + 1) if len(h) else 0):
            x = mix(h[i : i + 1])
            for k in range(1, size):
                later = h[i + k : i + k + 1] if i + k < len(h) else np.zeros(1, np.uint64)
                x = mix(x * np.uint64(0x9E3779B97F4A7C15) + later)
            plain.add(int(x[0]))
        assert found.tolist() == sorted(plain)


def test_one_of_repeated_rows_stays(docs):
    left = drop_near_duplicates(docs.union(docs.filter("doc_id = 30")))
    assert left.columns == docs.columns
    assert left.filter("doc_id between 30 and 35").count() == 1


def test_different_texts_under_one_id_are_judged_apart(spark):
    # made-up texts: 1 has a copy under 2 and a text of its own, and one copy has no id
    other = " ".join(f"w{i}" for i in range(40))
    rows = [(1, "a b c d e f g h"), (1, other), (2, "a b c d e f g h"), (None, f"{other} x"), (3, other + " y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = drop_near_duplicates(docs, size=2)
    assert sorted(map(tuple, left.collect()), key=str) == sorted([rows[0], rows[1], rows[3]], key=str)


def test_formats_and_redaction(docs):
    found = {r.doc_id: r for r in personal_data_report(docs).collect()}
    phone, other = (found[i] for i in sorted(found)[-4:-2])
    assert phone.spans == "email:26:43,email:43:55,phone:5:22"
    assert (other.n_ip, other.n_card) == (2, 1)
    clean = {r.doc_id: r.text for r in redact_documents(docs).collect()}
    assert clean[phone.doc_id] == "call [PHONE] or [EMAIL][EMAIL]"
    assert clean[3] is not None and len(clean) == len(found)


def test_shards_are_even_and_gapless(docs, texts):
    rows = shard_documents(docs).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        slots[r.shard].append(r.slot)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in rows if r.doc_id in (30, 31, 32)}) == 1


def test_large_links_fill_few_shards_and_small_ones_stay_whole(spark):
    # made-up texts: a third of the rows are one text, the others come in groups of 1 to 6 copies
    texts = ["hot"] * 4000 + [f"group {g}" for g in range(2300) for _ in range(g % 6 + 1)]
    for kept in (texts, [t for t in texts if t == "hot" or int(t[6:]) % 6]):
        docs = spark.createDataFrame(list(enumerate(kept)), "doc_id bigint, text string")
        shards, sizes = collections.defaultdict(collections.Counter), collections.Counter()
        for r in shard_documents(docs).select("doc_id", "shard").collect():
            shards[kept[r.doc_id]][r.shard] += 1
            sizes[r.shard] += 1
        assert max(sizes.values()) - min(sizes.values()) <= 1
        hot = shards.pop("hot")
        if kept is texts:  # unlinked rows leave room
            assert len(hot) == 3 and all(len(s) == 1 for s in shards.values())
        else:  # where all rows are linked, some link must cross the end of each shard
            assert sum(n for _, n in hot.most_common(3)) >= 3990 and sum(len(s) > 1 for s in shards.values()) <= 7


def test_every_source_stays_within_one_block_of_its_weight(spark, docs):
    weights = {"a": 0.5, "b": 0.31, "c": 0.15, "d": 0.04}
    plan = frame_schedule(spark.createDataFrame(list(weights.items()), "source string, weight double")).collect()
    assert sorted(p for r in plan for p in r.places) == list(range(FRAME))
    for r in plan:
        for t in range(FRAME + 1):
            assert abs(sum(p < t for p in r.places) - t * r.share / FRAME) < 1
    order = mixing_order(docs).collect()
    assert sorted(r.position for r in order) == list(range(docs.count()))
    assert sorted(map(str, mixed_documents(docs).collect())) == sorted(map(str, docs.collect()))


def test_licenses(docs):
    rows = {r.doc_id: r for r in find_licenses(docs).collect()}
    cc, gpl = (rows[i] for i in sorted(rows)[-2:])
    assert (cc.n_words, cc.n_base, cc.first_word, cc.last_word, cc.base_labels) == (10, 2, 2, 7, "cc-by,reserved")
    assert cc.labels == "cc-by,cc-by-nc-4.0,reserved" and gpl.labels == "gpl,mit"
    assert rows[0].score == 0 and rows[0].labels == "" and rows[0].first_word is None


def test_packing_is_a_round_trip(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in pack_documents(docs, path, capacity=64).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t in texts.items():
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        assert sum(r.length for r in pieces[i]) == len(ids)
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in pieces[i])
    for places in sequences.values():
        ends = [a + n for a, n in sorted(places)]
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_packed_sequences_keep_the_mix(spark, monkeypatch):
    # made-up texts: nine in ten are from one source
    rows = [(i, f"tree house river road {i}", "small" if i % 10 == 0 else "large") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    monkeypatch.setattr(corpus_pipeline, "mixed_documents", partial(mixed_documents, block_bytes=300, stretch_blocks=40))
    monkeypatch.setattr(corpus_pipeline, "pack_stretches", partial(pack_stretches, capacity=64))
    packed = corpus_pipeline.pack_sequences(spark, corpus_pipeline.mix_sources(spark, docs, ""), "").collect()
    assert sorted(r.doc_id for r in packed) == list(range(4000))
    assert len({(r.sequence_id, r.offset) for r in packed}) == 4000
    last = max(r.sequence_id for r in packed)
    assert {r.sequence_id for r in packed} == set(range(last + 1))
    weight = 1 / (1 + 9**0.7)
    for part in (0.1, 0.25, 0.4):
        start = [r.doc_id % 10 == 0 for r in packed if r.sequence_id < part * last]
        assert abs(sum(start) / len(start) - weight) < 0.03


def test_two_documents_replace_the_smallest():
    counts = np.bincount([60, 20, 30, 16, 24], minlength=101)
    assert two_fit_plan(counts).query("sequence == 0")["size"].sum() == 100


def vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(120, 8)).astype("float32")
    x[40:60] = x[0] + 0.05 * rng.normal(size=(20, 8))
    x[60:64] = x[1]
    rows = [(i, v.tolist(), None if i == 5 else i % 2 if i < 40 else 0) for i, v in enumerate(x)]
    rows += [(200, None, 0), (201, [0.0] * 8, 0), (202, [float("nan")] * 8, 0), (203, [None] * 8, 0), (204, [], 0)]
    return rows, spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")


def test_vectors_match_brute_force(spark):
    rows, df = vectors(spark)
    good = [(i, np.array(v, float), label) for i, v, label in rows if v and None not in v and np.isfinite(v).all()]
    got = collections.defaultdict(list)
    for r in nearest_vectors(df, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append((-r.score, r.vec_id))
    whole = [(i, np.floor(256 * v).astype(int)) for i, v, _ in good]
    assert got == {i: sorted((-int(a @ b), j) for j, b in whole if j != i)[:5] for i, a in whole if i % 50 == 0}
    links, root = collections.Counter(), {r[0]: r[0] for r in rows}
    for i, a, x in good:
        for j, b, y in good:
            if i != j and x == y and x is not None and a.any() and b.any() and a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.98:
                links[i] += 1
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_duplicates.vector_duplicates(df).collect()}
    assert found == {i: (links[i], root[i], root[i] == i) for i in root}


@pytest.mark.parametrize("spread", [0, 0.02, 0.2, 2])
def test_linked_pairs_are_all_found(spread):
    # made-up vectors: from equal ones, over tight groups, to ones far from each other
    rng = np.random.default_rng(3)
    x = rng.normal(size=(6, 16))[rng.integers(0, 6, 300)] + spread * rng.normal(size=(300, 16))
    x /= np.linalg.norm(x, axis=1)[:, None]
    for a, b in ((x, x), (x[:200], x[200:]), (x[:1], x[1:])):
        i, j = linked_pairs(a, b, 0.98001)
        assert set(zip(i.tolist(), j.tolist())) == set(zip(*(c.tolist() for c in np.nonzero(a @ b.T >= 0.98001))))


def test_far_vectors_are_compared_once(monkeypatch):
    # made-up vectors without groups
    x = np.random.default_rng(5).normal(size=(400, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    compared, distances = [], vector_duplicates._distances
    monkeypatch.setattr(vector_duplicates, "_distances", lambda a, b: compared.append(len(a) * len(b)) or distances(a, b))
    linked_pairs(x[:200], x[200:], 0.98)
    assert sum(compared) < 1.5 * 200 * 200


@pytest.mark.parametrize("rows", [3, 5, 400])
def test_only_the_best_rows_are_scored_exactly(monkeypatch, rows):
    # made-up vectors without groups, some of them equal and some ids repeated
    rng = np.random.default_rng(4)
    x = rng.integers(-300, 300, (rows, 32))
    x[rows // 2 :: 3] = x[0]
    ids = np.arange(rows) // 2 * 2
    scored, dots = [], vector_search._dots
    monkeypatch.setattr(vector_search, "_dots", lambda a, i, b, j: scored.append(len(i)) or dots(a, i, b, j))
    i, j, score = vector_search.block_top(ids[:50], x[:50], ids, x, 5)
    for n in range(min(50, rows)):
        plain = sorted((-int(x[n] @ x[m]), int(ids[m])) for m in range(rows) if ids[m] != ids[n])[:5]
        assert [(-int(s), int(ids[m])) for m, s in zip(j[i == n], score[i == n])] == plain
    if rows == 400:
        assert sum(scored) < 50 * rows / 4


def test_quality_on_documents_not_learned_from(spark):
    rng = random.Random(1)
    fair = [" ".join(rng.choice(["tree", "house", "river", "road", "stone"]) for _ in range(40)) for _ in range(200)]
    # every second text is made up as junk
    rows = [(i, t.upper().replace(" ", "!! ") if i % 2 else t, "en", "s", 1) for i, t in enumerate(fair)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, scores int")
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(120)], "doc_id bigint, quality int, toxic int")
    left = good_documents(docs, labels)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.filter("doc_id >= 120").collect()} == set(range(120, 200, 2))


def test_empty_tables_give_empty_results(spark, none):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    results = [
        substring_dedup.repeated_words(none), near_duplicates(none), personal_data_report(none), shard_documents(none),
        find_licenses(none), pack_documents(none, path), mixing_order(none), score_documents(none, labels),
        vector_duplicates.vector_duplicates(vectors(spark)[1].limit(0)), nearest_vectors(vectors(spark)[1].limit(0), F.lit(True)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


CLASHING = ["node", "key", "keys", "row", "_row", "_r", "_key", "row_key", "_turn", "turn", "part", "scores", "spans_", "component", "count", "c", "least"]


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up odd rows: nulls in every column, repeats, very long texts, and columns named like the operators' own."""
    rng = random.Random(8)
    many = " ".join(f"w{rng.randint(0, 10**6)}" for _ in range(60_000))
    rows = [(i, "tree house river " * 20 + str(i // 2), "en", "s") for i in range(12)]
    rows += [(20, many, "en", "s"), (21, many, None, None), (22, "x" * 400_000, "en", "t"), (23, "1" * 50_000, "en", "t")]
    rows += [(24, "", "en", "s"), (25, None, "en", None), (None, "tree of no id", "en", "s"), (None, None, None, None)]
    rows += rows[:1] * 3 + rows[-1:]
    schema = "doc_id bigint, text string, lang string, source string, " + ", ".join(f"`{c}` int" for c in CLASHING)
    return spark.createDataFrame([r + (7,) * len(CLASHING) for r in rows], schema).repartition(3)


def test_odd_rows_are_each_reported_once(odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    ids = collections.Counter(r.doc_id for r in odd.select("doc_id").collect())
    results = {
        "repeated words": substring_dedup.repeated_words(odd), "near duplicates": near_duplicates(odd),
        "personal data": personal_data_report(odd), "shards": shard_documents(odd), "licenses": find_licenses(odd),
        "pieces": pack_documents(odd, path).filter("piece = 0"), "mix": mixing_order(odd),
    }
    for name, result in results.items():
        assert collections.Counter(r.doc_id for r in result.select("doc_id").collect()) == ids, name


def test_odd_documents_keep_their_columns(spark, odd):
    labels = spark.createDataFrame([(0, 1, 0), (0, 1, 0), (1, None, None), (None, 0, 1), (24, 0, None)], "doc_id bigint, quality int, toxic int")
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(mixed_documents(odd)) == rows(odd)
    short = odd.filter("length(text) < 1000 or text is null")
    assert rows(redact_documents(short)) == rows(short)
    for df in (good_documents(odd, labels), drop_near_duplicates(odd)):
        assert df.columns == odd.columns
        assert set(rows(df)) <= set(rows(odd))
    assert {r.doc_id for r in drop_near_duplicates(odd).select("doc_id").collect()} == {*range(0, 12, 2), 20, 22, 23, 24, 25, None}
