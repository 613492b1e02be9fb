"""Quality of documents, learned by co-training a text view and a metadata view."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from ledgerframe.llm.storage import free_name
from ledgerframe.llm.words import chunks, owner, words
from ledgerframe.session import read_table

#: Labelled documents to learn from, and others to exchange pseudo-labels on.
LABELLED, POOL = 8000, 8000
ROUNDS = 3
#: Certainty from which a view passes a pseudo-label on.
CONFIDENT = 0.97
TEXT_FEATURES, PAGE_FEATURES = 1 << 16, 1 << 10
#: A text feature counts if so many learning documents hold it.
MIN_DOCUMENTS = 5
#: ASCII punctuation: marks beside a word are words of their own.
MARKS = tuple(b for b in range(0x21, 0x7F) if not chr(b).isalnum())
METADATA = ("lang", "source")

Rows = tuple[np.ndarray, np.ndarray]  # features of all rows, and where each row's begin


def _text_view(texts: pa.Array) -> Rows:
    """Distinct hashed words and marks of each text."""
    w = words(texts, lower=True, marks=MARKS)
    pairs = np.unique(owner(w.first) * TEXT_FEATURES + (w.hash % np.uint64(TEXT_FEATURES)).astype(np.int64))
    return pairs % TEXT_FEATURES, np.searchsorted(pairs // TEXT_FEATURES, np.arange(len(texts) + 1))


def _page_view(texts: pa.Array, metadata: list[pa.Array]) -> Rows:
    """Metadata values and layout measures of each text, each measure as the step that it falls in."""
    w = words(texts)
    n = len(texts)
    doc = owner(w.first)
    count = np.maximum(1, np.diff(w.first))
    size = np.bincount(doc, w.end - w.start, n)
    # characters by kind: the text's own share of each
    inside = np.repeat(doc, w.end - w.start)
    data = np.frombuffer(w.joined()[0], np.uint8)
    data = data[data != 0x20]
    letter = lambda a, b: np.bincount(inside, (data >= a) & (data <= b), n) / np.maximum(1, size)
    upper, digit, lower = letter(65, 90), letter(48, 57), letter(97, 122)
    other = np.bincount(inside, data >= 0x80, n) / np.maximum(1, size)
    distinct = np.bincount(np.unique(doc * (1 << 40) + (w.hash >> np.uint64(24)).astype(np.int64)) >> 40, minlength=n) / count
    measures = [np.log2(1 + size), 2 * size / count, 40 * upper, 40 * digit, 40 * (1 - upper - digit - lower - other), 20 * distinct]
    columns = [64 * (k + 1) + np.clip(m, 0, 63).astype(np.int64) for k, m in enumerate(measures)]
    for k, values in enumerate(metadata):
        columns.append(np.array([512 + zlib.crc32(f"{k}:{v}".encode()) % 512 for v in values.to_pylist()], np.int64))
    return np.stack(columns, axis=1).ravel(), np.arange(n + 1) * len(columns)


def _odds(rows: Rows, weights: np.ndarray) -> np.ndarray:
    """Log odds of each row; the last weight is the constant."""
    sums = np.concatenate(([0.0], np.cumsum(weights[rows[0]])))
    return sums[rows[1][1:]] - sums[rows[1][:-1]] + weights[-1]


def _take(rows: Rows, which: np.ndarray) -> Rows:
    size = np.diff(rows[1])[which]
    ends = np.cumsum(size)
    at = np.repeat(rows[1][:-1][which] - ends + size, size) + np.arange(int(ends[-1]) if len(ends) else 0)
    return rows[0][at], np.concatenate(([0], ends))


def _fit(rows: Rows, y: np.ndarray, features: int, steps: int = 120, rate: float = 0.05, decay: float = 2e-4) -> np.ndarray:
    """Logistic regression by full gradient steps with adaptive rates."""
    x, first = rows
    w, m, v = np.zeros(features + 1), np.zeros(features + 1), np.zeros(features + 1)
    seen = np.append(np.bincount(x, minlength=features) >= MIN_DOCUMENTS, True)
    of = np.repeat(np.arange(len(y)), np.diff(first))
    keep = seen[x]
    x, of = x[keep], of[keep]
    for t in range(1, steps + 1):
        odds = np.bincount(of, w[x], len(y)) + w[-1]
        error = (1 / (1 + np.exp(-odds)) - y) / len(y)
        g = np.append(np.bincount(x, error[of], features), error.sum()) + decay * np.append(w[:-1], 0)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-9) * seen
    return w


def _calibrate(odds: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights that turn columns of log odds, and a constant, into calibrated log odds."""
    x = np.column_stack([odds, np.ones(len(y))])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        h = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(x.shape[1])
        w -= np.linalg.solve(h, x.T @ (p - y) + 1e-2 * w)
    return w


def co_train(views: list[Rows], features: list[int], y: np.ndarray, rounds: int = ROUNDS) -> tuple[list[np.ndarray], np.ndarray]:
    """The views' weights and the weights that combine them, from labels ``y`` (-1: none).

    Each round both views learn from the labels and from what the other view
    was confident of.  A fifth of the labels is kept apart for calibration.
    """
    labelled = np.flatnonzero(y >= 0)
    if len(np.unique(y[labelled])) < 2:
        constant = 30.0 if len(labelled) and y[labelled[0]] else -30.0
        return [np.zeros(n + 1) for n in features], np.array([0.0, 0.0, constant if len(labelled) else 0.0])
    apart = labelled[::5] if len(labelled) >= 50 else labelled
    learn = np.setdiff1d(labelled, apart) if len(labelled) >= 50 else labelled
    pool = np.flatnonzero(y < 0)
    given = [np.full(len(y), -1), np.full(len(y), -1)]
    weights: list[np.ndarray] = []
    for r in range(rounds):
        weights = []
        for view, n, pseudo in zip(views, features, given):
            extra = pool[pseudo[pool] >= 0]
            which = np.concatenate((learn, extra))
            weights.append(_fit(_take(view, which), np.concatenate((y[learn], pseudo[extra])), n))
        if r + 1 < rounds:
            for k in (0, 1):
                odds = np.column_stack([_odds(views[k], weights[k])])
                scale = _calibrate(odds[apart], y[apart])
                p = 1 / (1 + np.exp(-np.clip(odds[:, 0] * scale[0] + scale[1], -30, 30)))
                given[1 - k] = np.where(p >= CONFIDENT, 1, np.where(p <= 1 - CONFIDENT, 0, -1))
    odds = np.column_stack([_odds(v, w) for v, w in zip(views, weights)])
    return weights, _calibrate(odds[apart], y[apart])


def _sample(docs: DataFrame, labels: DataFrame, targets: list[str], labelled: int, pool: int) -> DataFrame:
    """Up to ``labelled`` labelled and ``pool`` other documents, chosen by a hash of their ids."""
    known = labels.dropna(subset=["doc_id"]).dropDuplicates(["doc_id"]).select("doc_id", *targets)
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled)
    ids = docs.select("doc_id").join(labels.select("doc_id"), "doc_id", "left_anti").dropna().distinct()
    ids = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(pool)
    chosen = known.unionByName(ids, allowMissingColumns=True)
    return docs.select("doc_id", "text", *METADATA).join(F.broadcast(chosen), "doc_id")


def _views(sample: DataFrame, targets: list[str]) -> tuple[list[Rows], np.ndarray]:
    """Both views of the sampled documents, and their labels (-1: none), on the driver."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(batch["text"]):
                part = batch.slice(at, len(texts))
                views = [_text_view(texts), _page_view(texts, [part[c] for c in METADATA])]
                lists = [pa.ListArray.from_arrays(pa.array(f.astype(np.int32)), pa.array(x.astype(np.int32))) for x, f in views]
                y = [part[t].cast(pa.int32()).fill_null(-1) for t in targets]
                yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), *lists, *y], names=["doc_id", "words", "page", *targets])

    schema = "doc_id bigint, words array<int>, page array<int>, " + ", ".join(f"{t} int" for t in targets)
    table = sample.mapInArrow(features, schema).toArrow().sort_by("doc_id").combine_chunks()
    views = []
    for name in ("words", "page"):
        column = table[name].combine_chunks()
        flat = column.flatten().to_numpy().astype(np.int64)
        size = np.array([len(x) for x in column]) if len(column) else np.zeros(0, np.int64)
        views.append((flat, np.concatenate(([0], np.cumsum(size))).astype(np.int64)))
    y = np.stack([table[t].to_numpy() for t in targets]) if len(table) else np.zeros((len(targets), 0), np.int64)
    return views, y


def score_documents(
    docs: DataFrame, labels: DataFrame, targets: tuple[str, ...] = ("quality", "toxic"), labelled: int = LABELLED, pool: int = POOL,
    into: str = "scores",
) -> DataFrame:
    """``docs`` with a column ``into``: for each target the probability that its label is 1.

    For each target a classifier of the text's words and one of the page's
    metadata and layout are co-trained on at most ``labelled`` labelled and
    ``pool`` other documents.  Their calibrated sum scores every document.
    Without labels of both kinds a target's score is the same for all documents.
    A null text counts as an empty one.
    """
    views, y = _views(_sample(docs, labels, list(targets), labelled, pool), list(targets))
    sizes = [TEXT_FEATURES, PAGE_FEATURES]
    models = docs.sparkSession.sparkContext.broadcast([co_train(views, sizes, row) for row in y])
    names = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(batch[names.index("text")]):
                part = batch.slice(at, len(texts))
                seen = [_text_view(texts), _page_view(texts, [part[names.index(c)] for c in METADATA])]
                scores = []
                for weights, combined in models.value:
                    odds = sum(c * _odds(v, w) for c, v, w in zip(combined, seen, weights)) + combined[-1]
                    scores.append(1 / (1 + np.exp(-np.clip(odds, -30, 30))))
                scores = pa.FixedSizeListArray.from_arrays(pa.array(np.stack(scores, axis=1).ravel()), len(scores))
                yield pa.RecordBatch.from_arrays([*part.columns, scores.cast(pa.list_(pa.float64()))], names=[*names, into])

    schema = StructType([*docs.schema.fields, StructField(into, ArrayType(DoubleType()))])
    return docs.mapInArrow(score, schema)


def accepted(scores: Column, text: Column) -> Column:
    """Whether a document is of good quality, not toxic, and has text at all."""
    return (scores[0] >= 0.5) & (scores[1] < 0.5) & F.coalesce(text.rlike(r"\S"), F.lit(False))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The accepted ``docs``, with their own columns."""
    into = free_name(docs, "scores")
    return score_documents(docs, labels, into=into).filter(accepted(F.col(into), F.col("text"))).select(*docs.columns)


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, score, toxic_score, kept) for all documents of a data folder, learned from its labels."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", *METADATA)
    scored = score_documents(docs, read_table(spark, root, "labels"))
    return scored.select(
        "doc_id",
        F.col("scores")[0].alias("score"),
        F.col("scores")[1].alias("toxic_score"),
        accepted(F.col("scores"), F.col("text")).alias("kept"),
    )
