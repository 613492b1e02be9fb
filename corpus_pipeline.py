"""From raw documents to packed training sequences.

Run the whole pipeline with ``run(spark, folder)``; the folder holds
``documents.parquet`` and ``labels.parquet``.  Every stage's result is written
under ``spark.checkpoint.dir`` and read again by the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.llm.mixing import mixed_documents
from ledgerframe.llm.near_duplicates import drop_near_duplicates
from ledgerframe.llm.packing import TOKENIZER_FILE, pack_stretches
from ledgerframe.llm.personal_data import redact_documents
from ledgerframe.llm.quality import good_documents
from ledgerframe.session import read_table, stored

#: The column that tells the packing which stretch of the mix a document is in.
STRETCH = "mix_stretch"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of good quality that aren't toxic, by a classifier learned from the folder's labels."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: similarity 0.8 on five-word shingles."""
    return drop_near_duplicates(docs, size=5, percent=80)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind in brackets."""
    return redact_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in an order that holds every source at its target weight."""
    return mixed_documents(docs, stretch=STRETCH)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenized documents, each piece with its sequence and place there; sequences follow the mix stretch by stretch."""
    return pack_stretches(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), STRETCH)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of all documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
