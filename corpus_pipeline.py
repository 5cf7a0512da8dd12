"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps, in their own
columns; the last returns the packing plan. ``run`` writes every stage's result to the
shared checkpoint folder and hands the stored copy to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaframe.llm.common import stage, without_rows
from climaframe.llm.exact_copies import drop_exact_copies
from climaframe.llm.languages import fit_languages, held_out, identify_languages
from climaframe.llm.packing import pack_texts
from climaframe.llm.simhash import find_near_copies
from climaframe.llm.toxicity import fit_toxicity, score_toxicity
from climaframe.sources.panels import read_input

TOXIC = 0.7  # score from which a document goes
MAIN_LANGUAGE = 0.4  # share of a document's letters that one language must have


def _marked(docs: DataFrame) -> DataFrame:
    """Each text with its row's id and a hash, which together tell rows apart where an id repeats."""
    return docs.select(F.struct("doc_id", F.xxhash64("text").alias("_text")).alias("row"), "text")


def _without(docs: DataFrame, found: DataFrame, name: str) -> DataFrame:
    """Remove the rows that ``found`` names as in ``_marked``; the texts that stay are not shuffled."""
    gone = stage(found.select("row.*").distinct(), name)
    return without_rows(docs.withColumn("_text", F.xxhash64("text")), gone, ["doc_id", "_text"]).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that score ``TOXIC`` or more."""
    model = fit_toxicity(docs, read_input(spark, sf_dir, "labels").where(~held_out()))
    return _without(docs, score_toxicity(_marked(docs), model, key="row").where(f"score >= {TOXIC}"), "toxic")


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents without a main language: junk without letters, texts in scripts that no learned
    language writes, and those whose labelled spans are spread over so many languages that none has
    ``MAIN_LANGUAGE`` of the letters."""
    found = identify_languages(_marked(docs), fit_languages(docs.where(~held_out())), key="row")
    return _without(docs, found.where(f"lang_pred = 'und' or score * written < {MAIN_LANGUAGE}"), "no-main-language")


def drop_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest id of each group of equal texts."""
    return drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    copies = find_near_copies(docs, shingle_words=3, max_bits=3).where("doc_id <> component_id")
    return without_rows(docs, stage(copies.select("doc_id"), "near-copies"), ["doc_id"])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in a training sequence."""
    return pack_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language identification", drop_unknown_language),
    ("exact deduplication", drop_equal_texts),
    ("near deduplication", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_input(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
