"""Jobs over a folder of tables, one per operator.  Each takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecrec.llm import bpe, decontaminate, jaccard, licences, markov, personal_data, quality, substrings, toxicity
from vecrec.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"


def vocabulary_path(folder: str | None = None) -> str:
    """The word-level BPE vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


def benchmark_quotations(spark: SparkSession, base: str) -> DataFrame:
    """Documents that quote a benchmark item, with the item, the word distance and the place."""
    return decontaminate.find_quotations(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics of every document and whether the certified quality rules keep it."""
    return quality.judge_quality(read_table(spark, base, "documents"), read_table(spark, base, "labels"))


def repeated_strings(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the strings that earlier documents contain."""
    return substrings.remove_repeats(read_table(spark, base, "documents")).drop("kept")


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Token count of every document and hashes of its tokens and of the text decoded from them."""
    return bpe.encode_documents(read_table(spark, base, "documents"), vocabulary_path(), keep_ids=False)


def near_duplicate_components(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the component of near duplicates it belongs to."""
    return jaccard.near_duplicates(read_table(spark, base, "documents"))


def _fold(folds: int) -> F.Column:
    """A fixed fold of every document by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside fold 0 of 5."""
    labels = read_table(spark, base, "labels").where(_fold(5) != 0)
    scores = toxicity.score_toxicity(read_table(spark, base, "documents"), labels)
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def licence_notices(spark: SparkSession, base: str) -> DataFrame:
    """Every licence notice in the documents with its family."""
    return licences.find_licences(read_table(spark, base, "documents"))


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log probability of every document under models learned from the documents outside fold 2 of 7."""
    docs = read_table(spark, base, "documents")
    return markov.score_texts(docs.select("doc_id", "text", (_fold(7) == 2).alias("held_out")))


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Where every document holds personal data, with counts of the base kinds and a hash of their places."""
    return personal_data.span_digests(personal_data.find_personal_data(read_table(spark, base, "documents")))
