"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Every stage takes the documents its predecessor kept and, but for the last,
returns documents with the same columns.  Documents that share an id stay or
go together; documents without id are judged by no stage and stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecrec.llm import bpe, decontaminate, jaccard, quality, substrings
from vecrec.llm.queries import vocabulary_path
from vecrec.llm.storage import stored, tidied
from vecrec.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose id is not among the rejected ones.

    The ids are stored first, so that Spark knows their size: while it is small they are broadcast and no text is shuffled.
    """
    return docs.join(stored(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(docs.columns)


def pass_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rule or a certified cutoff."""
    return _without(docs, quality.judge_quality(docs, read_table(spark, sf_dir, "labels")).where("not kept"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    return _without(docs, jaccard.near_duplicates(docs).where("component_id <> doc_id"))


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings that earlier documents contain; a letter cut in half goes whole, and ``n_chars`` follows the text."""
    others = [c for c in docs.columns if c != "text"]
    cut = substrings.remove_repeats(docs.withColumn("_no_text", F.col("text").isNull()), carry=[*others, "_no_text"])
    changed = {
        "text": F.when(~F.col("document._no_text"), F.col("kept")),
        "n_chars": F.when(F.col("n_removed") > 0, F.length("kept")).otherwise(F.col("document.n_chars")),
    }
    return cut.select(*(changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns))


def drop_benchmark_quotations(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item."""
    return _without(docs, decontaminate.find_quotations(docs, read_table(spark, sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with its token count and digests."""
    return bpe.encode_documents(docs, vocabulary_path())


STAGES = [
    ("quality rules", pass_quality_rules),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("benchmark quotations", drop_benchmark_quotations),
    ("token ids", encode),
]


@tidied
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each stored before the next and removed at the end."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
