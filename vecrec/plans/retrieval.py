"""Retrieval jobs over the upstream embedding stores, and their metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vecrec.functions.vectors import full_vectors
from vecrec.operators import metrics
from vecrec.operators.search import exact_topk as _exact_topk
from vecrec.operators.search import topk_excluding
from vecrec.plans.cleaning import interactions, test_rows
from vecrec.sources.tables import read_embeddings, read_table

TOP_K = 20


def _stores(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_embeddings(spark, base, "pinner_embeddings"), read_embeddings(spark, base, "pin_embeddings")


def exact_topk(spark: SparkSession, base: str) -> DataFrame:
    """The 20 pins with the highest inner product for every pinner embedding."""
    users, items = _stores(spark, base)
    return _exact_topk(users, items, TOP_K, qid="pinner_id", iid="pin_id")


def mine_search_negatives(spark: SparkSession, base: str) -> DataFrame:
    """The 20 best-scoring pins of every trained pinner among those they never engaged with, as hard negatives."""
    known = interactions(spark, base).select("pinner_id", "pin_id", "split")
    users, items = map(full_vectors, _stores(spark, base))
    trained = users.join(known.where("split = 'train'").select("pinner_id").distinct(), "pinner_id", "left_semi")
    catalogue = items.join(read_table(spark, base, "pins").select("pin_id"), "pin_id", "left_semi")
    found = topk_excluding(trained, catalogue, known.drop("split"), TOP_K, qid="pinner_id", iid="pin_id")
    return found.withColumnRenamed("rank", "neg_rank")


def _test_results(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Test truth and the top 20 of the pinners that have a test row.

    Pinners without a test row cannot change any metric, so only the
    pinners in the truth are searched.
    """
    truth = test_rows(spark, base)
    users, items = _stores(spark, base)
    queries = users.join(truth.select("pinner_id"), "pinner_id", "left_semi")
    return truth, _exact_topk(queries, items, TOP_K, qid="pinner_id", iid="pin_id")


def stand_in_retrieval_eval(spark: SparkSession, base: str) -> DataFrame:
    """Is each pinner's most recent pin in the top 20 by upstream embeddings?"""
    truth, results = _test_results(spark, base)
    return metrics.ranking_metrics(truth, results)


def ranking_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Recall and NDCG at 5, 10, 20 and MRR of exact search on the upstream embeddings."""
    truth, results = _test_results(spark, base)
    return metrics.ranking_metrics(truth, results)


def recall_at_k(spark: SparkSession, base: str) -> DataFrame:
    truth, results = _test_results(spark, base)
    return metrics.recall_at_k(truth, results)


def ndcg_at_k(spark: SparkSession, base: str) -> DataFrame:
    truth, results = _test_results(spark, base)
    return metrics.ndcg_at_k(truth, results)


def mrr(spark: SparkSession, base: str) -> DataFrame:
    truth, results = _test_results(spark, base)
    return metrics.mrr(truth, results)
