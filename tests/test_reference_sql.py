"""Every job with reference SQL agrees with it on the small and the odd tables."""

import os

import pytest

from compare import assert_same
from conftest import data_root, duck_for
from vecrec.plans import batches, cleaning, features, index, model, reference_sql, reports, retrieval, sampling

CASES = {
    "event_weights": (cleaning.event_weights, reference_sql.EVENT_WEIGHTS_SQL),
    "dedupe_strongest": (cleaning.dedupe_strongest, reference_sql.DEDUPE_STRONGEST_SQL),
    "positive_events": (cleaning.positive_events, reference_sql.POSITIVE_EVENTS_SQL),
    "temporal_split": (cleaning.temporal_split, reference_sql.TEMPORAL_SPLIT_SQL),
    "prepare_interactions": (cleaning.prepare_interactions, reference_sql.PREPARE_INTERACTIONS_SQL),
    "union_splits": (cleaning.union_splits, reference_sql.UNION_SPLITS_SQL),
    "event_validation_report": (cleaning.event_validation_report, reference_sql.EVENT_VALIDATION_REPORT_SQL),
    "exact_topk": (retrieval.exact_topk, reference_sql.EXACT_TOPK_SQL),
    "stand_in_retrieval_eval": (retrieval.stand_in_retrieval_eval, reference_sql.STAND_IN_RETRIEVAL_EVAL_SQL),
    "point_in_time_features": (features.point_in_time_features, reference_sql.POINT_IN_TIME_FEATURES_SQL),
    "mine_search_negatives": (retrieval.mine_search_negatives, reference_sql.MINE_SEARCH_NEGATIVES_SQL),
    "recall_at_k": (retrieval.recall_at_k, reference_sql.RECALL_AT_K_SQL),
    "ndcg_at_k": (retrieval.ndcg_at_k, reference_sql.NDCG_AT_K_SQL),
    "mrr": (retrieval.mrr, reference_sql.MRR_SQL),
    "user_engagement": (features.user_engagement, reference_sql.USER_ENGAGEMENT_SQL),
    "item_engagement": (features.item_engagement, reference_sql.ITEM_ENGAGEMENT_SQL),
    "enrich_users": (features.enrich_users, reference_sql.ENRICH_USERS_SQL),
    "enrich_items": (features.enrich_items, reference_sql.ENRICH_ITEMS_SQL),
    "minmax_scale": (features.minmax_scale, reference_sql.MINMAX_SCALE_SQL),
    "feature_scale_stats": (features.feature_scale_stats, reference_sql.FEATURE_SCALE_STATS_SQL),
    "build_feature_tables": (features.build_feature_tables, reference_sql.BUILD_FEATURE_TABLES_SQL),
    "training_pairs": (features.training_pairs, reference_sql.TRAINING_PAIRS_SQL),
    "load_catalogue_vectors": (features.load_catalogue_vectors, reference_sql.LOAD_CATALOGUE_VECTORS_SQL),
    "profile_vectors": (features.profile_vectors, reference_sql.PROFILE_VECTORS_SQL),
    "custom_interest_vectors": (features.custom_interest_vectors, reference_sql.CUSTOM_INTEREST_VECTORS_SQL),
    "sparsify_profile": (features.sparsify_profile, reference_sql.SPARSIFY_PROFILE_SQL),
    "top_interests": (features.top_interests, reference_sql.TOP_INTERESTS_SQL),
    "custom_top_interests": (features.custom_top_interests, reference_sql.CUSTOM_TOP_INTERESTS_SQL),
    "select_users": (features.select_users, reference_sql.SELECT_USERS_SQL),
    "annotate_results": (reports.annotate_results, reference_sql.ANNOTATE_RESULTS_SQL),
    "result_report": (reports.result_report, reference_sql.RESULT_REPORT_SQL),
    "category_mix": (reports.category_mix, reference_sql.CATEGORY_MIX_SQL),
    "score_by_rank": (reports.score_by_rank, reference_sql.SCORE_BY_RANK_SQL),
    "similarity_matrix": (reports.similarity_matrix, reference_sql.SIMILARITY_MATRIX_SQL),
    "embedding_quality_report": (reports.embedding_quality_report, reference_sql.EMBEDDING_QUALITY_REPORT_SQL),
    "embedding_store": (reports.embedding_store, reference_sql.EMBEDDING_STORE_SQL),
    "l2_normalize": (reports.l2_normalize, reference_sql.L2_NORMALIZE_SQL),
    "dataset_summary": (reports.dataset_summary, reference_sql.DATASET_SUMMARY_SQL),
    "parameter_count": (model.parameter_count, reference_sql.PARAMETER_COUNT_SQL),
    "model_store": (model.model_store, reference_sql.MODEL_STORE_SQL),
    "ivf_assign": (index.ivf_assign, reference_sql.IVF_ASSIGN_SQL),
    "ivf_cell_sizes": (index.ivf_cell_sizes, reference_sql.IVF_CELL_SIZES_SQL),
    "index_store": (index.index_store, reference_sql.INDEX_STORE_SQL),
    "ivf_search": (index.ivf_search, reference_sql.IVF_SEARCH_SQL),
    "ivf_exact_overlap": (index.ivf_exact_overlap, reference_sql.IVF_EXACT_OVERLAP_SQL),
    "contrastive_loss": (batches.contrastive_loss, reference_sql.CONTRASTIVE_LOSS_SQL),
    "hard_negatives": (batches.hard_negatives, reference_sql.HARD_NEGATIVES_SQL),
    "margin_violations": (batches.margin_violations, reference_sql.MARGIN_VIOLATIONS_SQL),
    "affinity_scores": (sampling.affinity_scores, reference_sql.AFFINITY_SCORES_SQL),
}


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return duck_for(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, duck, name):
    job, sql = CASES[name]
    assert_same(job(spark, folder), duck.execute(sql).df())
