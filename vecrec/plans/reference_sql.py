"""Reference SQL for the jobs whose result SQL can state exactly.

Each constant is a DuckDB query over the input tables registered as views
under their own names (``pin_events``, ``pinners`` ...).  The tests run
every job and compare it with its statement here.  They are deliberately
naive (cross products, global sorts) and meant for small test tables only.
"""

# Weight of each event type; types outside the list have no weight.
_WEIGHT = (
    "CASE interaction_type WHEN 'save' THEN 3 WHEN 'close_up' THEN 2 "
    "WHEN 'click' THEN 1 WHEN 'hide' THEN -1 END"
)

_DEDUPED = f"""
deduped AS (
  SELECT pinner_id, pin_id, event_id, interaction_type, event_ts, weight FROM (
    SELECT *, row_number() OVER (PARTITION BY pinner_id, pin_id
             ORDER BY weight DESC NULLS LAST, event_ts DESC, event_id DESC) AS rn
    FROM (SELECT *, CAST({_WEIGHT} AS BIGINT) AS weight FROM pin_events WHERE pin_id IS NOT NULL)
  ) WHERE rn = 1
)"""

_PREPARED = f"""{_DEDUPED},
prepared AS (
  SELECT pinner_id, pin_id, event_id, interaction_type, event_ts, weight,
         CASE row_number() OVER (PARTITION BY pinner_id ORDER BY event_ts DESC, pin_id DESC)
              WHEN 1 THEN 'test' WHEN 2 THEN 'val' ELSE 'train' END AS split
  FROM deduped WHERE weight > 0
)"""

EVENT_WEIGHTS_SQL = f"""
SELECT event_id, pinner_id, pin_id, interaction_type, event_ts, received_at, CAST({_WEIGHT} AS BIGINT) AS weight
FROM pin_events
"""

DEDUPE_STRONGEST_SQL = f"WITH {_DEDUPED} SELECT * FROM deduped"

POSITIVE_EVENTS_SQL = f"WITH {_DEDUPED} SELECT * FROM deduped WHERE weight > 0"

PREPARE_INTERACTIONS_SQL = f"WITH {_PREPARED} SELECT * FROM prepared"

TEMPORAL_SPLIT_SQL = f"WITH {_PREPARED} SELECT pinner_id, pin_id, event_ts, weight, split FROM prepared"

STREAM_PIN_ACTIVITY_SQL = f"""
SELECT pin_id, CAST(DATE '1970-01-01' + CAST(floor(event_ts / 86400) AS INTEGER) AS DATE) AS day,
       count(*) FILTER (WHERE interaction_type = 'save') AS saves, count(*) FILTER (WHERE interaction_type = 'close_up') AS closeups,
       count(*) FILTER (WHERE interaction_type = 'click') AS clicks, count(*) FILTER (WHERE interaction_type = 'hide') AS hides,
       CAST(sum({_WEIGHT}) AS BIGINT) AS strength
FROM (SELECT DISTINCT event_id, pin_id, interaction_type, event_ts FROM pin_events)
WHERE pin_id IS NOT NULL AND {_WEIGHT} IS NOT NULL GROUP BY ALL
"""

POINT_IN_TIME_FEATURES_SQL = f"""WITH {_PREPARED}
SELECT pinner_id, pin_id, event_ts, weight, split,
       count(*) OVER pinner AS user_interactions,
       count(*) FILTER (WHERE interaction_type = 'save') OVER pinner AS user_saves,
       count(*) FILTER (WHERE interaction_type = 'click') OVER pinner AS user_clicks,
       count(*) FILTER (WHERE interaction_type = 'close_up') OVER pinner AS user_closeups,
       coalesce(avg(weight) OVER pinner, 0) AS user_avg_weight,
       count(*) OVER pin AS pin_interactions,
       coalesce(avg(weight) OVER pin, 0) AS pin_avg_weight
FROM prepared
WINDOW pinner AS (PARTITION BY pinner_id ORDER BY event_ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       pin AS (PARTITION BY pin_id ORDER BY event_ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

UNION_SPLITS_SQL = (
    f"WITH {_PREPARED} SELECT pinner_id, pin_id, interaction_type, event_ts, weight, split FROM prepared"
)

EVENT_VALIDATION_REPORT_SQL = f"""
WITH classified AS (
  SELECT event_id, count(*) AS copies,
         CASE WHEN any_value(pin_id) IS NULL THEN 'null_pin'
              WHEN any_value({_WEIGHT}) IS NULL THEN 'no_weight'
              WHEN any_value({_WEIGHT}) <= 0 THEN 'non_positive'
              ELSE 'valid' END AS outcome
  FROM pin_events GROUP BY event_id
), outcomes(outcome, ord) AS (
  VALUES ('replayed_copy', 0), ('null_pin', 1), ('no_weight', 2), ('non_positive', 3), ('valid', 4)
), counted AS (
  SELECT 'replayed_copy' AS outcome, sum(copies - 1) AS rows, count(*) FILTER (WHERE copies > 1) AS events
  FROM classified
  UNION ALL
  SELECT outcome, count(*) AS rows, count(*) AS events FROM classified GROUP BY outcome
)
SELECT o.outcome, CAST(coalesce(sum(c.rows), 0) AS BIGINT) AS rows, CAST(coalesce(sum(c.events), 0) AS BIGINT) AS events
FROM outcomes o LEFT JOIN counted c USING (outcome) GROUP BY o.outcome
"""

# Exact top 20 of every non-null pinner embedding over non-null pin embeddings.
_EXACT_TOPK = """
exact AS (
  SELECT pinner_id, CAST(rank AS INTEGER) AS rank, pin_id, score FROM (
    SELECT q.pinner_id, c.pin_id,
           list_dot_product(CAST(q.embedding AS DOUBLE[]), CAST(c.embedding AS DOUBLE[])) AS score,
           row_number() OVER (PARTITION BY q.pinner_id ORDER BY
             list_dot_product(CAST(q.embedding AS DOUBLE[]), CAST(c.embedding AS DOUBLE[])) DESC, c.pin_id) AS rank
    FROM pinner_embeddings q, pin_embeddings c
    WHERE q.embedding IS NOT NULL AND c.embedding IS NOT NULL
  ) WHERE rank <= 20
)"""

EXACT_TOPK_SQL = f"WITH {_EXACT_TOPK} SELECT * FROM exact"

# Best pins of every trained pinner without those they have a clean interaction with.
_USABLE = "embedding IS NOT NULL AND len(embedding) = 64 AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))"
MINE_SEARCH_NEGATIVES_SQL = f"""WITH {_PREPARED}
SELECT pinner_id, CAST(neg_rank AS INTEGER) AS neg_rank, pin_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY pinner_id ORDER BY round(score, 12) DESC, pin_id) AS neg_rank FROM (
    SELECT u.pinner_id, i.pin_id, list_dot_product(CAST(u.embedding AS DOUBLE[]), CAST(i.embedding AS DOUBLE[])) AS score
    FROM pinner_embeddings u, pin_embeddings i
    WHERE {_USABLE.replace("embedding", "u.embedding")} AND {_USABLE.replace("embedding", "i.embedding")}
      AND u.pinner_id IN (SELECT pinner_id FROM prepared WHERE split = 'train') AND i.pin_id IN (SELECT pin_id FROM pins)
      AND (u.pinner_id, i.pin_id) NOT IN (SELECT (pinner_id, pin_id) FROM prepared)))
WHERE neg_rank <= 20
"""

_METRICS_FROM = """
hits AS (
  SELECT t.pinner_id, t.pin_id, r.rank AS hit_rank
  FROM (SELECT pinner_id, pin_id FROM prepared WHERE split = 'test') t
  LEFT JOIN results r ON r.pinner_id = t.pinner_id AND r.pin_id = t.pin_id
), wide AS (
  SELECT
    avg(CASE WHEN hit_rank <= 5 THEN 1.0 ELSE 0.0 END) AS recall_5,
    avg(CASE WHEN hit_rank <= 5 THEN 1.0 / log2(hit_rank + 1) ELSE 0.0 END) AS ndcg_5,
    avg(CASE WHEN hit_rank <= 10 THEN 1.0 ELSE 0.0 END) AS recall_10,
    avg(CASE WHEN hit_rank <= 10 THEN 1.0 / log2(hit_rank + 1) ELSE 0.0 END) AS ndcg_10,
    avg(CASE WHEN hit_rank <= 20 THEN 1.0 ELSE 0.0 END) AS recall_20,
    avg(CASE WHEN hit_rank <= 20 THEN 1.0 / log2(hit_rank + 1) ELSE 0.0 END) AS ndcg_20,
    avg(coalesce(1.0 / hit_rank, 0.0)) AS mrr
  FROM hits
), metrics AS (
  SELECT 'recall' AS metric, 5 AS k, recall_5 AS value FROM wide UNION ALL
  SELECT 'ndcg', 5, ndcg_5 FROM wide UNION ALL
  SELECT 'recall', 10, recall_10 FROM wide UNION ALL
  SELECT 'ndcg', 10, ndcg_10 FROM wide UNION ALL
  SELECT 'recall', 20, recall_20 FROM wide UNION ALL
  SELECT 'ndcg', 20, ndcg_20 FROM wide UNION ALL
  SELECT 'mrr', 20, mrr FROM wide
)"""

_STAND_IN = f"WITH {_PREPARED}, {_EXACT_TOPK}, results AS (SELECT * FROM exact), {_METRICS_FROM}"

STAND_IN_RETRIEVAL_EVAL_SQL = f"{_STAND_IN} SELECT metric, CAST(k AS INTEGER) AS k, CAST(value AS DOUBLE) AS value FROM metrics"
RANKING_METRICS_SQL = STAND_IN_RETRIEVAL_EVAL_SQL
RECALL_AT_K_SQL = f"{_STAND_IN} SELECT CAST(k AS INTEGER) AS k, CAST(value AS DOUBLE) AS value FROM metrics WHERE metric = 'recall'"
NDCG_AT_K_SQL = f"{_STAND_IN} SELECT CAST(k AS INTEGER) AS k, CAST(value AS DOUBLE) AS value FROM metrics WHERE metric = 'ndcg'"
MRR_SQL = f"{_STAND_IN} SELECT CAST(value AS DOUBLE) AS value FROM metrics WHERE metric = 'mrr'"

# ------------------------------------------------------------------ features

_USER_STATS = """
user_stats AS (
  SELECT pinner_id, count(*) AS total_interactions,
         count(*) FILTER (WHERE interaction_type = 'save') AS total_saves,
         count(*) FILTER (WHERE interaction_type = 'click') AS total_clicks,
         count(*) FILTER (WHERE interaction_type = 'close_up') AS total_closeups,
         avg(weight) AS avg_weight, count(DISTINCT pin_id) AS unique_pins
  FROM prepared GROUP BY pinner_id
)"""

_ITEM_STATS = """
item_stats AS (
  SELECT pin_id, count(*) AS interaction_count, count(DISTINCT pinner_id) AS unique_users, avg(weight) AS avg_weight
  FROM prepared GROUP BY pin_id
)"""

_ENRICHED = f"""{_PREPARED}, {_USER_STATS}, {_ITEM_STATS},
enriched_users AS (
  SELECT p.pinner_id,
         coalesce(p.account_age_days, 0) AS account_age_days, coalesce(p.num_boards, 0) AS num_boards,
         coalesce(p.num_pins_saved, 0) AS num_pins_saved, coalesce(p.is_mobile, 0) AS is_mobile,
         coalesce(s.total_interactions, 0) AS total_interactions, coalesce(s.total_saves, 0) AS total_saves,
         coalesce(s.total_clicks, 0) AS total_clicks, coalesce(s.total_closeups, 0) AS total_closeups,
         CAST(coalesce(s.avg_weight, 0) AS DOUBLE) AS avg_weight, coalesce(s.unique_pins, 0) AS unique_pins
  FROM pinners p LEFT JOIN user_stats s USING (pinner_id)
),
enriched_items AS (
  SELECT p.pin_id, coalesce(p.num_saves, 0) AS num_saves, coalesce(p.num_clicks, 0) AS num_clicks,
         coalesce(p.is_promoted, 0) AS is_promoted, coalesce(p.has_price, 0) AS has_price,
         coalesce(p.content_length, 0) AS content_length,
         coalesce(s.interaction_count, 0) AS interaction_count, coalesce(s.unique_users, 0) AS unique_users,
         CAST(coalesce(s.avg_weight, 0) AS DOUBLE) AS avg_weight
  FROM pins p LEFT JOIN item_stats s USING (pin_id)
)"""

USER_ENGAGEMENT_SQL = f"WITH {_PREPARED}, {_USER_STATS} SELECT pinner_id, total_interactions, total_saves, total_clicks, total_closeups, CAST(avg_weight AS DOUBLE) AS avg_weight, unique_pins FROM user_stats"
ITEM_ENGAGEMENT_SQL = f"WITH {_PREPARED}, {_ITEM_STATS} SELECT pin_id, interaction_count, unique_users, CAST(avg_weight AS DOUBLE) AS avg_weight FROM item_stats"
ENRICH_USERS_SQL = f"WITH {_ENRICHED} SELECT * FROM enriched_users"
ENRICH_ITEMS_SQL = f"WITH {_ENRICHED} SELECT * FROM enriched_items"


def _scaled(col: str, table: str) -> str:
    return (
        f"(CAST({col} AS DOUBLE) - min(CAST({col} AS DOUBLE)) OVER ()) / "
        f"((max(CAST({col} AS DOUBLE)) OVER () - min(CAST({col} AS DOUBLE)) OVER ()) + 1e-8)"
    )


_USER_SCALED = ["total_interactions", "total_saves", "total_clicks", "total_closeups", "avg_weight", "unique_pins",
                "account_age_days", "num_boards", "num_pins_saved", "is_mobile"]
_ITEM_SCALED = ["interaction_count", "unique_users", "avg_weight", "num_saves", "num_clicks", "is_promoted"]

MINMAX_SCALE_SQL = f"""WITH {_ENRICHED}
SELECT pinner_id, {', '.join(f"{_scaled(c, 'enriched_users')} AS {c}" for c in ['total_interactions', 'avg_weight', 'account_age_days', 'num_pins_saved'])}
FROM enriched_users"""

FEATURE_SCALE_STATS_SQL = f"""WITH {_ENRICHED}
{' UNION ALL '.join(f"SELECT 'pinner' AS entity, '{c}' AS feature, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM enriched_users" for c in _USER_SCALED)}
UNION ALL
{' UNION ALL '.join(f"SELECT 'pin', '{c}', CAST(min({c}) AS DOUBLE), CAST(max({c}) AS DOUBLE) FROM enriched_items" for c in _ITEM_SCALED)}
"""

# Wide columns gathered in category_id order (or by numeric suffix for content).
_VECTORS = f"""{_ENRICHED},
interests AS (
  SELECT u.pinner_id, list(CAST(u.value AS DOUBLE) ORDER BY c.category_id) AS interests
  FROM (UNPIVOT pinners ON COLUMNS('^interest_') INTO NAME col VALUE value) u
  JOIN categories c ON u.col = 'interest_' || c.category GROUP BY u.pinner_id
),
labels AS (
  SELECT u.pin_id, list(CAST(u.value AS DOUBLE) ORDER BY c.category_id) AS labels
  FROM (UNPIVOT pins ON COLUMNS('^cat_') INTO NAME col VALUE value) u
  JOIN categories c ON u.col = 'cat_' || c.category GROUP BY u.pin_id
),
content AS (
  SELECT pin_id, list(CAST(value AS DOUBLE) ORDER BY CAST(substr(col, 8) AS INTEGER)) AS content
  FROM (UNPIVOT pins ON COLUMNS('^visual_') INTO NAME col VALUE value) GROUP BY pin_id
),
scaled_users AS (
  SELECT pinner_id, [{', '.join(_scaled(c, 'enriched_users') for c in _USER_SCALED)}] AS tail FROM enriched_users
),
scaled_items AS (
  SELECT pin_id, [{', '.join(_scaled(c, 'enriched_items') for c in _ITEM_SCALED)}] AS tail FROM enriched_items
),
user_vectors AS (
  SELECT s.pinner_id, list_concat(i.interests, s.tail) AS features FROM scaled_users s JOIN interests i USING (pinner_id)
),
item_vectors AS (
  SELECT s.pin_id, list_concat(list_concat(l.labels, c.content), s.tail) AS features
  FROM scaled_items s JOIN labels l USING (pin_id) JOIN content c USING (pin_id)
)"""

USER_VECTORS_SQL = f"WITH {_VECTORS} SELECT * FROM user_vectors"
ITEM_VECTORS_SQL = f"WITH {_VECTORS} SELECT * FROM item_vectors"
BUILD_FEATURE_TABLES_SQL = f"""WITH {_VECTORS}
SELECT 'pinner' AS entity, pinner_id AS id, features FROM user_vectors
UNION ALL SELECT 'pin', pin_id, features FROM item_vectors"""
TRAINING_PAIRS_SQL = f"""WITH {_VECTORS}
SELECT t.pinner_id, t.pin_id, t.weight, u.features AS user_features, i.features AS item_features
FROM prepared t JOIN user_vectors u USING (pinner_id) JOIN item_vectors i USING (pin_id)
WHERE t.split = 'train'"""

_INTERESTS_ONLY = """
interests AS (
  SELECT u.pinner_id, list(CAST(u.value AS DOUBLE) ORDER BY c.category_id) AS interests
  FROM (UNPIVOT pinners ON COLUMNS('^interest_') INTO NAME col VALUE value) u
  JOIN categories c ON u.col = 'interest_' || c.category GROUP BY u.pinner_id
)"""

LOAD_CATALOGUE_VECTORS_SQL = """WITH
interests AS (
  SELECT u.pinner_id, list(CAST(u.value AS DOUBLE) ORDER BY c.category_id) AS interests
  FROM (UNPIVOT pinners ON COLUMNS('^interest_') INTO NAME col VALUE value) u
  JOIN categories c ON u.col = 'interest_' || c.category GROUP BY u.pinner_id
),
labels AS (
  SELECT u.pin_id, list(CAST(u.value AS DOUBLE) ORDER BY c.category_id) AS labels
  FROM (UNPIVOT pins ON COLUMNS('^cat_') INTO NAME col VALUE value) u
  JOIN categories c ON u.col = 'cat_' || c.category GROUP BY u.pin_id
),
content AS (
  SELECT pin_id, list(CAST(value AS FLOAT) ORDER BY CAST(substr(col, 8) AS INTEGER)) AS content
  FROM (UNPIVOT pins ON COLUMNS('^visual_') INTO NAME col VALUE value) GROUP BY pin_id
)
SELECT 'pinner' AS entity, pinner_id AS id, interests, CAST(NULL AS DOUBLE[]) AS categories, CAST(NULL AS FLOAT[]) AS content
FROM interests
UNION ALL
SELECT 'pin', pin_id, NULL, labels, content FROM labels JOIN content USING (pin_id)"""

PROFILE_VECTORS_SQL = f"""WITH {_INTERESTS_ONLY}
SELECT p.pinner_id, list_concat(i.interests, [0.0, 0.0, 0.0, 0.0, 0.0, 0.0,
  coalesce(p.account_age_days, 0) / 2000.0, coalesce(p.num_boards, 0) / 50.0,
  coalesce(p.num_pins_saved, 0) / 5000.0, CAST(coalesce(p.is_mobile, 0) AS DOUBLE)]) AS features
FROM pinners p JOIN interests i USING (pinner_id)"""

_PICK_WEIGHTS = """
picks_flat AS (
  SELECT r.request_id, p.category, coalesce(p.weight, 0.0) AS weight
  FROM interest_picks r, unnest(coalesce(r.picks, [])) AS t(p)
),
totals AS (
  SELECT r.request_id, CASE WHEN coalesce(sum(f.weight), 0) = 0 THEN 1.0 ELSE sum(f.weight) END AS total
  FROM interest_picks r LEFT JOIN picks_flat f USING (request_id) GROUP BY r.request_id
),
pick_weights AS (
  SELECT t.request_id, c.category_id, c.category,
         coalesce((SELECT sum(f.weight) FROM picks_flat f WHERE f.request_id = t.request_id AND f.category = c.category), 0.0) / t.total AS weight
  FROM totals t, categories c
)"""

CUSTOM_INTEREST_VECTORS_SQL = f"""WITH {_PICK_WEIGHTS}
SELECT request_id, list_concat(list(weight ORDER BY category_id), [0.0,0.0,0.0,0.0,0.0,0.0,0.0,0.0,0.0,0.0]) AS features
FROM pick_weights GROUP BY request_id"""

CUSTOM_TOP_INTERESTS_SQL = f"""WITH {_PICK_WEIGHTS},
ranked AS (
  SELECT request_id, category, weight,
         row_number() OVER (PARTITION BY request_id ORDER BY weight DESC, category_id) AS position
  FROM pick_weights
)
SELECT request_id, CAST(position AS INTEGER) AS position, category, weight FROM ranked WHERE position <= 6 AND weight > 0.005"""

_LONG_INTERESTS = """
long_interests AS (
  SELECT u.pinner_id, c.category_id, c.category, CAST(u.value AS DOUBLE) AS value
  FROM (UNPIVOT pinners ON COLUMNS('^interest_') INTO NAME col VALUE value) u
  JOIN categories c ON u.col = 'interest_' || c.category
)"""

TOP_INTERESTS_SQL = f"""WITH {_LONG_INTERESTS},
ranked AS (
  SELECT pinner_id, category, value AS weight,
         row_number() OVER (PARTITION BY pinner_id ORDER BY value DESC, category_id) AS position
  FROM long_interests
)
SELECT pinner_id, CAST(position AS INTEGER) AS position, category, weight FROM ranked WHERE position <= 6 AND weight > 0.005"""

SPARSIFY_PROFILE_SQL = f"""WITH {_LONG_INTERESTS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pinner_id ORDER BY value DESC, category_id) AS r FROM long_interests
),
kept AS (
  SELECT pinner_id, category_id, CASE WHEN r <= 5 THEN value ELSE 0.0 END AS v FROM ranked
)
SELECT pinner_id, list(CASE WHEN s > 0 THEN v / s ELSE 0.0 END ORDER BY category_id) AS interests
FROM (SELECT *, sum(v) OVER (PARTITION BY pinner_id) AS s FROM kept) GROUP BY pinner_id"""

SELECT_USERS_SQL = """
SELECT p.* FROM pinners p
WHERE p.pinner_id IN (SELECT pinner_id FROM pin_events WHERE event_id % 50 = 0
                      UNION SELECT pinner_id + 1 FROM pin_events WHERE event_id % 50 = 0)"""

# ------------------------------------------------------------------- reports

_ANNOTATED = f"""{_EXACT_TOPK},
annotated AS (
  SELECT e.pinner_id, e.rank, e.pin_id, e.score, coalesce(p.primary_category, 'unknown') AS category
  FROM exact e LEFT JOIN pins p USING (pin_id)
)"""

ANNOTATE_RESULTS_SQL = f"WITH {_ANNOTATED} SELECT * FROM annotated"

RESULT_REPORT_SQL = f"""WITH {_EXACT_TOPK}
SELECT e.pinner_id, e.rank, e.pin_id, p.primary_category AS category, round_even(e.score, 4) AS score4,
       format('{{:,}}', p.num_saves) AS saves, coalesce(p.is_promoted = 1, false) AS promoted
FROM exact e JOIN pins p USING (pin_id)"""

CATEGORY_MIX_SQL = f"""WITH {_ANNOTATED},
counts AS (SELECT pinner_id, category, count(*) AS pins FROM annotated GROUP BY 1, 2)
SELECT pinner_id, category, pins,
       CAST(row_number() OVER (PARTITION BY pinner_id ORDER BY pins DESC, category COLLATE "C") AS INTEGER) AS position
FROM counts"""

SCORE_BY_RANK_SQL = f"""WITH {_EXACT_TOPK}
SELECT rank, avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score, count(*) AS rows
FROM exact GROUP BY rank"""

_UNIT = "list_transform(CAST({v} AS DOUBLE[]), lambda x: x / greatest(sqrt(list_sum(list_transform(CAST({v} AS DOUBLE[]), lambda y: y * y))), 1e-12))"

SIMILARITY_MATRIX_SQL = f"""WITH {_EXACT_TOPK},
members AS (
  SELECT e.pinner_id, e.rank AS pos, {_UNIT.format(v='c.embedding')} AS u
  FROM exact e JOIN pin_embeddings c USING (pin_id) WHERE e.rank <= 8
  UNION ALL
  SELECT q.pinner_id, 0, {_UNIT.format(v='q.embedding')}
  FROM pinner_embeddings q WHERE q.pinner_id IN (SELECT pinner_id FROM exact)
)
SELECT a.pinner_id, CAST(a.pos AS INTEGER) AS pos_a, CAST(b.pos AS INTEGER) AS pos_b,
       list_dot_product(a.u, b.u) AS cosine
FROM members a JOIN members b USING (pinner_id)"""

_QUALITY = """
SELECT '{name}' AS store, count(*) AS rows,
  count(*) FILTER (WHERE embedding IS NULL) AS null_vectors,
  count(*) FILTER (WHERE embedding IS NOT NULL AND len(embedding) <> 64) AS wrong_width,
  count(*) FILTER (WHERE len(embedding) = 64 AND list_max(list_transform(embedding, lambda x: abs(x))) = 0) AS zero_vectors,
  count(*) FILTER (WHERE len(embedding) = 64 AND list_max(list_transform(embedding, lambda x: abs(x))) > 0
                   AND abs(sqrt(list_sum(list_transform(CAST(embedding AS DOUBLE[]), lambda x: x * x))) - 1) > 1e-3) AS off_unit
FROM {table}"""

EMBEDDING_QUALITY_REPORT_SQL = f"""
SELECT *, rows - null_vectors - wrong_width - zero_vectors - off_unit AS usable FROM (
{_QUALITY.format(name='pin', table='pin_embeddings')}
UNION ALL
{_QUALITY.format(name='pinner', table='pinner_embeddings')})"""

EMBEDDING_STORE_SQL = "SELECT pin_id, embedding FROM pin_embeddings"

L2_NORMALIZE_SQL = f"SELECT pin_id, CASE WHEN embedding IS NULL THEN NULL ELSE {_UNIT.format(v='embedding')} END AS embedding FROM pin_embeddings"

DATASET_SUMMARY_SQL = f"""WITH {_PREPARED}
SELECT 'train_rows' AS name, CAST(count(*) FILTER (WHERE split = 'train') AS BIGINT) AS value FROM prepared
UNION ALL SELECT 'val_rows', count(*) FILTER (WHERE split = 'val') FROM prepared
UNION ALL SELECT 'test_rows', count(*) FILTER (WHERE split = 'test') FROM prepared
UNION ALL SELECT 'pinners', count(*) FROM pinners
UNION ALL SELECT 'pins', count(*) FROM pins
UNION ALL SELECT 'indexed_vectors', count(embedding) FROM pin_embeddings
UNION ALL SELECT 'pinner_feature_width', 40
UNION ALL SELECT 'pin_feature_width', 164"""

PARAMETER_COUNT_SQL = """
SELECT tower, CAST(sum(list_product(shape)) AS BIGINT) AS parameters FROM tower_params GROUP BY tower
UNION ALL SELECT 'total', CAST(sum(list_product(shape)) AS BIGINT) FROM tower_params"""

MODEL_STORE_SQL = """
SELECT param, shape, vals, 40 AS user_input_width, 164 AS item_input_width, 64 AS embedding_width FROM tower_params"""

# ------------------------------------------------------------ inverted file

# Category centroids: normalised mean of the non-null, non-zero pin embeddings per primary category.
_CENTROIDS = """
usable AS (
  SELECT e.pin_id, p.primary_category_id AS cell_id, e.embedding FROM pin_embeddings e JOIN pins p USING (pin_id)
  WHERE e.embedding IS NOT NULL AND list_max(list_transform(e.embedding, lambda x: abs(x))) > 0
    AND p.primary_category_id IN (SELECT category_id FROM categories)
),
dims AS (
  SELECT cell_id, d, avg(v) AS v FROM (
    SELECT cell_id, CAST(unnest(embedding) AS DOUBLE) AS v, generate_subscripts(embedding, 1) AS d FROM usable
  ) GROUP BY cell_id, d
),
centroids AS (
  SELECT cell_id, list(v / greatest(n, 1e-12) ORDER BY d) AS centroid FROM (
    SELECT *, sqrt(sum(v * v) OVER (PARTITION BY cell_id)) AS n FROM dims
  ) GROUP BY cell_id
),
assigned AS (
  SELECT cell_id, pin_id, embedding FROM (
    SELECT c.cell_id, e.pin_id, e.embedding,
           row_number() OVER (PARTITION BY e.pin_id ORDER BY list_dot_product(CAST(e.embedding AS DOUBLE[]), c.centroid) DESC, c.cell_id) AS r
    FROM pin_embeddings e, centroids c WHERE e.embedding IS NOT NULL
  ) WHERE r = 1
)"""

IVF_ASSIGN_SQL = f"WITH {_CENTROIDS} SELECT CAST(cell_id AS BIGINT) AS cell_id, pin_id, embedding FROM assigned"

IVF_CELL_SIZES_SQL = f"""WITH {_CENTROIDS},
sizes AS (SELECT c.cell_id, count(a.pin_id) AS pins FROM centroids c LEFT JOIN assigned a USING (cell_id) GROUP BY c.cell_id)
SELECT CAST(cell_id AS BIGINT) AS cell_id, pins, pins / sum(pins) OVER () AS share FROM sizes"""

INDEX_STORE_SQL = f"""WITH {_CENTROIDS}
SELECT CAST(a.cell_id AS BIGINT) AS cell_id, a.pin_id, a.embedding, c.centroid FROM assigned a JOIN centroids c USING (cell_id)"""

_IVF_RANKED = f"""{_CENTROIDS},
probes AS (
  SELECT q.pinner_id, c.cell_id,
         row_number() OVER (PARTITION BY q.pinner_id ORDER BY list_dot_product(CAST(q.embedding AS DOUBLE[]), c.centroid) DESC, c.cell_id) AS probe_rank
  FROM pinner_embeddings q, centroids c WHERE q.embedding IS NOT NULL
),
scored AS (
  SELECT p.pinner_id, p.probe_rank, a.pin_id,
         list_dot_product(CAST(q.embedding AS DOUBLE[]), CAST(a.embedding AS DOUBLE[])) AS score
  FROM probes p JOIN assigned a USING (cell_id) JOIN pinner_embeddings q USING (pinner_id)
)"""

IVF_SEARCH_SQL = f"""WITH {_IVF_RANKED}
SELECT pinner_id, CAST(rank AS INTEGER) AS rank, pin_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY pinner_id ORDER BY score DESC, pin_id) AS rank FROM scored WHERE probe_rank <= 5
) WHERE rank <= 20"""

IVF_EXACT_OVERLAP_SQL = f"""WITH {_IVF_RANKED},
nlist AS (SELECT count(*) AS n FROM centroids),
grid AS (SELECT DISTINCT least(x, (SELECT n FROM nlist)) AS nprobe FROM (VALUES (1), (2), (5), (10), (1000000)) t(x)),
ranked AS (
  SELECT g.nprobe, s.pinner_id, s.pin_id,
         row_number() OVER (PARTITION BY g.nprobe, s.pinner_id ORDER BY s.score DESC, s.pin_id) AS rank
  FROM grid g JOIN scored s ON s.probe_rank <= g.nprobe
),
exact AS (SELECT pinner_id, pin_id FROM ranked WHERE nprobe = (SELECT n FROM nlist) AND rank <= 20),
overlap AS (
  SELECT g.nprobe, e.pinner_id,
         count(r.pin_id) * 1.0 / count(*) AS share
  FROM grid g CROSS JOIN exact e
  LEFT JOIN ranked r ON r.nprobe = g.nprobe AND r.pinner_id = e.pinner_id AND r.pin_id = e.pin_id AND r.rank <= 20
  GROUP BY g.nprobe, e.pinner_id
),
sizes AS (SELECT cell_id, count(*) AS size FROM assigned GROUP BY cell_id),
probed AS (
  SELECT g.nprobe, p.pinner_id, sum(coalesce(s.size, 0)) * 1.0 / (SELECT count(*) FROM assigned) AS probed
  FROM grid g JOIN probes p ON p.probe_rank <= g.nprobe LEFT JOIN sizes s USING (cell_id)
  GROUP BY g.nprobe, p.pinner_id
)
SELECT CAST(g.nprobe AS INTEGER) AS nprobe,
       (SELECT avg(share) FROM overlap o WHERE o.nprobe = g.nprobe) AS overlap,
       (SELECT avg(probed) FROM probed p WHERE p.nprobe = g.nprobe) AS probed_share
FROM grid g"""

# ------------------------------------------------------------------ batches

_BATCHED = f"""{_PREPARED},
batch_rows AS (
  SELECT t.pinner_id, t.pin_id, t.weight, u.embedding AS u, c.embedding AS v,
         row_number() OVER (ORDER BY t.pinner_id, t.pin_id) - 1 AS rn
  FROM prepared t JOIN pinner_embeddings u USING (pinner_id) JOIN pin_embeddings c USING (pin_id)
  WHERE t.split = 'train' AND u.embedding IS NOT NULL AND c.embedding IS NOT NULL
),
batched AS (SELECT *, rn // 256 AS batch_id, CAST(rn % 256 AS INTEGER) AS pos FROM batch_rows),
pair_scores AS (
  SELECT a.batch_id, a.pos AS i, b.pos AS j, a.weight AS w,
         list_dot_product(CAST(a.u AS DOUBLE[]), CAST(b.v AS DOUBLE[])) AS s
  FROM batched a JOIN batched b USING (batch_id)
)"""

_TEMPERATURE = "(SELECT least(greatest(CAST(vals[1] AS DOUBLE), 0.01), 1.0) FROM tower_params WHERE param = 'model.temperature')"

CONTRASTIVE_LOSS_SQL = f"""WITH {_BATCHED},
scaled AS (SELECT *, s / {_TEMPERATURE} AS z FROM pair_scores),
rows_loss AS (
  SELECT batch_id, i, any_value(w) AS w,
         max(z) + ln(sum(exp(z - m))) - max(z) FILTER (WHERE i = j) AS l
  FROM (SELECT *, max(z) OVER (PARTITION BY batch_id, i) AS m FROM scaled)
  GROUP BY batch_id, i
)
SELECT CAST(batch_id AS BIGINT) AS batch_id, CAST(count(*) AS INTEGER) AS rows, avg(l) AS mean_loss,
       sum(w * l) / sum(w) AS weighted_loss
FROM rows_loss GROUP BY batch_id"""

HARD_NEGATIVES_SQL = f"""WITH {_BATCHED},
sizes AS (SELECT batch_id, count(*) AS n FROM batched GROUP BY batch_id),
ranked AS (
  SELECT p.batch_id, p.i, p.j, p.s, floor(z.n * 0.3) AS m,
         row_number() OVER (PARTITION BY p.batch_id, p.i ORDER BY p.s DESC, p.j) AS neg_rank
  FROM pair_scores p JOIN sizes z USING (batch_id) WHERE p.i <> p.j
)
SELECT CAST(batch_id AS BIGINT) AS batch_id, i AS pos, CAST(neg_rank AS INTEGER) AS neg_rank, j AS neg_pos, s AS score
FROM ranked WHERE neg_rank <= m"""

MARGIN_VIOLATIONS_SQL = f"""WITH {_BATCHED},
diag AS (SELECT batch_id, i, s AS sii FROM pair_scores WHERE i = j),
per_batch AS (
  SELECT p.batch_id, count(*) FILTER (WHERE p.i <> p.j AND p.s > d.sii) AS violations
  FROM pair_scores p JOIN diag d USING (batch_id, i) GROUP BY p.batch_id
)
SELECT CAST(batch_id AS BIGINT) AS batch_id, violations FROM per_batch
UNION ALL SELECT -1, CAST(coalesce(sum(violations), 0) AS BIGINT) FROM per_batch"""

# ---------------------------------------------------------------- affinity

AFFINITY_SCORES_SQL = """WITH
interests AS (
  SELECT u.pinner_id, list(coalesce(CAST(u.value AS DOUBLE), 0) ORDER BY c.category_id) AS v
  FROM (UNPIVOT pinners ON COLUMNS('^interest_') INTO NAME col VALUE value) u
  JOIN categories c ON u.col = 'interest_' || c.category GROUP BY u.pinner_id
),
labels AS (
  SELECT u.pin_id, list(coalesce(CAST(u.value AS DOUBLE), 0) ORDER BY c.category_id) AS v
  FROM (UNPIVOT pins ON COLUMNS('^cat_') INTO NAME col VALUE value) u
  JOIN categories c ON u.col = 'cat_' || c.category GROUP BY u.pin_id
),
pairs AS (
  SELECT i.pinner_id, l.pin_id, list_dot_product(i.v, l.v) AS score FROM interests i, labels l
),
probs AS (
  SELECT *, greatest(score, 1e-8) / sum(greatest(score, 1e-8)) OVER (PARTITION BY pinner_id) AS prob FROM pairs
)
SELECT pinner_id, CAST(rank AS INTEGER) AS rank, pin_id, score, prob FROM (
  SELECT *, row_number() OVER (PARTITION BY pinner_id ORDER BY prob DESC, pin_id) AS rank FROM probs WHERE score > 0
) WHERE rank <= 50"""
