"""DuckDB reference SQL for the queries in ``similarity``."""

from corater.queries.tables_sql import (
    COSINE,
    COSINE_AT_LEAST_HALF,
    JACCARD_AT_LEAST_HALF,
    JACCARD,
    LISTED_PAIRS,
    changes,
    item_overlaps,
    build_query,
)

_PAIRS = item_overlaps("pairs", "ratings")

_NEIGHBOURS = """
neighbours AS (
    SELECT id_a AS item_id, id_b AS neighbour_id, n_a, n_b, n_shared FROM pairs
    UNION ALL SELECT id_b, id_a, n_b, n_a, n_shared FROM pairs)"""

EXACT_JACCARD_PAIRS = build_query(
    _PAIRS,
    select=f"SELECT id_a, id_b, n_shared, {JACCARD} AS score FROM pairs WHERE {JACCARD_AT_LEAST_HALF}",
)

EXACT_COSINE_PAIRS = build_query(
    _PAIRS,
    select=f"SELECT id_a, id_b, n_shared, {COSINE} AS score FROM pairs WHERE {COSINE_AT_LEAST_HALF}",
)

CANONICAL_PAIRS = build_query(LISTED_PAIRS, select="SELECT * FROM listed")

SCORE_LISTED_PAIRS = build_query(
    _PAIRS,
    LISTED_PAIRS,
    select=f"""
    SELECT *, {JACCARD} AS jaccard, {COSINE} AS cosine
    FROM (SELECT id_a, id_b, coalesce(a.n, 0) AS n_a, coalesce(b.n, 0) AS n_b,
                 coalesce(n_shared, 0) AS n_shared
          FROM listed LEFT JOIN pairs USING (id_a, id_b)
          LEFT JOIN pairs_sizes a ON a.item_id = id_a
          LEFT JOIN pairs_sizes b ON b.item_id = id_b)""",
)

TOP_SIMILAR_ITEMS = build_query(
    _PAIRS,
    _NEIGHBOURS,
    select=f"""
    SELECT item_id,
           row_number() OVER (
               PARTITION BY item_id ORDER BY round({COSINE}, 9) DESC, neighbour_id)::INT AS place,
           neighbour_id, n_shared, {COSINE} AS score
    FROM neighbours QUALIFY place <= 10""",
)

SIMILARITY_THRESHOLD_SWEEP = build_query(
    _PAIRS,
    _NEIGHBOURS,
    """settings AS (
    SELECT measure, unnest(range(10, 101, 10))::INT AS threshold_pct
    FROM unnest(['jaccard', 'cosine']) m(measure))""",
    select="""
    SELECT measure, threshold_pct, count(item_id) // 2 AS n_pairs,
           count(DISTINCT item_id) AS n_items
    FROM settings LEFT JOIN neighbours ON if(
        measure = 'jaccard', 100 * n_shared >= threshold_pct * (n_a + n_b - n_shared),
        10000 * n_shared * n_shared >= threshold_pct * threshold_pct * n_a * n_b)
    GROUP BY ALL""",
)

SIMILAR_ITEM_GROUPS = build_query(
    _PAIRS,
    _NEIGHBOURS,
    f"linked AS (SELECT * FROM neighbours WHERE {COSINE_AT_LEAST_HALF})",
    """reached(item_id, other) AS (
    SELECT item_id, item_id FROM pairs_sizes
    UNION SELECT r.item_id, l.neighbour_id FROM reached r JOIN linked l ON l.item_id = r.other)""",
    select="""
    SELECT item_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY item_id""",
)

MATCHED_PAIRS = build_query(
    _PAIRS,
    LISTED_PAIRS,
    select=f"""
    SELECT id_a, id_b, CASE WHEN n_lines IS NULL THEN 'found_only'
                            WHEN n_shared IS NULL THEN 'listed_only' ELSE 'matched' END AS status
    FROM (SELECT * FROM pairs WHERE {JACCARD_AT_LEAST_HALF}) FULL JOIN listed USING (id_a, id_b)""",
)

PAIR_PRECISION_RECALL = build_query(
    _PAIRS,
    LISTED_PAIRS,
    f"""counts AS (
    SELECT 'jaccard' AS measure, count(n_lines) AS tp, count(*) AS n_found
    FROM pairs LEFT JOIN listed USING (id_a, id_b) WHERE {JACCARD_AT_LEAST_HALF}
    UNION ALL SELECT 'cosine', count(n_lines), count(*)
    FROM pairs LEFT JOIN listed USING (id_a, id_b) WHERE {COSINE_AT_LEAST_HALF})""",
    select="""
    SELECT *, tp / nullif(n_found, 0) AS "precision", tp / nullif(n_truth, 0) AS recall,
           tp / nullif(n_distinct, 0) AS distinct_recall
    FROM (SELECT *,
                 (SELECT count(*) FROM related_pairs
                  WHERE item_a IS NOT NULL AND item_b IS NOT NULL) AS n_truth,
                 (SELECT count(*) FROM listed) AS n_distinct
          FROM counts)""",
)

WRITE_PAIRS = build_query(
    _PAIRS,
    select=f"""
    SELECT row_number() OVER (ORDER BY id_a, id_b) AS line_no, id_a, id_b, {JACCARD} AS score
    FROM pairs WHERE n_shared >= 2""",
)

REFRESH_JACCARD_PAIRS = build_query(
    _PAIRS,
    """everything AS (
    SELECT user_id, item_id FROM ratings UNION ALL SELECT user_id, item_id FROM rating_feed)""",
    item_overlaps("later", "everything"),
    select=changes(
        f"SELECT id_a, id_b, {JACCARD} AS score FROM pairs WHERE {JACCARD_AT_LEAST_HALF}",
        f"SELECT id_a, id_b, {JACCARD} AS score FROM later WHERE {JACCARD_AT_LEAST_HALF}",
    ),
)
