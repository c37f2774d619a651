"""DuckDB reference SQL for the queries in ``ratings``."""

from corater.queries.tables_sql import (
    HAS_IDS,
    TYPED_RATINGS,
    TYPED_SPLIT,
    IS_VALID_RATING,
    parsed_fields,
    build_query,
)

READ_RATINGS = build_query(
    parsed_fields("parsed", "rating_lines"),
    select=f"SELECT line_id, user_id, item_id, rating FROM parsed WHERE NOT has_token AND {IS_VALID_RATING}",
)

READ_PAIRS = build_query(
    parsed_fields("parsed", "pair_lines"),
    select="""
    SELECT least(user_id, item_id) AS id_a, greatest(user_id, item_id) AS id_b, count(*) AS n_lines
    FROM parsed WHERE user_id <> item_id GROUP BY ALL""",
)

VALIDATE_RATING_FILES = build_query(
    parsed_fields("rated", "rating_lines"),
    parsed_fields("held", "holdout_lines"),
    """classes AS (
    SELECT *, CASE WHEN has_token THEN 'header' WHEN n_fields < 3 THEN 'short'
                   WHEN user_id IS NULL OR item_id IS NULL THEN 'id'
                   WHEN rating IS NULL THEN 'rating' ELSE 'good' END AS class
    FROM (SELECT 'rating_lines' AS source, * FROM rated
          UNION ALL SELECT 'holdout_lines', * FROM held))""",
    select="""
    SELECT source, file_name, count(*) AS n_lines,
           count(*) FILTER (class = 'header') AS n_headers,
           count(*) FILTER (class = 'short') AS n_short,
           count(*) FILTER (class = 'id') AS n_bad_id,
           count(*) FILTER (class = 'rating') AS n_bad_rating,
           count(*) FILTER (class = 'good') AS n_good,
           min(line_id) FILTER (class NOT IN ('header', 'good')) AS first_bad_line_id,
           bool_and(class IN ('header', 'good')) AS passes
    FROM classes GROUP BY source, file_name""",
)

TRAINING_SPLIT = build_query(TYPED_SPLIT, select="SELECT * FROM training")

HOLDOUT_AUDIT = build_query(
    TYPED_SPLIT,
    f"""facts AS (
    SELECT coalesce({IS_VALID_RATING}, false) AS usable,
           user_id IN (SELECT user_id FROM training) AS has_user,
           item_id IN (SELECT item_id FROM training) AS has_item,
           EXISTS (FROM training t WHERE t.user_id = h.user_id AND t.item_id = h.item_id) AS leaked,
           EXISTS (FROM rated r WHERE r.user_id = h.user_id AND r.item_id = h.item_id
                                  AND r.rating = h.rating) AS in_ratings
    FROM holdout_ratings h)""",
    """audited AS (
    SELECT in_ratings,
           CASE WHEN NOT usable THEN 'unusable' WHEN NOT has_user AND NOT has_item THEN 'cold_both'
                WHEN NOT has_user THEN 'cold_user' WHEN NOT has_item THEN 'cold_item'
                WHEN leaked THEN 'leaked' ELSE 'ready' END AS status
    FROM facts)""",
    select="""
    SELECT status, count(in_ratings) AS n_rows, count(*) FILTER (in_ratings) AS n_in_ratings
    FROM unnest(['unusable', 'cold_both', 'cold_user', 'cold_item', 'leaked', 'ready']) s(status)
    LEFT JOIN audited USING (status) GROUP BY status""",
)

REPEATED_CELLS = build_query(
    TYPED_RATINGS,
    select="""
    SELECT user_id, item_id, count(*) AS n_rows, count(DISTINCT rating) AS n_values,
           min(rating) AS min_rating, max(rating) AS max_rating, avg(rating) AS mean_rating
    FROM rated GROUP BY ALL HAVING count(*) > 1""",
)

_LATEST = """QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1"""

MERGE_RATING_FEED = build_query(
    f"history AS (SELECT user_id, item_id, rating, rated_at FROM ratings WHERE {IS_VALID_RATING})",
    f"feed AS (SELECT user_id, item_id, rating, rated_at FROM rating_feed WHERE {IS_VALID_RATING})",
    f"earlier AS (SELECT * FROM history {_LATEST})",
    f"merged AS (SELECT * FROM (FROM history UNION ALL FROM feed) {_LATEST})",
    select="""
    SELECT m.*,
           CASE WHEN e.rating IS NULL THEN 'inserted'
                WHEN e.rating <> m.rating OR e.rated_at IS DISTINCT FROM m.rated_at THEN 'updated'
                ELSE 'kept' END AS outcome
    FROM merged m LEFT JOIN earlier e ON e.user_id = m.user_id AND e.item_id = m.item_id""",
)

INTERACTIONS = f"SELECT DISTINCT user_id, item_id FROM ratings WHERE {HAS_IDS}"

_SETS = f"""
filled AS ({INTERACTIONS}),
sets AS (SELECT 'user' AS side, user_id AS id, item_id AS member FROM filled
         UNION ALL SELECT 'item', item_id, user_id FROM filled)"""

_WIDTH = "try_cast(max(user_id)::HUGEINT + 1 AS BIGINT)"

MATRIX_SHAPE = build_query(
    _SETS,
    select=f"""
    SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
           count(*) AS n_interactions, {_WIDTH} AS width,
           n_interactions / nullif(n_users * n_items, 0) AS density
    FROM filled""",
)

ACTIVITY_DISTRIBUTION = build_query(
    _SETS,
    select="""
    SELECT side, (2 ** floor(log2(d)))::BIGINT AS degree_from, count(*) AS n_ids,
           max(d) AS max_degree, sum(d)::BIGINT AS n_interactions,
           sum(d * (d - 1) // 2)::BIGINT AS n_pairs
    FROM (SELECT side, count(*) AS d FROM sets GROUP BY side, id) GROUP BY ALL""",
)

DENSE_IDS = build_query(
    _SETS,
    select="""
    SELECT DISTINCT side, id, dense_rank() OVER (PARTITION BY side ORDER BY id) - 1 AS dense_id
    FROM sets""",
)

_PIECES = """
pieces AS (
    SELECT side, id, piece, size, list(member ORDER BY member) AS members
    FROM (SELECT *, count(*) OVER (PARTITION BY side, id) AS size,
                 ((row_number() OVER (PARTITION BY side, id ORDER BY member) - 1) // 10000)::INT
                     AS piece
          FROM sets)
    GROUP BY ALL)"""

MEMBER_SETS = build_query(_SETS, _PIECES, select="SELECT * FROM pieces")

ITEM_VECTORS = build_query(
    _SETS,
    _PIECES,
    select=f"""
    SELECT id AS item_id, piece, (SELECT {_WIDTH} FROM filled) AS width, size AS n_raters,
           members AS indices
    FROM pieces WHERE side = 'item'""",
)

RATING_PROFILES = build_query(
    TYPED_SPLIT,
    select="""
    SELECT user_id, count(*) AS n_items, list(item_id ORDER BY item_id) AS item_ids,
           list(rating ORDER BY item_id) AS item_ratings
    FROM cells GROUP BY user_id""",
)

MEAN_RATINGS = build_query(
    TYPED_SPLIT,
    select="""
    SELECT 'user' AS side, user_id AS id, count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM training GROUP BY user_id
    UNION ALL SELECT 'item', item_id, count(*), avg(rating) FROM training GROUP BY item_id""",
)

LEAVE_ONE_OUT_MEANS = build_query(
    TYPED_SPLIT,
    select="""
    SELECT c.user_id, c.item_id, c.rating, round(avg(o.rating), 9) AS loo_mean,
           round(c.rating - avg(o.rating), 9) AS deviation
    FROM cells c LEFT JOIN cells o ON o.user_id = c.user_id AND o.item_id <> c.item_id
    GROUP BY c.user_id, c.item_id, c.rating""",
)
