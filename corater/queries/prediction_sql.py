"""DuckDB reference SQL for the queries in ``prediction``."""

from corater.queries.correlation_sql import AUGMENTED
from corater.queries.tables_sql import (
    ITEM_BASED_PREDICTIONS,
    USER_BASED_PREDICTIONS,
    EVENTS,
    SIMILAR_ITEM_VOTES,
    TEXT_SPLIT,
    TYPED_RATINGS,
    TYPED_SPLIT,
    IS_VALID_RATING,
    graph,
    predictions,
    recommendations,
    build_query,
    votes,
)

_WITH_SUPPORT = "SELECT user_id, item_id, n_neighbours, prediction FROM"
_PER_ROW = "SELECT user_id, item_id, prediction FROM held JOIN by_last USING (user_id, item_id)"

PREDICT_USER_BASED = build_query(
    TYPED_SPLIT, USER_BASED_PREDICTIONS, select=f"{_WITH_SUPPORT} by_user"
)

PREDICT_USER_BASED_LAST = build_query(
    TEXT_SPLIT,
    USER_BASED_PREDICTIONS,
    predictions("by_last", "held", "training", "by_user_votes", "user", last_only=True),
    select=_PER_ROW,
)

PREDICT_ITEM_BASED = build_query(
    TYPED_SPLIT,
    SIMILAR_ITEM_VOTES,
    predictions("by_similar", "held", "training", "by_similar_votes", "item"),
    select="SELECT user_id, item_id, prediction FROM by_similar",
)

PREDICT_ITEM_BASED_LAST = build_query(
    TEXT_SPLIT,
    SIMILAR_ITEM_VOTES,
    predictions(
        "by_last", "held", "training", "by_similar_votes", "item", last_only=True
    ),
    select=_PER_ROW,
)

PREDICT_ITEM_BASED_ALL_PAIRS = build_query(
    TYPED_SPLIT, ITEM_BASED_PREDICTIONS, select=f"{_WITH_SUPPORT} by_item"
)

PREDICT_USER_IMPUTED = build_query(
    TYPED_SPLIT,
    AUGMENTED,
    graph("filled_graph", "augmented", "user", 3),
    votes("filled_votes", "augmented", "filled_graph", "user"),
    predictions("by_filled", "held", "training", "filled_votes", "user"),
    select=f"{_WITH_SUPPORT} by_filled",
)

PREDICT_WITH_FALLBACK = build_query(
    TYPED_SPLIT,
    USER_BASED_PREDICTIONS,
    select="""
    SELECT user_id, item_id,
           CASE WHEN prediction IS NOT NULL THEN 'neighbours'
                WHEN item_mean IS NOT NULL THEN 'item_mean'
                WHEN user_mean IS NOT NULL THEN 'user_mean' ELSE 'global_mean' END AS basis,
           round(coalesce(prediction, item_mean, user_mean, (SELECT avg(rating) FROM training)), 9)
               AS prediction
    FROM (SELECT DISTINCT user_id, item_id FROM held)
    LEFT JOIN (SELECT * FROM by_user WHERE n_neighbours > 0) USING (user_id, item_id)
    LEFT JOIN (SELECT item_id, avg(rating) AS item_mean FROM training GROUP BY ALL) USING (item_id)
    LEFT JOIN (SELECT user_id, avg(rating) AS user_mean FROM training GROUP BY ALL) USING (user_id)
    """,
)

WRITE_PREDICTIONS = build_query(
    TYPED_SPLIT,
    select="""
    SELECT row_number() OVER (ORDER BY user_id, item_id) AS line_no, user_id, item_id, prediction
    FROM held
    JOIN (SELECT user_id, avg(rating) AS prediction FROM training GROUP BY ALL) USING (user_id)""",
)

CORRECT_RANGE = build_query(
    TYPED_SPLIT,
    USER_BASED_PREDICTIONS,
    ITEM_BASED_PREDICTIONS,
    select="""
    SELECT predictor, user_id, item_id, round(raw, 9) AS raw_prediction, round(m, 9) AS target_mean,
           prediction, prediction < 1 OR prediction > 5 AS off_scale
    FROM (SELECT 'user' AS predictor, * FROM by_user UNION ALL SELECT 'item', * FROM by_item)
    WHERE round(raw, 9) > 5 OR round(raw, 9) < 0""",
)

RESCALE_PREDICTIONS = build_query(
    TYPED_SPLIT,
    ITEM_BASED_PREDICTIONS,
    select="""
    SELECT user_id, item_id, p AS raw_prediction,
           4 * (p - min(p) OVER ()) / nullif(max(p) OVER () - min(p) OVER (), 0) + 1 AS prediction
    FROM (SELECT user_id, item_id, prediction AS p FROM by_item)""",
)

RECOMMEND_USER_BASED = build_query(
    TYPED_RATINGS,
    recommendations("lists", "rated", "user"),
    select="SELECT * FROM lists",
)

RECOMMEND_ITEM_BASED = build_query(
    TYPED_RATINGS,
    recommendations("lists", "rated", "item"),
    select="SELECT * FROM lists",
)

RECOMMEND_WITH_FALLBACK = build_query(
    TYPED_RATINGS,
    recommendations("lists", "rated", "user"),
    "items AS (SELECT item_id, count(*) AS n_raters FROM lists_cells GROUP BY ALL)",
    select="""
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY own, n_raters DESC, item_id)::INT
               AS place,
           item_id, if(own IS NULL, 'popular', 'neighbours') AS basis, score, n_raters
    FROM (SELECT DISTINCT user_id FROM ratings WHERE user_id IS NOT NULL) CROSS JOIN items
    ANTI JOIN rated USING (user_id, item_id)
    LEFT JOIN (SELECT user_id, item_id, score, place AS own FROM lists) USING (user_id, item_id)
    QUALIFY place <= 10""",
)

REFRESH_RECOMMENDATIONS = build_query(
    TYPED_RATINGS,
    EVENTS,
    f"later AS (FROM rated UNION ALL SELECT user_id, item_id, rating FROM events WHERE {IS_VALID_RATING})",
    recommendations("old_lists", "rated", "item"),
    recommendations("new_lists", "later", "item"),
    select="""
    SELECT user_id, item_id,
           CASE WHEN o.place IS NULL THEN 'added' WHEN n.place IS NULL THEN 'removed'
                ELSE 'changed' END AS outcome,
           o.place AS old_place, n.place AS new_place, o.score AS old_score, n.score AS new_score
    FROM old_lists o FULL JOIN new_lists n USING (user_id, item_id)
    WHERE o.place IS DISTINCT FROM n.place OR o.score <> n.score""",
)
