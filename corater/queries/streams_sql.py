"""DuckDB reference SQL for the queries in ``streams``, run as a batch over the full input."""

from corater.queries.tables_sql import (
    EVENTS,
    JACCARD_AT_LEAST_HALF,
    HAS_IDS,
    JACCARD,
    TYPED_RATINGS,
    IS_VALID_RATING,
    parsed_fields,
    item_overlaps,
    predictor,
    build_query,
)

_COUNTED = f"{EVENTS}, counted AS (SELECT * FROM events WHERE {IS_VALID_RATING})"

STREAM_INGEST_RATINGS = build_query(
    parsed_fields("parsed", "rating_lines"),
    select=f"""
    SELECT line_id, file_name, user_id, item_id, rating
    FROM parsed WHERE NOT has_token AND {IS_VALID_RATING}""",
)

STREAM_LATEST_RATINGS = build_query(
    _COUNTED,
    select="""
    SELECT user_id, item_id, rating, rated_at,
           count(*) OVER (PARTITION BY user_id, item_id) AS n_events
    FROM counted
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1""",
)

STREAM_MEAN_RATINGS = build_query(
    _COUNTED,
    select="""
    SELECT 'user' AS side, user_id AS id, count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM counted GROUP BY user_id
    UNION ALL SELECT 'item', item_id, count(*), avg(rating) FROM counted GROUP BY item_id""",
)

STREAM_JACCARD_PAIRS = build_query(
    item_overlaps("pairs", "rating_feed"),
    select=f"SELECT id_a, id_b, {JACCARD} AS score FROM pairs WHERE {JACCARD_AT_LEAST_HALF}",
)

STREAM_PREDICT = build_query(
    TYPED_RATINGS,
    EVENTS,
    f"asked AS (SELECT event_id, user_id, item_id FROM events WHERE {HAS_IDS})",
    predictor("by_item", "asked", "rated", "item", 2),
    select="""
    SELECT event_id, user_id, item_id, prediction
    FROM asked LEFT JOIN by_item USING (user_id, item_id)""",
)

STREAM_DAILY_ERROR = build_query(
    TYPED_RATINGS,
    _COUNTED,
    predictor("by_user", "counted", "rated", "user", 6),
    """errors AS (
    SELECT make_timestamp(epoch_us(rated_at))::DATE AS rated_on,
           round(abs(rating - prediction), 9) AS error
    FROM counted LEFT JOIN by_user USING (user_id, item_id) WHERE rated_at IS NOT NULL)""",
    select="""
    SELECT rated_on, count(*) AS n_events, count(error) AS n_scored, sqrt(avg(error ** 2)) AS rmse,
           [count(*) FILTER (floor(error) = 0), count(*) FILTER (floor(error) = 1),
            count(*) FILTER (floor(error) = 2), count(*) FILTER (floor(error) = 3),
            count(*) FILTER (error >= 4)] AS error_counts
    FROM errors GROUP BY rated_on""",
)
