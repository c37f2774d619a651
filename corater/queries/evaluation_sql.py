"""DuckDB reference SQL for the queries in ``evaluation``."""

from corater.queries.tables_sql import (
    ITEM_BASED_PREDICTIONS,
    USER_BASED_PREDICTIONS,
    SIMILAR_ITEM_VOTES,
    TYPED_RATINGS,
    TYPED_SPLIT,
    predictions,
    predictor,
    recommendations,
    build_query,
    votes,
)

_SIDES = ("user", "item")
_OVERLAPS = (3, 4, 6, 8, 10)
_ITEM_OVERLAPS = (2, 3, 4, 6, 10)
_ERROR = "round(abs(rating - prediction), 9)"
_RMSE = "sqrt(avg((rating - prediction) ** 2)) AS rmse"
_FALLBACKS = "count(*) FILTER (n_neighbours = 0) AS n_fallback"
_COVERAGE = f"count(prediction) AS n_scored, {_FALLBACKS}, {_RMSE}"
_ALL = "\nUNION ALL\n".join

PREDICTION_ERRORS = build_query(
    TYPED_SPLIT,
    USER_BASED_PREDICTIONS,
    select=f"""
    SELECT user_id, item_id, rating, prediction, {_ERROR} AS abs_error
    FROM held JOIN by_user USING (user_id, item_id)""",
)

RMSE = build_query(
    TYPED_SPLIT,
    USER_BASED_PREDICTIONS,
    select=f"SELECT count(*) AS n_scored, {_RMSE} FROM held JOIN by_user USING (user_id, item_id)",
)

ERROR_HISTOGRAM = build_query(
    TYPED_SPLIT,
    USER_BASED_PREDICTIONS,
    ITEM_BASED_PREDICTIONS,
    """ranges(bucket, label) AS (VALUES
    (0, '>=0 and <1'), (1, '>=1 and <2'), (2, '>=2 and <3'), (3, '>=3 and <4'), (4, '>=4'))""",
    select=_ALL(f"""SELECT '{side}' AS predictor, bucket, label, count(error) AS n_rows
        FROM ranges
        LEFT JOIN (SELECT {_ERROR} AS error FROM held JOIN by_{side} USING (user_id, item_id))
            ON least(floor(error), 4) = bucket
        GROUP BY bucket, label""" for side in _SIDES),
)

RMSE_BY_PREDICTOR = build_query(
    TYPED_SPLIT,
    USER_BASED_PREDICTIONS,
    ITEM_BASED_PREDICTIONS,
    *(
        f"""{predictions(f"{side}_last", "held", "training", f"by_{side}_votes", side, True)},
        {side}_weighted AS (SELECT * FROM by_{side}),
        {side}_mean AS (SELECT user_id, item_id, m AS prediction FROM by_{side})"""
        for side in _SIDES
    ),
    select=_ALL(
        f"""SELECT '{side}_{variant}' AS predictor, count(prediction) AS n_scored,
               count(*) - count(prediction) AS n_dropped, {_RMSE}
        FROM held LEFT JOIN {side}_{variant} USING (user_id, item_id)"""
        for side in _SIDES
        for variant in ("mean", "weighted", "last")
    ),
)

ERROR_BY_USER_ACTIVITY = build_query(
    TYPED_SPLIT,
    USER_BASED_PREDICTIONS,
    select=f"""
    SELECT (2 ** floor(log2(n)))::BIGINT AS ratings_from, count(DISTINCT user_id) AS n_users,
           {_COVERAGE}, sqrt(avg((rating - round(m, 9)) ** 2)) AS baseline_rmse
    FROM held JOIN by_user USING (user_id, item_id)
    JOIN (SELECT user_id, count(*) AS n FROM training GROUP BY ALL) USING (user_id)
    GROUP BY ALL""",
)

MIN_OVERLAP_SWEEP = build_query(
    TYPED_SPLIT,
    *(predictor(f"from{n}", "held", "training", "user", n) for n in _OVERLAPS),
    select=_ALL(
        f"""SELECT {n} AS min_overlap, (SELECT count(*) FROM from{n}_graph) AS n_pairs, {_COVERAGE}
        FROM held JOIN from{n} USING (user_id, item_id)"""
        for n in _OVERLAPS
    ),
)

_ITEM_TRIALS = _ALL(
    f"""SELECT {n} AS min_overlap, (SELECT count(*) FROM graph{n}) AS n_pairs, {_COVERAGE}
    FROM held JOIN from{n} USING (user_id, item_id)"""
    for n in _ITEM_OVERLAPS
)

TUNE_ITEM_OVERLAP = build_query(
    TYPED_SPLIT,
    SIMILAR_ITEM_VOTES,
    *(
        f"""graph{n} AS (SELECT * FROM by_similar_graph WHERE n_shared >= {n}),
        {votes(f"votes{n}", "cells", f"graph{n}", "item")},
        {predictions(f"from{n}", "held", "training", f"votes{n}", "item")}"""
        for n in _ITEM_OVERLAPS
    ),
    select=f"""
    SELECT *, row_number() OVER (ORDER BY round(rmse, 9), min_overlap) = 1 AS is_best
    FROM ({_ITEM_TRIALS})""",
)

ITEM_PRUNING_EFFECT = build_query(
    TYPED_SPLIT,
    ITEM_BASED_PREDICTIONS,
    SIMILAR_ITEM_VOTES,
    predictions("by_similar", "held", "training", "by_similar_votes", "item"),
    select=_ALL(
        f"""SELECT '{variant}' AS variant, (SELECT count(*) FROM {cte_name}_graph) AS n_pairs,
               {_COVERAGE}
        FROM held JOIN {cte_name} USING (user_id, item_id)"""
        for variant, cte_name in {
            "all_pairs": "by_item",
            "similar_pairs": "by_similar",
        }.items()
    ),
)

CROSS_VALIDATE_USER_BASED = build_query(
    TYPED_RATINGS,
    "folded AS (SELECT *, ((user_id::HUGEINT + item_id) % 5 + 5) % 5 AS part FROM rated)",
    *(
        f"""test{fold} AS (SELECT * FROM folded WHERE part = {fold}),
        training{fold} AS (SELECT * FROM folded WHERE part <> {fold}),
        {predictor(f"fold{fold}", f"test{fold}", f"training{fold}", "user", 6)}"""
        for fold in range(5)
    ),
    select=_ALL(
        f"""SELECT {fold} AS fold, count(*) AS n_test, {_COVERAGE}
        FROM test{fold} LEFT JOIN fold{fold} USING (user_id, item_id)"""
        for fold in range(5)
    ),
)

_HITS = _ALL(
    f"""SELECT '{side}' AS recommender, {k} AS k, count(*) AS n_recommended,
           (SELECT count(*) FROM wanted) AS n_held_out, count(hit) AS n_hits
    FROM {side}_lists LEFT JOIN wanted USING (user_id, item_id)
    WHERE place <= {k} AND user_id IN (SELECT user_id FROM held)"""
    for side in _SIDES
    for k in (1, 5, 10)
)

RECOMMENDATION_PRECISION_RECALL = build_query(
    TYPED_SPLIT,
    *(recommendations(f"{side}_lists", "training", side) for side in _SIDES),
    "wanted AS (SELECT DISTINCT user_id, item_id, true AS hit FROM held)",
    select=f"""
    SELECT *, n_hits / nullif(n_recommended, 0) AS "precision",
           n_hits / nullif(n_held_out, 0) AS recall
    FROM ({_HITS})""",
)
