"""DuckDB reference SQL for the queries in ``correlation``."""

from corater.queries.tables_sql import (
    ITEM_BASED_PREDICTIONS,
    USER_BASED_PREDICTIONS,
    EVENTS,
    SIMILAR_ITEM_VOTES,
    TYPED_RATINGS,
    TYPED_SPLIT,
    IS_VALID_RATING,
    cells,
    changes,
    graph,
    links,
    build_query,
)

_SHOWN = "SELECT id_a, id_b, n_shared, round(score, 9) AS score FROM"

USER_PEARSON = build_query(
    TYPED_SPLIT, USER_BASED_PREDICTIONS, select=f"{_SHOWN} by_user_graph"
)

ITEM_PEARSON_ALL = build_query(
    TYPED_SPLIT, ITEM_BASED_PREDICTIONS, select=f"{_SHOWN} by_item_graph"
)

# Expected result of ``item_pearson_lsh`` when the LSH search has no false negatives.
SIMILAR_ITEM_PEARSON = build_query(
    TYPED_SPLIT, SIMILAR_ITEM_VOTES, select=f"{_SHOWN} by_similar_graph"
)

_DONORS = "donors AS (SELECT * FROM by_user_graph WHERE round(score, 9) > 0.9)"

THRESHOLD_PAIRS = build_query(
    TYPED_SPLIT, USER_BASED_PREDICTIONS, _DONORS, select=f"{_SHOWN} donors"
)

_NEIGHBOURS = """user_id, item_id, neighbour_id, rating, round(weight, 9) AS weight
    FROM by_{0}_votes SEMI JOIN held USING (user_id, item_id)"""

RATED_NEIGHBOURS_USER = build_query(
    TYPED_SPLIT, USER_BASED_PREDICTIONS, select=f"SELECT {_NEIGHBOURS.format('user')}"
)

RATED_NEIGHBOURS_ITEM = build_query(
    TYPED_SPLIT, ITEM_BASED_PREDICTIONS, select=f"SELECT {_NEIGHBOURS.format('item')}"
)

RATED_NEIGHBOURS = build_query(
    TYPED_SPLIT,
    USER_BASED_PREDICTIONS,
    ITEM_BASED_PREDICTIONS,
    select=f"""SELECT 'user' AS side, {_NEIGHBOURS.format("user")}
    UNION ALL SELECT 'item', {_NEIGHBOURS.format("item")}""",
)

_LENT = f"""
lent AS (
    SELECT * FROM (
        SELECT d.id AS user_id, c.item_id, d.neighbour_id AS donor_id, c.rating
        FROM {links("donors")} d JOIN cells c ON c.user_id = d.neighbour_id)
    ANTI JOIN cells USING (user_id, item_id))"""

IMPUTE_RATINGS = build_query(
    TYPED_SPLIT, USER_BASED_PREDICTIONS, _DONORS, _LENT, select="SELECT * FROM lent"
)

AUGMENTED = f"""{USER_BASED_PREDICTIONS}, {_DONORS}, {_LENT},
augmented AS (
    SELECT user_id, item_id, avg(rating) AS rating, count(*) AS n_donors FROM lent GROUP BY ALL
    UNION ALL SELECT *, 0 FROM cells)"""

AUGMENT_RATINGS = build_query(TYPED_SPLIT, AUGMENTED, select="SELECT * FROM augmented")

REFRESH_USER_PEARSON = build_query(
    TYPED_RATINGS,
    EVENTS,
    f"""everything AS (
    SELECT * FROM rated UNION ALL SELECT user_id, item_id, rating FROM events WHERE {IS_VALID_RATING})""",
    cells("old_cells", "rated"),
    cells("new_cells", "everything"),
    graph("old_graph", "old_cells", "user", 6),
    graph("new_graph", "new_cells", "user", 6),
    select=changes(f"{_SHOWN} old_graph", f"{_SHOWN} new_graph"),
)
