"""Common table expressions (CTEs) used to build the DuckDB reference SQL for each query.

They implement the definitions literally with all-pairs joins, so they are only suitable for small
tables. The tests compare each query with its reference SQL.
"""

HAS_IDS = "user_id IS NOT NULL AND item_id IS NOT NULL"
IS_VALID_RATING = f"{HAS_IDS} AND isfinite(rating)"

TYPED_RATINGS = f"""
rated AS (SELECT user_id, item_id, rating FROM ratings WHERE {IS_VALID_RATING}),
held AS (SELECT user_id, item_id, rating FROM holdout_ratings WHERE {IS_VALID_RATING})"""

EVENTS = "events AS (SELECT DISTINCT * FROM rating_feed)"

LISTED_PAIRS = """
listed AS (
    SELECT least(item_a, item_b) AS id_a, greatest(item_a, item_b) AS id_b, count(*) AS n_lines
    FROM related_pairs WHERE item_a <> item_b GROUP BY ALL)"""

JACCARD = "n_shared / nullif(n_a + n_b - n_shared, 0)"
COSINE = "n_shared / nullif(sqrt(n_a * n_b), 0)"
JACCARD_AT_LEAST_HALF = "3 * n_shared >= n_a + n_b"
COSINE_AT_LEAST_HALF = "4 * n_shared * n_shared >= n_a * n_b"


def build_query(*ctes: str, select: str) -> str:
    """Build a query from the given CTEs and a final SELECT statement."""
    return f"WITH RECURSIVE {','.join(ctes)}\n{select}"


def parsed_fields(name: str, lines_table: str) -> str:
    """Build a CTE that parses each line into two ids and a rating, each null if invalid."""

    def parse_id(field: str) -> str:
        return f"if(regexp_full_match({field}, '[+-]?[0-9]+'), try_cast({field} AS BIGINT), NULL)"

    return rf"""
{name} AS (
    SELECT line_id, file_name, line, contains(line, 'userID') AS has_token, len(f) AS n_fields,
           {parse_id("f[1]")} AS user_id, {parse_id("f[2]")} AS item_id,
           if(regexp_full_match(f[3], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
              AND isfinite(try_cast(f[3] AS DOUBLE)), try_cast(f[3] AS DOUBLE), NULL) AS rating
    FROM (SELECT *, string_split(line, ',') AS f FROM {lines_table}))"""


def cells(name: str, ratings_table: str) -> str:
    """Build a CTE with the mean rating for each user-item pair."""
    return f"\n{name} AS (SELECT user_id, item_id, avg(rating) AS rating FROM {ratings_table} GROUP BY ALL)"


def item_overlaps(name: str, ratings_table: str) -> str:
    """Build CTEs for item pairs with a shared rater; ``<name>_sizes`` counts raters per item."""
    return f"""
{name}_raters AS (SELECT DISTINCT user_id, item_id FROM {ratings_table} WHERE {HAS_IDS}),
{name}_sizes AS (SELECT item_id, count(*) AS n FROM {name}_raters GROUP BY ALL),
{name} AS (
    SELECT a.item_id AS id_a, b.item_id AS id_b, sa.n AS n_a, sb.n AS n_b, count(*) AS n_shared
    FROM {name}_raters a
    JOIN {name}_raters b ON a.user_id = b.user_id AND a.item_id < b.item_id
    JOIN {name}_sizes sa ON sa.item_id = a.item_id
    JOIN {name}_sizes sb ON sb.item_id = b.item_id
    GROUP BY ALL)"""


def graph(name: str, cells_table: str, side: str, min_overlap: int) -> str:
    """Build a CTE with the pairwise Pearson correlations of users or items in ``cells_table``."""
    id_col, join_key = _id_columns(side)
    return f"""
{name} AS (
    SELECT a.{id_col} AS id_a, b.{id_col} AS id_b, count(*) AS n_shared, corr(a.rating, b.rating) AS score
    FROM {cells_table} a JOIN {cells_table} b ON a.{join_key} = b.{join_key} AND a.{id_col} < b.{id_col}
    GROUP BY a.{id_col}, b.{id_col}
    HAVING count(*) >= {min_overlap}
       AND round(min(a.rating), 9) < round(max(a.rating), 9)
       AND round(min(b.rating), 9) < round(max(b.rating), 9))"""


def similar_item_graph(name: str, cells_table: str, ratings_table: str) -> str:
    """Build the item graph of ``cells_table`` for pairs with Jaccard >= 0.5 in ``ratings_table``."""
    return f"""{item_overlaps(f"{name}_overlaps", ratings_table)}, {graph(f"{name}_all", cells_table, "item", 2)},
{name} AS (
    SELECT * FROM {name}_all
    SEMI JOIN (SELECT * FROM {name}_overlaps WHERE {JACCARD_AT_LEAST_HALF}) USING (id_a, id_b))"""


def links(pairs_table: str) -> str:
    """Build a subquery that returns each graph edge in both directions."""
    return f"""(SELECT id_a AS id, id_b AS neighbour_id, score AS weight FROM {pairs_table}
        UNION ALL SELECT id_b, id_a, score FROM {pairs_table})"""


def votes(name: str, cells_table: str, pairs_table: str, side: str) -> str:
    """Build a CTE with each neighbour's ``rating``, ``opinion`` and ``weight`` per target cell."""
    id_col, other_id_col = _id_columns(side)
    leave_one_out_mean = (
        "(sum(rating) OVER profile - rating) / nullif(count(*) OVER profile - 1, 0)"
    )
    opinion_expr = f"rating - {leave_one_out_mean}" if side == "user" else "rating"
    return f"""
{name} AS (
    SELECT l.id AS {id_col}, c.{other_id_col}, l.neighbour_id, l.weight, c.rating, c.opinion
    FROM {links(pairs_table)} l
    JOIN (SELECT *, {opinion_expr} AS opinion FROM {cells_table} WINDOW profile AS (PARTITION BY user_id)) c
      ON c.{id_col} = l.neighbour_id)"""


def predictions(
    name: str,
    targets_table: str,
    ratings_table: str,
    votes_table: str,
    side: str,
    last_only: bool = False,
) -> str:
    """Build CTEs that predict each distinct target whose user or item is in ``ratings_table``."""
    id_col = _id_columns(side)[0]
    last_neighbour_filter = (
        "QUALIFY neighbour_id = max(neighbour_id) OVER (PARTITION BY user_id, item_id)"
    )
    return f"""
{name}_raw AS (
    SELECT user_id, item_id, m, count(weight) AS n_neighbours,
           {"m +" if side == "user" else ""} sum(weight * opinion) / sum(abs(weight)) AS raw
    FROM (SELECT DISTINCT user_id, item_id FROM {targets_table})
    JOIN (SELECT {id_col}, avg(rating) AS m FROM {ratings_table} GROUP BY ALL) USING ({id_col})
    LEFT JOIN (SELECT * FROM {votes_table} WHERE round(weight, 9) <> 0 {last_neighbour_filter if last_only else ""})
        USING (user_id, item_id)
    GROUP BY user_id, item_id, m),
{name} AS (
    SELECT *, round(CASE WHEN raw IS NULL THEN m
                         WHEN round(raw, 9) > 5 THEN raw - m / 2
                         WHEN round(raw, 9) < 0 THEN raw + m / 2
                         ELSE raw END, 9) AS prediction
    FROM {name}_raw)"""


def predictor(
    name: str, targets_table: str, ratings_table: str, side: str, min_overlap: int
) -> str:
    """Build CTEs that predict from all neighbours, via ``<name>_graph`` and ``<name>_votes``."""
    ctes = [
        cells(f"{name}_cells", ratings_table),
        graph(f"{name}_graph", f"{name}_cells", side, min_overlap),
        votes(f"{name}_votes", f"{name}_cells", f"{name}_graph", side),
        predictions(name, targets_table, ratings_table, f"{name}_votes", side),
    ]
    return ",".join(ctes)


def recommendations(name: str, ratings_table: str, side: str) -> str:
    """Build CTEs for each user's top 10 unrated items, from correlated users or similar items."""
    cells_table = f"{name}_cells"
    pairs_table = f"{name}_graph"
    item_graph_ctes = similar_item_graph(pairs_table, cells_table, ratings_table)
    ctes = [
        cells(cells_table, ratings_table),
        graph(pairs_table, cells_table, side, 6) if side == "user" else item_graph_ctes,
        votes(f"{name}_votes", cells_table, pairs_table, side),
        f"""{name}_unrated AS (
            SELECT * FROM {name}_votes ANTI JOIN {cells_table} USING (user_id, item_id)
            WHERE round(weight, 9) <> 0)""",
        predictions(
            f"{name}_scores", f"{name}_unrated", ratings_table, f"{name}_votes", side
        ),
        f"""{name} AS (
            SELECT user_id,
                   row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, item_id)::INT
                       AS place,
                   item_id, prediction AS score
            FROM {name}_scores QUALIFY place <= 10)""",
    ]
    return ",".join(ctes)


def changes(old_query: str, new_query: str) -> str:
    """Build a query that diffs two sets of scored pairs."""
    return f"""
    SELECT id_a, id_b,
           CASE WHEN o.score IS NULL THEN 'added' WHEN n.score IS NULL THEN 'removed'
                ELSE 'rescored' END AS outcome,
           o.score AS old_score, n.score AS new_score
    FROM ({old_query}) o FULL JOIN ({new_query}) n USING (id_a, id_b)
    WHERE o.score IS DISTINCT FROM n.score"""


def _id_columns(side: str) -> tuple[str, str]:
    return ("user_id", "item_id") if side == "user" else ("item_id", "user_id")


SPLIT = f"""
training AS (SELECT * FROM rated ANTI JOIN held USING (user_id, item_id, rating)),
{cells("cells", "training")}"""

TYPED_SPLIT = f"{TYPED_RATINGS}, {SPLIT}"

TEXT_SPLIT = f"""{parsed_fields("rating_fields", "rating_lines")},
{parsed_fields("held_fields", "holdout_lines")},
rated AS (SELECT user_id, item_id, rating FROM rating_fields WHERE NOT has_token AND {IS_VALID_RATING}),
held AS (SELECT user_id, item_id, rating FROM held_fields WHERE NOT has_token AND {IS_VALID_RATING}),
{SPLIT}"""

USER_BASED_PREDICTIONS = predictor("by_user", "held", "training", "user", 6)
ITEM_BASED_PREDICTIONS = predictor("by_item", "held", "training", "item", 2)
SIMILAR_ITEM_VOTES = f"""{similar_item_graph("by_similar_graph", "cells", "rated")},
{votes("by_similar_votes", "cells", "by_similar_graph", "item")}"""
