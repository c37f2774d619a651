"""Operations on unordered pairs, each stored once as ``(id_a, id_b)`` with ``id_a < id_b``."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from corater.functions.numeric import round_column
from corater.plans.skew import skew_join

PAIR_KEY = ["id_a", "id_b"]


def order_pair_ids(pairs: DataFrame) -> DataFrame:
    """Put the smaller id of each pair first, leaving all other columns unchanged."""
    return pairs.withColumns({"id_a": least(*PAIR_KEY), "id_b": greatest(*PAIR_KEY)})


def swap_ends_if(pairs: DataFrame, condition: str, names: Iterable[str]) -> DataFrame:
    """Select ``*_a`` and ``*_b`` for ``names``, swapping them where the SQL ``condition`` holds."""
    return pairs.selectExpr(
        *(
            f"if({condition}, {name}_{other_suffix}, {name}_{suffix}) AS {name}_{suffix}"
            for name in names
            for suffix, other_suffix in ("ab", "ba")
        )
    )


def canonicalize_pairs(raw_pairs: DataFrame) -> DataFrame:
    """Deduplicate unordered pairs and drop self-pairs, counting occurrences in ``n_lines``."""
    return (
        order_pair_ids(raw_pairs.filter(col("id_a") != col("id_b")))
        .groupBy(*PAIR_KEY)
        .agg(count("*").alias("n_lines"))
    )


def symmetrize_pairs(pairs: DataFrame, *columns: str) -> DataFrame:
    """Return each pair in both directions, as ``(id, member)`` followed by ``columns``."""
    directions = array(
        struct(col("id_a").alias("id"), col("id_b").alias("member")),
        struct(col("id_b").alias("id"), col("id_a").alias("member")),
    )
    return pairs.select(inline(directions), *columns)


def suffix_columns(
    df: DataFrame, suffix: str, exclude: Iterable[str] = ()
) -> DataFrame:
    """Append ``_a`` or ``_b`` to the column names not in ``exclude``, ahead of a self-join."""
    excluded = set(exclude)
    return df.toDF(
        *(name if name in excluded else f"{name}_{suffix}" for name in df.columns)
    )


def with_pair_attributes(
    pairs: DataFrame, attributes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``attributes``, keyed by ``id``, to both ids of each pair as ``*_a`` and ``*_b``."""
    for suffix in "ab":
        pairs = skew_join(
            pairs, suffix_columns(attributes, suffix), f"id_{suffix}", how
        )
    return pairs


def filter_pairs_by_ids(pairs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the pairs with at least one id in ``ids``, which must be distinct."""
    flagged = with_pair_attributes(
        pairs, ids.select("id", lit(True).alias("touched")), "left"
    )
    return flagged.filter(col("touched_a") | col("touched_b")).select(*pairs.columns)


def filter_pairs_by_score(
    scored_pairs: DataFrame, threshold: float, strict: bool = False
) -> DataFrame:
    """Keep pairs whose rounded ``score`` is at least ``threshold``, or above it if ``strict``."""
    score = round_column("score")
    return scored_pairs.filter(score > threshold if strict else score >= threshold)


def reconcile_pairs(found_pairs: DataFrame, listed_pairs: DataFrame) -> DataFrame:
    """Reconcile distinct ``found_pairs`` with a raw list as matched, found_only or listed_only."""
    status = (
        when(col("found").isNull(), "listed_only")
        .when(col("n_lines").isNull(), "found_only")
        .otherwise("matched")
    )
    return (
        found_pairs.select(*PAIR_KEY, lit(True).alias("found"))
        .join(canonicalize_pairs(listed_pairs), PAIR_KEY, "full")
        .select(*PAIR_KEY, status.alias("status"))
    )


def diff_pairs(
    old_pairs: DataFrame, new_pairs: DataFrame, score_changed: Column
) -> DataFrame:
    """Return the added, removed and rescored pairs, with ``old_score`` and ``new_score``.

    ``score_changed`` is a predicate on those columns that marks a pair in both inputs as rescored.
    """
    outcome = (
        when(col("old_score").isNull(), "added")
        .when(col("new_score").isNull(), "removed")
        .when(score_changed, "rescored")
    )
    return (
        old_pairs.select(*PAIR_KEY, col("score").alias("old_score"))
        .join(
            new_pairs.select(*PAIR_KEY, col("score").alias("new_score")),
            PAIR_KEY,
            "full",
        )
        .select(*PAIR_KEY, outcome.alias("outcome"), "old_score", "new_score")
        .filter(col("outcome").isNotNull())
    )
