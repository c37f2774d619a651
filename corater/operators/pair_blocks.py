"""What overlapping sets share, brought together pair by pair in blocks and reduced there.

This is the search of ``common_members`` for a whole family. Shared members far outnumber entries
and pairs, so here they cross one shuffle, in packs, and are never stored. Only what two heavy sets
share can be too much for a block, and stays in rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    lit,
    pmod,
    sequence,
    when,
)

from corater.functions.bitmaps import BITMAP_COLUMNS, overlap_upper_bound_array
from corater.functions.numeric import MAX_LONG
from corater.operators import overlap
from corater.operators.pairs import PAIR_KEY
from corater.operators.set_blocks import iter_tile_pairs
from corater.operators.walks import MAX_SHARDS, join_shared_members
from corater.plans.packs import PACK_SCHEMA, Packing, find_key_runs, sort_by_keys
from corater.plans.skew import n_tiles

# Bitmaps rule out most possible meetings, so a block may be given this many times its rows.
OVERSUBSCRIPTION_FACTOR = 4
# The pairs of one ``a`` pack best together, and stay so if they fill at most this share of a block.
WHOLE_SHARE = 0.05


def reduce_pairs(
    entries: DataFrame,
    min_shared: int,
    of_block: Callable[[pd.DataFrame], pd.DataFrame],
    of_rows: Callable[[DataFrame], DataFrame],
    ordinary: bool = False,
    named: bool = True,
) -> DataFrame:
    """``of_rows`` applied to the ``common_members`` of stored entries, pair by pair.

    ``of_block`` does the same in a task, for rows that are sorted by pair and hold each pair whole.
    """
    index = overlap.build_overlap_index(entries, min_shared, ordinary=ordinary)
    values = [name for name in entries.columns if name not in ("id", "member")]
    columns = overlap.shared_member_columns(values, named)
    like = entries.select(
        *(col(_source_column_name(name)).alias(name) for name in columns)
    )
    offered = index.where(~overlap.is_deferred())
    n_offers, n_meetings, has_heavy = _estimate_workload(offered)
    marked = like.withColumns({"n_open": lit(0), "spread": lit(0)})
    by_pair = Packing.of(marked, ["id_a", "lane"], n_meetings / OVERSUBSCRIPTION_FACTOR)
    met = by_pair.placed(_meetings(offered, values, n_offers, min_shared, by_pair))
    schema = of_rows(like).schema

    def open_pairs(packs: pa.Table) -> pa.Table:
        rows = by_pair.unpack(packs.to_batches())
        rows = sort_by_keys(
            rows.loc[rows.n_open > 0, [*PAIR_KEY, "n_open", "spread"]], PAIR_KEY
        )
        starts, n_met = find_key_runs(rows, PAIR_KEY)
        pairs = rows.take(starts)
        return _to_arrow_table(
            pairs.loc[n_met + pairs.n_open >= min_shared, [*PAIR_KEY, "spread"]]
        )

    def finish(packs: pa.Table, answers: pa.Table) -> pa.Table:
        rows = by_pair.unpack([*packs.to_batches(), *answers.to_batches()])
        rows = sort_by_keys(rows[columns], PAIR_KEY)
        return _to_arrow_table(of_block(rows)[schema.names])

    held, popular = overlap.get_deferred_and_popular_entries(index, values)
    pairs = met.groupBy("block").applyInArrow(
        open_pairs, "id_a long, id_b long, spread long"
    )
    pairs, popular = (
        rows.withColumn("n_shards", lit(MAX_SHARDS)) for rows in (pairs, popular)
    )
    found = join_shared_members(pairs, held, popular, popular.count())
    found = found.withColumns({"n_open": lit(0), "lane": col("spread") * col("id_b")})
    answers = by_pair.placed(by_pair.packed(found))
    reduced = (
        met.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(finish, schema)
    )
    if not has_heavy:
        return reduced
    heavy = index.where(isnull(BITMAP_COLUMNS[0]))
    return reduced.unionByName(
        of_rows(overlap.find_shared_members_in_index(heavy, min_shared, values, named))
    )


def _estimate_workload(offered: DataFrame) -> tuple[float, float, bool]:
    """The rows sent to tiles, the most meetings they can have, and whether heavy sets can meet."""
    heavy_id = when(isnull(BITMAP_COLUMNS[0]), col("id"))
    members = offered.groupBy(
        when(col("crowd") > 0, col("member")).alias("member")
    ).agg(
        count("*").alias("n_sets"),
        F.sum(n_tiles()).alias("n_offers"),
        F.min(heavy_id).alias("lowest"),
        F.max(heavy_id).alias("highest"),
    )
    partners = when(isnull("member"), overlap.RARE).otherwise(col("n_sets"))
    n_offers, n_meetings, has_heavy = members.agg(
        F.sum("n_offers"),
        F.sum(partners / 2 * col("n_sets")),
        F.min("lowest") < F.max("highest"),
    ).first()
    return n_offers or 0, n_meetings or 0, bool(has_heavy)


def _meetings(
    offered: DataFrame,
    values: list[str],
    n_offers: float,
    min_shared: int,
    by_pair: Packing,
) -> DataFrame:
    """The packed meetings of index rows. A crowded member is shared out as in ``tiled_join``."""
    tiled = offered.withColumn("tile", explode(sequence(lit(0), n_tiles() - 1)))
    most_met = greatest("cutoff", lit(overlap.RARE)).cast("double") * col("size")
    offers = tiled.select(
        *["member", "tile", "id", "cutoff", "n_held", *values],
        (col("tile") == pmod(F.hash("id"), n_tiles())).alias("leads"),
        (most_met > WHOLE_SHARE * by_pair.block_rows).alias("spread"),
        when(isnull(BITMAP_COLUMNS[0]), MAX_LONG).otherwise(col("size")).alias("size"),
        *(coalesce(word, lit(-1)).alias(word) for word in BITMAP_COLUMNS),
    )
    by_member = Packing.of(offers, ["member", "tile"], n_offers)

    def meet(packs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sort_by_keys(by_member.unpack(packs), ["member", "tile", "cutoff", "id"])
        yield from by_pair.pack(_generate_candidate_matches(rows, min_shared, by_pair))

    placed = by_member.placed(by_member.packed(offers))
    return placed.groupBy("block").applyInArrow(meet, PACK_SCHEMA)


def _generate_candidate_matches(
    rows: pd.DataFrame, min_shared: int, by_pair: Packing
) -> Iterator[pd.DataFrame]:
    """Pair each row that leads in its tile with the later ones, unless their bitmaps forbid it.

    ``n_open`` is the most members that ``a`` held back and ``b`` can have. If ``a`` could meet
    very many sets, its pairs are ``spread`` over the blocks, each in a ``lane`` of its own.
    """
    offers = {name: rows[name].to_numpy() for name in rows.columns}
    size = offers["size"]
    cutoff = offers["cutoff"]
    n_held = offers["n_held"]
    words = [offers[word] for word in BITMAP_COLUMNS]
    for a, b in iter_tile_pairs(rows, by_pair.block_rows):
        bound = overlap_upper_bound_array(size, words, a, b)
        is_kept = (bound >= min_shared) & (bound < MAX_LONG)
        a, b = a[is_kept], b[is_kept]
        n_open = np.where(
            cutoff[a] == cutoff[b], np.minimum(n_held[a], n_held[b]), n_held[a]
        )
        names = (name for name in by_pair.types if name != "n_open")
        ends = {
            name: offers[_source_column_name(name)][b if name.endswith("_b") else a]
            for name in names
        }
        lane = ends["spread"] * ends["id_b"]
        yield pd.DataFrame(ends | {"n_open": n_open, "lane": lane}, copy=False)


def _source_column_name(name: str) -> str:
    """The column of an entry that a pair's column comes from."""
    return name.removesuffix("_a").removesuffix("_b")


def _to_arrow_table(rows: pd.DataFrame) -> pa.Table:
    return pa.Table.from_pandas(rows, preserve_index=False, nthreads=1)
