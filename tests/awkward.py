"""Small synthetic tables covering the edge cases that the jobs must handle."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from corater.sources.inputs import FEED_SCHEMA, RATING_SCHEMA
from corater.sources.lines import LINE_SCHEMA
from tests.support import write_rows

SCHEMAS = {
    "ratings": f"{RATING_SCHEMA}, rated_at timestamp",
    "holdout_ratings": RATING_SCHEMA,
    "rating_feed": FEED_SCHEMA,
    "related_pairs": "item_a long, item_b long",
    "rating_lines": LINE_SCHEMA,
    "holdout_lines": LINE_SCHEMA,
    "pair_lines": LINE_SCHEMA,
}
HOT_USER, HOT_ITEM = 7, 17
EXTREME_IDS = [-(2**63), -5, 0, 2**32, 2**32 + 7, 2**63 - 1]
USERS = EXTREME_IDS + list(range(100, 142))
ITEMS = EXTREME_IDS + list(range(200, 234))
RATING_VALUES = [1.0, 2.0, 2.5, 3.0, 4.0, 5.0]
START_TIME = datetime(2024, 12, 30, tzinfo=UTC)
HEADER = "userID,productID,rating"

# Synthetic CSV lines that are deliberately malformed or unusual.
EDGE_CASE_LINES = [
    "",
    "101",
    "101,205",
    "101,205,",
    ",205,3",
    "101;205;3",
    '"101","205","3"',
    "101, 205,3",
    "101.0,205,3",
    "１０１,205,3",
    "9223372036854775808,205,3",
    "101,null,3",
    "101,206,NaN",
    "101,206,Infinity",
    "101,206,1e999",
    "101,206,4.0/5",
    "101,206,4d",
    "101,206,0x4",
    "101,206,\t4",
    "101,206,.",
    "+102,0000000000000000000000207, 4. ",
    "103,207,.5,1609459200,a comment, with commas",
    "104,207,-4.5e0",
    "105,207,3,1609459200,mentions userID",
    "userid,productid,rating",
    "\N{BYTE ORDER MARK}" + HEADER,
    HEADER + ",timestamp",
    HEADER,
]


def generate_tables(seed: int = 3) -> dict[str, list[tuple]]:
    """Generate rows for every table, with hot keys, duplicates, chains, nulls and extreme ids."""
    rng = random.Random(seed)
    ratings = [(user, item, rng.choice(RATING_VALUES)) for user, item in _cells(rng)]
    ratings += [(150, item, 3.0) for item in ITEMS[:10]]
    # This user's mean rating is 0.15 for every item, but only up to floating-point error.
    ratings += [(151, item, r) for item in ITEMS[:5] for r in (0.1, 0.2)]
    ratings += [(151, item, 0.15) for item in ITEMS[5:10]]
    ratings += rng.sample(ratings, 30)
    ratings += [
        (u, i, rng.choice([0.0, 6.0, *RATING_VALUES]))
        for u, i, _ in rng.sample(ratings, 40)
    ]
    holdout = rng.sample(ratings, 90)
    holdout += holdout[:5] + [(u, i, 3.5) for u, i, _ in rng.sample(ratings, 8)]
    holdout += [(999, HOT_ITEM, 4.0), (HOT_USER, 999, 2.0), (998, 998, 1.0)]
    invalid_rows = [
        (None, 200, 3.0),
        (100, None, 3.0),
        (100, 233, None),
        (None, None, None),
    ]
    invalid_rows += [(101, 232, math.nan), (102, 231, math.inf), (160, 260, -math.inf)]
    related_pairs = [tuple(rng.sample(ITEMS[:14], 2)) for _ in range(40)]
    related_pairs += [
        (HOT_ITEM, 200),
        (200, HOT_ITEM),
        (300, 301),
        (201, 201),
        (996, 997),
        (200, 997),
    ]
    return {
        "ratings": [(*row, _random_timestamp(rng)) for row in ratings + invalid_rows],
        "holdout_ratings": holdout + invalid_rows,
        "rating_feed": _generate_feed(rng, ratings, invalid_rows),
        "related_pairs": [*related_pairs, (None, 200), (None, None)],
        "rating_lines": _generate_lines(rng, [HEADER], ratings),
        "holdout_lines": _generate_lines(rng, [HEADER], holdout),
        "pair_lines": _generate_lines(rng, [], related_pairs),
    }


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table to ``output_dir`` as Parquet. Tables without rows are written empty."""
    for name, schema in SCHEMAS.items():
        write_rows(output_dir / f"{name}.parquet", rows_by_table.get(name, []), schema)
    return str(output_dir)


def _cells(rng: random.Random) -> list[tuple[int, int]]:
    communities = [
        (user, item)
        for u, user in enumerate(USERS)
        for i, item in enumerate(ITEMS)
        if rng.random() < (0.85 if u // 12 == i // 10 else 0.04)
    ]
    hot_key_pairs = [(user, HOT_ITEM) for user in USERS + list(range(500, 520))]
    hot_key_pairs += [(user, 58) for user in USERS[::2]]
    hot_key_pairs += [(HOT_USER, item) for item in [HOT_ITEM, *ITEMS, *range(300, 400)]]
    duplicate_items = [(user, item) for user in (100, 101) for item in range(300, 315)]
    near_duplicate_items = [(item + 300, item) for item in range(315, 330)]
    chain = [(700 + link + end, 450 - link) for link in range(25) for end in (0, 1)]
    return communities + hot_key_pairs + duplicate_items + near_duplicate_items + chain


def _random_timestamp(rng: random.Random) -> datetime | None:
    return (
        None
        if rng.random() < 0.1
        else START_TIME + timedelta(hours=rng.randrange(0, 96, 6))
    )


def _generate_feed(
    rng: random.Random, history: list[tuple], invalid_rows: list[tuple]
) -> list[tuple]:
    pairs = [(user, item) for user, item, _ in rng.sample(history, 60)]
    users = USERS[:12] + [900, 901, 902]
    items = ITEMS[:10] + [HOT_ITEM, 950]
    pairs += [(rng.choice(users), rng.choice(items)) for _ in range(150)] + [(903, 951)]
    ratings = [(*pair, rng.choice(RATING_VALUES)) for pair in pairs] + invalid_rows
    events = [
        (n, *row, _random_timestamp(rng), START_TIME) for n, row in enumerate(ratings)
    ]
    events.append(
        (-1, 100, 200, 4.0, datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC), START_TIME)
    )
    events += rng.sample(events, 25)
    rng.shuffle(events)
    return events


def _generate_lines(
    rng: random.Random, header_lines: list[str], rows: list[tuple]
) -> list[tuple]:
    texts = [",".join(map(str, row)) for row in rows] + EDGE_CASE_LINES
    rng.shuffle(texts)
    lines = [
        (3 * n + 5, f"part{n // 40}.csv", text)
        for n, text in enumerate(header_lines + texts)
    ]
    rng.shuffle(lines)
    return lines
