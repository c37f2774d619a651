"""Test the edit embedding against a scalar random walk, and clustering by edit distance."""

import random

import numpy as np
from pyspark.sql.functions import avg, col

from corater.llm.arrays import lengths_to_offsets
from corater.llm.edit_embedding import N_RANDOM_BITS, EditEmbedding, RandomWalks
from corater.llm.fingerprints import fingerprint_documents, cluster_by_edit_distance
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    add_conflicting_columns,
    documents,
    random_text,
)
from tests.support import create_df, collect_sorted_rows

EDITS = [(0, "#"), (1, ""), (1, "#")]


def apply_random_edits(text, n_edits, seed):
    """Apply ``n_edits`` random insertions, deletions or substitutions to ``text``."""
    rng, characters = random.Random(seed), list(text)
    for _ in range(n_edits):
        pos, (n_removed, inserted) = rng.randrange(len(characters)), rng.choice(EDITS)
        characters[pos : pos + n_removed] = inserted
    return "".join(characters)


def test_vectorized_walks_match_scalar_reference():
    walks = RandomWalks(3, 8, seed=1)
    texts = ["", "aaaa", random_text(1, 9_000), "😀é", random_text(2, 40)]
    code_points = np.array(
        [ord(character) for text in texts for character in text], np.uint32
    )
    actual_steps = walks.stays_on(
        code_points, lengths_to_offsets([len(text) for text in texts])
    )
    for walk in range(3):
        expected_steps = []
        for text in texts:
            step = 0
            for character in text:
                start_step = step
                bit_offset = int(walks.entries[ord(character) % N_RANDOM_BITS, walk])
                while not walks.coins[(bit_offset + step) % N_RANDOM_BITS]:
                    step += 1
                step += 1
                expected_steps.append(step - start_step)
        assert actual_steps[:, walk].tolist() == expected_steps


def test_similarity_decreases_with_edit_count(spark):
    embedding = EditEmbedding()
    texts = [random_text(seed, 300) for seed in range(40)]
    rows = [
        (n, text, apply_random_edits(text, n, text))
        for text in texts
        for n in (0, 1, 8, 64)
    ]
    rows += [(9_999, text, other) for text, other in zip(texts, texts[1:])]
    fingerprint_cols = [embedding.fingerprint(col(name)).alias(name) for name in "ab"]
    pairs_df = create_df(spark, rows, "n int, a string, b string").select(
        "n", *fingerprint_cols
    )
    mean_similarity_df = pairs_df.groupBy("n").agg(
        avg(embedding.likeness(col("a"), col("b")))
    )
    identical, one_edit, few_edits, many_edits, unrelated = (
        mean for _, mean in collect_sorted_rows(mean_similarity_df)
    )
    assert identical == 1 > one_edit > 0.9 > few_edits > many_edits > unrelated
    # The alphabet has 11 characters, and two walks that match by chance also stall together.
    assert unrelated < 2 / 11


def test_fingerprints_depend_only_on_full_text(spark):
    prefix = random_text(1, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        prefix + random_text(2, 4_000),
        prefix + random_text(3, 4_000),
    ]
    actual = collect_sorted_rows(
        fingerprint_documents(documents(spark, texts * 2).repartition(5))
    )
    fingerprints = [fingerprint for *_, fingerprint in actual]
    assert [n_chars for _, n_chars, _ in actual] == [
        len(text or "") for text in texts * 2
    ]
    assert (
        fingerprints[: len(texts)] == fingerprints[len(texts) :]
        and fingerprints[0] == fingerprints[1]
    )
    assert len(set(fingerprints)) == len(texts) - 1


def test_clusters_contain_only_near_duplicates(spark):
    originals = [random_text(seed, 200) for seed in range(60)]
    near_duplicates = [
        apply_random_edits(text, 1 + n % 4, n) for n, text in enumerate(originals)
    ]
    non_duplicates = [text + "#" * 20 for text in originals]
    large_cluster = [f"{originals[0]}{n}" for n in range(300)]
    actual = collect_sorted_rows(
        cluster_by_edit_distance(
            documents(
                spark, originals + near_duplicates + non_duplicates + large_cluster
            )
        )
    )
    cluster_ids = [cluster_id for _, cluster_id, _ in actual]
    assert cluster_ids[:60] == list(range(60)) and cluster_ids[120:180] == list(
        range(120, 180)
    )
    assert all(cluster_ids[60 + n] in (n, 60 + n) for n in range(60))
    assert sum(cluster_ids[60 + n] == n for n in range(60)) >= 57 and set(
        cluster_ids[180:]
    ) == {0}


def test_clustering_handles_edge_case_rows_and_empty_input(spark):
    text = random_text(1, 50)
    rows = [
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (None, text),
        (None, random_text(2, 50)),
    ]
    actual = collect_sorted_rows(
        cluster_by_edit_distance(
            add_conflicting_columns(create_df(spark, rows, SCHEMA))
        )
    )
    assert actual == [
        (1, 1, 2),
        (2, 1, 2),
        (3, 3, 3),
        (3, 3, 3),
        (None, 3, 3),
        (None, None, 1),
    ]
    assert cluster_by_edit_distance(documents(spark, [])).count() == 0
