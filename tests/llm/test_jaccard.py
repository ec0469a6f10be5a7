"""Test the Chosen Path similarity join against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import sorted_rows, rows_of
from tests.llm.corpus import (
    classes_by_brute_force,
    make_docs_df,
    apply_random_edits,
    prose,
)
from topupwatch.llm import jaccard
from topupwatch.llm.chosen_paths import required_repetitions
from topupwatch.llm.jaccard import jaccard_classes
from topupwatch.llm.shingle_sets import ShingleSets


def shingles(text):
    words = (text or "").lower().split()
    return set(zip(*(words[offset:] for offset in range(5)))) or (
        {tuple(words)} if words else set()
    )


def jaccard_similarity(left, right):
    intersection_size = len(left & right)
    return intersection_size and intersection_size / (
        len(left) + len(right) - intersection_size
    )


def assert_matches_brute_force(spark, rows, threshold=0.8, **options):
    shingle_sets = [shingles(text) for _, text in rows]
    expected = classes_by_brute_force(
        [row[0] for row in rows],
        lambda a, b: jaccard_similarity(shingle_sets[a], shingle_sets[b]) >= threshold,
    )
    assert rows_of(
        jaccard_classes(make_docs_df(spark, rows), threshold, **options)
    ) == sorted_rows(expected)


@pytest.mark.parametrize(
    "options",
    [{}, {"bucket_limit": 4, "shard_rows": 16}, {"threshold": 0.5, "bucket_limit": 20}],
)
def test_matches_brute_force_on_clusters_edit_chains_and_boilerplate(
    spark, chance, options
):
    original = prose(chance, 150)
    boilerplate = prose(chance, 60)
    edit_chain = [prose(chance, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(chance, edit_chain[-1], 1))
    near_duplicates = [
        apply_random_edits(chance, original, chance.randrange(5)) for _ in range(150)
    ]
    pages = [f"{boilerplate} {prose(chance, 35)}" for _ in range(150)]
    texts = [
        *edit_chain,
        *near_duplicates,
        *pages,
        *(apply_random_edits(chance, page, 1) for page in pages[:20]),
    ]
    assert_matches_brute_force(
        spark,
        list(zip(chance.sample(range(-1000, 1000), len(texts)), texts)),
        **options,
    )


def test_edit_chain_documents_are_replicated_only_to_neighbour_tiles(
    spark, configure, monkeypatch
):
    # Use small batches to simulate a large corpus, where each batch covers a tiny fraction of the buckets.
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    row_counts, original_tiles = [], jaccard._tiles

    def record_row_count(members):
        row_counts.append(original_tiles(members).count())
        return original_tiles(members)

    monkeypatch.setattr(jaccard, "_tiles", record_row_count)
    rows = [
        (n, " ".join(f"w{position}" for position in range(8 * n, 8 * n + 104)))
        for n in range(400)
    ]
    assert_matches_brute_force(spark, rows, shard_rows=8)
    assert row_counts[0] < 15 * len(rows)


def test_links_pairs_at_threshold_but_not_below(spark):
    def make_text(pair_id, length):
        return " ".join(f"w{pair_id}.{position}" for position in range(length))

    lengths = {pair_id: (54, 44 if pair_id < 400 else 43) for pair_id in range(500)}
    rows = [
        (2 * pair_id + side, make_text(pair_id, pair_lengths[side]))
        for pair_id, pair_lengths in lengths.items()
        for side in (0, 1)
    ]
    link_counts = [
        row[1] for row in rows_of(jaccard_classes(make_docs_df(spark, rows)))
    ]
    assert sum(link_counts[:800]) >= 0.995 * 800 and not any(link_counts[800:])


def test_handles_edge_case_rows(spark, chance):
    long_text = prose(chance, 250_000)
    null_or_blank_rows = [(1, None), (2, ""), (3, ""), (4, " \n"), (None, "ka lo")]
    short_rows = [
        (5, "ka lo"),
        (5, "ka lo"),
        (6, " KA\tlo"),
        (7, "ka lo mi"),
        (8, "ka"),
    ]
    assert_matches_brute_force(
        spark,
        [
            *null_or_blank_rows,
            *short_rows,
            (9, long_text),
            (9, long_text),
            (10, apply_random_edits(chance, long_text, 100)),
            (11, long_text[:500_000]),
        ],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "alone")]])
def test_empty_or_single_row_input_has_no_links(spark, rows):
    assert_matches_brute_force(spark, rows)


def test_sketch_match_rate_approximates_jaccard_similarity():
    texts = [
        " ".join(f"w{pair_id}.{n}" for n in range(start, start + 3))
        for pair_id in range(200)
        for start in (0, 1)
    ]
    sketches = ShingleSets(pa.array(texts), width=1).sketches()
    assert np.mean(sketches[0::2] == sketches[1::2]) == pytest.approx(0.5, abs=0.01)


def test_exact_similarity_includes_common_and_rare_shingles(chance):
    common_prefix = prose(chance, 30)
    rare_suffixes = [prose(chance, 12) for _ in range(100)]
    texts = [f"{common_prefix} {chance.choice(rare_suffixes)}" for _ in range(200)]
    similarities = ShingleSets(pa.array(texts), 5).similarities(
        np.arange(90), np.arange(90, 200)
    )
    shingle_sets = list(map(shingles, texts))
    assert similarities.tolist() == [
        [jaccard_similarity(left, right) for right in shingle_sets[90:]]
        for left in shingle_sets[:90]
    ]


def test_higher_recall_requires_more_repetitions():
    assert (
        required_repetitions(1.0, 1e-9)
        == 1
        < required_repetitions(0.8, 0.1)
        < required_repetitions(0.8, 0.001)
    )
