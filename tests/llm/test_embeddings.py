"""Test embedding near-duplicate detection against a brute-force reference."""

import numpy as np
import pytest
from pyspark.sql import GroupedData

from tests.builders import make_df, sorted_rows, rows_of
from tests.llm.corpus import classes_by_brute_force, with_conflicting_columns
from topupwatch.llm.embeddings import embedding_classes, estimate_link_recall
from topupwatch.llm.quantiser import fit_quantiser, is_probed


def table(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "vec_id bigint, embedding array<double>")
    ).repartition(3)


def normalise_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalise_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("sample", [2000, 250])
def test_high_recall_just_above_threshold_and_no_links_just_below(spark, sample):
    rng = np.random.default_rng(1)
    vectors = normalise_vectors(rng.normal(size=(2500, 64)))
    rows = np.vstack(
        [
            vectors,
            7 * make_vectors_at_cosine(rng, vectors[:1000], 0.9001),
            make_vectors_at_cosine(rng, vectors[2000:], 0.8999),
        ]
    )
    embeddings = table(spark, enumerate(rows.tolist()))
    classes = embedding_classes(embeddings, max_training_vectors=sample)
    link_counts = np.array([row[1] for row in rows_of(classes)])
    assert link_counts[:1000].mean() >= 0.93 and link_counts.max() == 1
    assert (
        (link_counts[:1000] == link_counts[2500:3500]).all()
        and not link_counts[1000:2500].any()
        and not link_counts[3500:].any()
    )
    assert estimate_link_recall(embeddings, classes, max_queries=4000) == pytest.approx(
        link_counts[:1000].mean()
    )


def test_dense_cluster_link_counts_are_exact_across_tiles(spark):
    rng = np.random.default_rng(2)
    vectors = normalise_vectors(rng.normal(size=(300, 20)))
    rows = np.vstack(
        [
            vectors,
            make_vectors_at_cosine(rng, vectors[[0] * 150], 0.95),
            vectors[[1] * 50],
        ]
    )
    is_similar = rows @ rows.T >= 0.9
    classes = embedding_classes(
        table(spark, enumerate(rows.tolist())), max_training_vectors=16, tile_rows=64
    )
    assert rows_of(classes) == classes_by_brute_force(
        list(range(500)), lambda a, b: is_similar[a, b]
    )


def assert_every_link_is_counted(spark, vectors):
    expected = np.concatenate(
        [
            (chunk @ vectors.T >= 0.9).sum(axis=1) - 1
            for chunk in np.array_split(vectors, 10)
        ]
    )
    link_counts = np.array(
        [
            row[1]
            for row in rows_of(
                embedding_classes(table(spark, enumerate(vectors.tolist())))
            )
        ]
    )
    assert link_counts.sum() == expected.sum() > 0 and (link_counts == expected).all()


def test_finds_all_links_in_cluster_spanning_many_inverted_lists(spark):
    rng = np.random.default_rng(5)
    vectors = normalise_vectors(rng.normal(size=(4000, 64)))
    assert_every_link_is_counted(
        spark,
        np.vstack([vectors, make_vectors_at_cosine(rng, vectors[[0] * 2000], 0.97)]),
    )


def test_links_all_pairs_differing_along_principal_axes_of_anisotropic_data(spark):
    rng = np.random.default_rng(6)
    scales = np.arange(1, 129) ** -0.5
    vectors = normalise_vectors(scales * rng.normal(size=(3000, 128)))
    orthogonal = scales * rng.normal(size=vectors.shape)
    orthogonal = normalise_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    assert_every_link_is_counted(
        spark,
        np.vstack([vectors, 0.9001 * vectors + np.sqrt(1 - 0.9001**2) * orthogonal]),
    )


def test_each_vector_is_shuffled_to_one_tile_regardless_of_probe_count(
    spark, monkeypatch
):
    rng = np.random.default_rng(7)
    group_sizes = []
    original_apply = GroupedData.applyInArrow

    def record_group_sizes(groups, *args):
        group_sizes.extend(row["count"] for row in groups.count().collect())
        return original_apply(groups, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", record_group_sizes)
    vectors = normalise_vectors(rng.normal(size=(600, 64)))
    rows = np.vstack([vectors, make_vectors_at_cosine(rng, vectors, 0.9001)])
    classes = embedding_classes(table(spark, enumerate(rows.tolist())), tile_rows=32)
    assert rows_of(classes) == [
        (vec_id, 1, vec_id % 600, vec_id < 600) for vec_id in range(1200)
    ]
    assert sum(group_sizes) == 1200


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    valid_rows = [
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (21, [3e300, 4e300]),
        (22, [3e-310, 4e-310]),
        (23, [3.0, 4.0, 0.0]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *valid_rows,
        (24, [-3.0, -4.0]),
        (None, [3.0, 4.0]),
    ]
    linked = [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (22, 3, 20, False),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [None, *range(12), 23, 24]]
    assert rows_of(embedding_classes(table(spark, rows))) == sorted_rows(
        linked + singletons
    )


def test_cosine_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0]), (2, [4.0, 3.0])]
    assert rows_of(embedding_classes(table(spark, rows), threshold=0.8)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0])]])
def test_empty_or_single_row_input_has_no_links(spark, rows):
    assert rows_of(embedding_classes(table(spark, rows))) == [(1, 0, 1, True)] * len(
        rows
    )


def test_asymmetric_distance_error_is_bounded_by_quantisation_error():
    vectors = normalise_vectors(np.random.default_rng(3).normal(size=(2000, 32)))
    quantiser = fit_quantiser(vectors, lists=4, subspaces=8, cosine=0.9)
    members = vectors[quantiser.probes(vectors)[0] == 2]
    codes, errors = quantiser.encode(members, np.full(len(members), 2))
    estimates = np.sqrt(quantiser.asymmetric_distances(codes, vectors[:100], 2).clip(0))
    exact_distances = np.linalg.norm(members[:, None] - vectors[:100], axis=2)
    assert (
        errors.mean() < 0.35
        and (np.abs(estimates - exact_distances) <= errors[:, None] + 1e-4).all()
    )


def test_more_inverted_lists_from_small_sample_reduce_comparisons_at_same_recall():
    rng = np.random.default_rng(4)
    vectors = normalise_vectors(rng.normal(size=(4000, 32)))
    queries = vectors[2000:]
    neighbours = make_vectors_at_cosine(rng, vectors[2000:], 0.9)
    comparison_counts = {}
    for num_lists in (125, 5000):
        quantiser = fit_quantiser(vectors[:2000], num_lists, subspaces=8, cosine=0.9)
        query_lists = quantiser.centres.nearest(queries, num_lists)
        neighbour_lists = quantiser.centres.nearest(neighbours, num_lists)
        required_probes = (
            (query_lists == neighbour_lists[:, :1])
            | (neighbour_lists == query_lists[:, :1])
        ).argmax(axis=1) + 1
        num_probes = int(np.quantile(required_probes, 0.97, method="higher"))
        query_lists = query_lists[:, :num_probes]
        neighbour_lists = neighbour_lists[:, :num_probes]
        exact_distances = np.linalg.norm(
            queries[:20, None] - quantiser.centres.of(np.arange(num_lists)), axis=2
        )
        assert np.take_along_axis(
            exact_distances, query_lists[:20], 1
        ) == pytest.approx(np.sort(exact_distances)[:, :num_probes])
        assert (
            (query_lists == neighbour_lists[:, :1])
            | (neighbour_lists == query_lists[:, :1])
        ).any(axis=1).mean() >= 0.93
        comparison_counts[quantiser.centres.count] = np.bincount(
            query_lists[:1000, 0], minlength=num_lists
        )[query_lists[1000:]].sum()
    assert comparison_counts[5000] < comparison_counts[125] / 4


@pytest.mark.parametrize("lists, share", [(125, 0.3), (5000, 0.1)])
def test_probes_cover_all_pairs_at_threshold_while_pruning_most_lists(lists, share):
    rng = np.random.default_rng(4)
    vectors = normalise_vectors(rng.normal(size=(4000, 32)))
    quantiser = fit_quantiser(vectors[:2000], lists, subspaces=8, cosine=0.9)
    query_lists, query_probes = quantiser.probes(vectors[2000:])
    neighbour_lists, neighbour_probes = quantiser.probes(
        make_vectors_at_cosine(rng, vectors[2000:], 0.9)
    )
    assert (
        (
            is_probed(query_probes, neighbour_lists)
            | is_probed(neighbour_probes, query_lists)
        )
        .diagonal()
        .all()
    )
    assert is_probed(query_probes, query_lists).mean() < share
