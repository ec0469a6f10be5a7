"""Tests comparing containment search with a brute-force reference implementation."""

import re

import pytest

from tests.builders import make_df, sorted_rows, rows_of
from tests.llm.corpus import (
    make_docs_df,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)
from topupwatch.llm.decontamination import find_contamination


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(*(words[offset:] for offset in range(5))))


def assert_matches_brute_force(spark, docs, items, threshold=0.8, **options):
    shingle_sets = [
        [(key, shingles(text)) for key, text in rows] for rows in (docs, set(items))
    ]
    overlaps = [
        (doc_id, item_id, len(doc_shingles & item_shingles), len(item_shingles))
        for doc_id, doc_shingles in shingle_sets[0]
        for item_id, item_shingles in shingle_sets[1]
    ]
    expected = sorted_rows(
        (*row, row[2] / row[3])
        for row in overlaps
        if row[3] and row[2] / row[3] >= threshold
    )
    items = with_conflicting_columns(
        make_df(spark, items, "item_id bigint, text string")
    )
    assert (
        rows_of(
            find_contamination(make_docs_df(spark, docs), items, threshold, **options)
        )
        == expected
    )
    return expected


@pytest.mark.parametrize("options", [{}, {"threshold": 0.3, "block_bytes": 9000}])
def test_detects_complete_edited_and_split_items_of_varying_length(
    spark, chance, options
):
    template = prose(chance, 7)
    items = [
        f"{template * (n % 2)} {prose(chance, chance.choice([5, 9, 21, 37, 70, 400]))}"
        for n in range(60)
    ]
    perturbations = [
        lambda text: text.upper().replace(" ", ", "),
        lambda text: apply_random_edits(chance, text, chance.randrange(4)),
        lambda text: f"{text[len(text) // 2 :]} {prose(chance, 500)} {text[: len(text) // 2]}",
        lambda text: template,
    ]
    docs = [
        f"{prose(chance, chance.randrange(900))} {chance.choice(perturbations)(chance.choice(items))} {prose(chance, 3)}"
        for _ in range(300)
    ]
    assert (
        len(
            assert_matches_brute_force(
                spark, list(enumerate(docs)), list(enumerate(items)), **options
            )
        )
        > 100
    )


def test_scans_corpus_once_regardless_of_item_count(spark, chance):
    rows = [(n, prose(chance, 30)) for n in range(20)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = make_docs_df(spark, rows)
    items_df = make_df(spark, rows, "item_id bigint, text string")
    pairs = rows_of(
        find_contamination(
            docs_df.mapInArrow(count_rows, docs_df.schema), items_df, block_bytes=2000
        )
    )
    assert [pair[:2] for pair in pairs] == [(n, n) for n in range(20)]
    assert rows_read.value == 20


@pytest.mark.parametrize(
    "options", [{}, {"block_bytes": 1}], ids=["broadcast", "joined"]
)
def test_handles_edge_case_rows_and_threshold_boundary(spark, chance, options):
    item_words = [f"w{index}" for index in range(14)]
    full_text, at_threshold, below_threshold = (
        " ".join(item_words[:length]) for length in (14, 12, 11)
    )
    docs = [
        (1, None),
        (2, ""),
        (None, full_text),
        (3, at_threshold),
        (3, at_threshold),
        (4, below_threshold),
    ]
    docs += [(5, f"{prose(chance, 300_000)} {full_text}"), (6, "w0 w1")]
    items = [
        (1, full_text),
        (1, full_text),
        (None, full_text),
        (2, None),
        (3, ""),
        (4, "w0 w1"),
    ]
    pairs = assert_matches_brute_force(spark, docs, items, **options)
    assert [row[0] for row in pairs if row[1] == 1] == [None, 3, 3, 5]


@pytest.mark.parametrize(
    "docs, items",
    [
        ([], [(1, "a b c d e")]),
        ([(1, "a b c d e")], []),
        ([(1, None)], [(1, "a b c d e")]),
        ([], []),
    ],
)
def test_empty_input_returns_no_matches(spark, docs, items):
    assert assert_matches_brute_force(spark, docs, items) == []
