"""Test substring deduplication against a brute-force reference."""

import re

import pyarrow as pa
import pytest

from tests.builders import sorted_rows, rows_of
from tests.llm.corpus import make_docs_df, apply_random_edits, prose
from topupwatch.llm import substrings
from topupwatch.llm.substrings import remove_repeated_passages
from topupwatch.llm.words import Words


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def deduplicate_by_brute_force(rows, window):
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[offset:] for offset in range(window))))

    min_doc_ids = {}
    for doc_id, text in sorted_rows(row for row in rows if row[0] is not None):
        for _, ngram in enumerate_ngrams(split(text)):
            min_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words = split(text)
        duplicate_starts = [
            start
            for start, ngram in enumerate_ngrams(words)
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        yield doc_id, [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ], len(words), len(removed_positions)


def assert_matches_brute_force(spark, rows, window=13, **options):
    result = rows_of(
        remove_repeated_passages(make_docs_df(spark, rows), window, **options).drop(
            "removed"
        )
    )
    assert sorted_rows(
        (row[0], split(row[1]), *row[2:]) for row in result
    ) == sorted_rows(deduplicate_by_brute_force(rows, window))


@pytest.mark.parametrize(
    "window, minimiser, bucket_bytes",
    [(13, 3, 2**22), (13, 3, 30_000), (13, 1, 2_000), (4, 4, 9_000), (1, 1, 9_000)],
)
def test_matches_brute_force_with_skew_and_bucket_overflow(
    spark, chance, window, minimiser, bucket_bytes
):
    passage = prose(chance, 60)
    line = prose(chance, 9)
    original = prose(chance, 80)
    text_factories = [
        lambda: f"{prose(chance, 15)}\n{passage.replace(' ', chance.choice([' ', '  ', chr(9)]))} {prose(chance, 5)}",
        lambda: f"{prose(chance, 8)} {line} {prose(chance, 8)}",
        lambda: apply_random_edits(chance, original, chance.randrange(3)),
        lambda: prose(chance, chance.randrange(40)),
        lambda: "ka " * chance.randrange(300),
    ]
    rows = [
        (doc_id, chance.choice(text_factories)())
        for doc_id in chance.sample(range(-500, 10**12), 400)
    ]
    assert_matches_brute_force(
        spark, rows, window, minimiser=minimiser, bucket_bytes=bucket_bytes
    )


@pytest.mark.parametrize(
    "window, minimiser, letters", [(13, 3, "ab"), (8, 1, "abc"), (6, 3, "abcdef")]
)
def test_handles_coincidental_window_matches_around_repeated_minimisers(
    spark, chance, window, minimiser, letters
):
    rows = [(doc_id, " ".join(chance.choices(letters, k=40))) for doc_id in range(150)]
    assert_matches_brute_force(spark, rows, window, minimiser=minimiser)


def make_record_batches(texts):
    return [
        pa.record_batch({"doc_id": [doc_id], "text": [text]})
        for doc_id, text in enumerate(texts)
    ]


def test_input_batches_are_combined_into_one_shuffle_row_per_bucket(chance):
    partitioning = substrings._Partitioning(13, 3, 20, substrings.BUCKET_BYTES, b"")
    assert (
        sum(
            map(
                len,
                partitioning.send(
                    make_record_batches(prose(chance, 500) for _ in range(50))
                ),
            )
        )
        == 20
    )


def test_bucket_skips_word_splitting_for_unique_strings_and_exact_duplicates(
    chance, monkeypatch
):
    partitioning = substrings._Partitioning(13, 3, 1, 2**22, b"")
    texts = [prose(chance, 500) for _ in range(50)]
    shuffle_batches = list(partitioning.send(make_record_batches(texts + texts[:10])))
    split_byte_counts = []
    monkeypatch.setattr(
        substrings,
        "Words",
        lambda lines: split_byte_counts.append(lines.nbytes) or Words(lines),
    )
    duplicates = pa.Table.from_batches(partitioning.judge(shuffle_batches))
    assert set(duplicates["doc_id"].to_pylist()) == set(range(50, 60))
    assert sum(split_byte_counts) < sum(map(len, texts)) / 10


def test_handles_edge_case_rows(spark, chance):
    long_text = prose(chance, 250_000)
    short_text = prose(chance, 13)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, short_text),
        (5, short_text),
        (5, short_text),
        (6, short_text),
        (6, short_text),
    ]
    assert_matches_brute_force(
        spark,
        [
            *rows,
            (7, short_text.upper()),
            (8, long_text),
            (9, long_text[-500:]),
            (10, "x" * 2_000_000),
        ],
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c a b c"), (2, " é\ta  b\nc\n\nz b c a"), (3, None)]
    assert rows_of(
        remove_repeated_passages(make_docs_df(spark, rows), window=3, minimiser=2)
    ) == [
        (1, "a b c a b c", 6, 0, []),
        (2, " é\tz ", 8, 6, [{"first": 1, "end": 4}, {"first": 5, "end": 8}]),
        (3, None, 0, 0, []),
    ]


def test_normalises_whitespace_when_keep_layout_is_false(spark):
    rows = [
        (1, "a b c\va\fb c"),
        (2, " é\ta  b\nc\n\nz\u00a0 \r y "),
        (3, None),
        (4, "a b c"),
        (5, " "),
        (6, "x"),
    ]
    deduplicated_df = remove_repeated_passages(
        make_docs_df(spark, rows), window=3, minimiser=2, keep_layout=False
    )
    assert [row[1] for row in rows_of(deduplicated_df)] == [
        "a b c a b c",
        "é z\u00a0 y",
        None,
        "",
        "",
        "x",
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None), (2, "too short")],
        [(doc_id, "a" * 2000) for doc_id in range(200)],
    ],
)
def test_handles_corpus_with_no_complete_windows(spark, rows):
    assert_matches_brute_force(spark, rows)
