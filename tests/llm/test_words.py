"""Test word splitting and hashing against a pure-Python reference."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from topupwatch.llm.arrays import KeyIndex, mix64
from topupwatch.llm.words import Words, text_slices

TEXTS = st.lists(
    st.none() | st.text(" \t\n\v\f\r\0\x1c\xa0aaaabé漢\U0001f4f1.", max_size=60),
    max_size=6,
)


@settings(deadline=None, derandomize=True, database=None)
@given(TEXTS)
def test_words_and_offsets_match_reference_regex(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    matches = [
        (row, m)
        for row, text in enumerate(texts)
        for m in re.finditer(r"[^\x20\x09-\x0D]+", text or "")
    ]
    word_bytes = words.take(np.arange(len(matches))).to_pylist()
    assert list(zip(words.rows(), word_bytes)) == [
        (row, match[0].encode()) for row, match in matches
    ]
    assert words.code_points(words.rows(), words.ends).tolist() == [
        match.end() for _, match in matches
    ]
    assert (
        len(set(words.hashes()))
        == len(set(word_bytes))
        == len(set(zip(word_bytes, words.hashes())))
    )


def test_hash_depends_on_every_byte_of_long_word():
    variants = [
        "x" * position + "y" + "x" * (99 - position) for position in range(100)
    ] + ["x" * 100, "x" * 100 + "\0"]
    assert len(set(Words(pa.array(variants)).hashes())) == len(variants)


def test_terms_ignore_case_and_punctuation():
    terms = Words.terms(pa.array(["“Été”—it's\xa042_b。漢字"]))
    assert [term.decode() for term in terms.take(np.arange(6)).to_pylist()] == [
        "été",
        "it",
        "s",
        "42",
        "b",
        "漢字",
    ]


def test_shingles_do_not_cross_document_boundaries():
    words = Words(pa.array(["a b c d", "", "a b", "b c d"]))
    assert words.shingles(3)[0].tolist() == [0, 0, 3]
    rows, hashes = words.shingles(3, keep_short=True)
    assert (
        rows.tolist() == [0, 0, 2, 3]
        and hashes[1] == hashes[3]
        and len(set(hashes)) == 3
    )


def test_slices_contain_whole_texts_and_limit_row_count():
    slices = list(text_slices(pa.array(["x" * 3_000_000, *[None] * 40_000])))
    assert slices[0] == slice(0, 1) and slices[-1].stop == 40_001
    assert max(row_slice.stop - row_slice.start for row_slice in slices) <= 2**14


def test_key_index_returns_all_matching_pairs():
    query_indices, key_indices = KeyIndex(mix64(np.array([5, 7, 5]))).matches(
        mix64(np.arange(10_000))
    )
    assert sorted(zip(query_indices, key_indices)) == [(5, 0), (5, 2), (7, 1)]
