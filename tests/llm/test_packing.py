"""Test that power-of-two sequence packing round-trips the tokenizer output exactly."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import rows_of
from tests.llm.corpus import make_docs_df, prose
from topupwatch.llm.packing import (
    DEFAULT_TOKENIZER,
    bucket_sequences,
    decompose,
    write_buckets,
)
from topupwatch.llm.tokenizing import WordwiseEncoder

WHITESPACE_CHARS = "   \n\t\x1f\x85\xa0" + "".join(
    map(chr, (0x1680, 0x2003, 0x2028, 0x205F, 0x3000))
)
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *".,'é漢1\0\U0001f4f1",
    "the",
    "'s",
    "<|endoftext|>",
    "...",
]


@pytest.fixture(scope="module")
def encode(tokenizer_folder):
    tokenizer = Tokenizer.from_file(str(tokenizer_folder / DEFAULT_TOKENIZER))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_folder):
    return WordwiseEncoder(
        (tokenizer_folder / DEFAULT_TOKENIZER).read_text("utf-8"), memory_bytes=2000
    )


@settings(max_examples=600, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        max_size=4,
    )
)
def test_wordwise_encoding_matches_full_text_encoding(encoder, encode, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(encode, texts))


def test_concatenated_sequences_reconstruct_every_document(spark, chance, encode):
    texts = [None, "", "!", " the" * 1023, " the" * 1024, prose(chance, 150_000)]
    texts += [prose(chance, chance.randrange(900)) for _ in range(60)]
    sequences = (
        bucket_sequences(
            decompose(make_docs_df(spark, enumerate(texts))), batch_tokens=2048
        )
        .toArrow()
        .to_pylist()
    )
    tokens_by_doc = defaultdict(list)
    for seq in sorted(sequences, key=lambda seq: seq["start"]):
        assert (seq["start"], seq["offset"]) == (len(tokens_by_doc[seq["doc_id"]]), 0)
        assert (
            seq["length"] == len(seq["ids"]) // 4 <= 1024
            and seq["length"].bit_count() == 1
        )
        tokens_by_doc[seq["doc_id"]] += np.frombuffer(seq["ids"], "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: [*encode(text), 0] for doc_id, text in enumerate(texts)
    }
    assert all(
        seq["doc_tokens"] == len(tokens_by_doc[seq["doc_id"]]) for seq in sequences
    )
    assert len(sequences) == sum(
        len(ids) // 1024 + (len(ids) % 1024).bit_count()
        for ids in tokens_by_doc.values()
    )

    sequences.sort(key=lambda seq: seq["sequence_id"])
    assert [seq["sequence_id"] for seq in sequences] == list(range(len(sequences)))
    assert all(
        previous["length"] >= current["length"]
        for previous, current in zip(sequences, sequences[1:])
    )
    batch_sizes = Counter((seq["length"], seq["batch"]) for seq in sequences)
    assert all(
        size * length == 2048 or (length, batch + 1) not in batch_sizes
        for (length, batch), size in batch_sizes.items()
    )


def test_packs_duplicate_rows_and_null_ids(spark, encode, tmp_path):
    write_buckets(
        bucket_sequences(
            decompose(make_docs_df(spark, [(1, "a b"), (1, "a b"), (None, "")]))
        ),
        f"{tmp_path}/out",
    )
    stored_df = spark.read.parquet(f"{tmp_path}/out")
    assert rows_of(stored_df.select("doc_id", "start", "length")) == [
        (None, 0, 1),
        *[(1, 0, 2)] * 2,
        *[(1, 2, 1)] * 2,
    ]
    assert (
        stored_df.select("sequence_id").distinct().count() == 5
        and (tmp_path / "out" / "length=2").is_dir()
    )


def test_empty_input_produces_no_sequences(spark, encode):
    assert rows_of(bucket_sequences(decompose(make_docs_df(spark, [])))) == []


def test_rejects_unsupported_tokenizer_and_max_length(spark, tokenizer_folder):
    with pytest.raises(ValueError, match="byte-level"):
        decompose(make_docs_df(spark, []), str(tokenizer_folder / "word_bpe_49k.json"))
    with pytest.raises(ValueError, match="power of two"):
        decompose(make_docs_df(spark, []), max_length=1000)
