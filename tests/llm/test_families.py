"""Test the sample weights that prevent families of duplicate documents from biasing a model."""

import pyarrow as pa
import pytest

from tests.llm.corpus import make_docs_df
from topupwatch.llm.families import compute_family_weights
from topupwatch.llm.words import Words

TEXTS = ["ka lo"] * 7 + ["KA, lo!"] + ["mi"] * 4 + [None, "", "su", "ta"]


@pytest.mark.parametrize(
    "max_share, expected",
    [
        (1e-5, [1 / 8] * 8 + [1 / 4] * 4 + [1 / 2] * 2 + [1] * 2),
        (0.25, [1 / 2] * 8 + [1] * 8),
        (1.0, [1] * 16),
    ],
)
def test_family_weight_is_capped_at_larger_of_one_document_and_max_share(
    spark, max_share, expected
):
    weights = compute_family_weights(make_docs_df(spark, enumerate(TEXTS)), max_share)
    assert weights.of(Words.terms(pa.array(TEXTS))).tolist() == expected
    assert weights.total == sum(expected) and len(weights.families) < 1 / max_share


def test_empty_input_has_zero_total_weight(spark):
    assert compute_family_weights(make_docs_df(spark, [])).total == 0
