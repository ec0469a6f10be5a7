"""Test PII redaction. All names, addresses and numbers are synthetic."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import rows_of
from tests.llm.corpus import CONFLICTING_COLUMNS, make_docs_df, prose
from topupwatch.llm.privacy import PII_RULES, sanitise
from topupwatch.llm.spans import Rule, find_spans


def extract_digits(text):
    return [int(character) for character in text if character in "0123456789"]


def passes_luhn(digits):
    return (
        sum(digits[-1::-2]) + sum(2 * n - 9 * (n > 4) for n in digits[-2::-2])
    ) % 10 == 0


REFERENCE_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    (
        "card",
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
]
TEXT_FRAGMENTS = [
    *"@._-+ (é0",
    "a@b.c",
    "1.2",
    ".255",
    ".256",
    "192.0.2.01",
    "4111 1111-1111 1111",
    "+1 (202) 555-0100",
]


def sanitise_texts(spark, texts, **options):
    return [
        row[1]
        for row in rows_of(
            sanitise(make_docs_df(spark, enumerate(texts)), **options).select(
                "doc_id", "text"
            )
        )
    ]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_rule_spans_match_reference_regexes(text):
    expected = [
        (kind, *m.span())
        for kind, pattern, is_valid in REFERENCE_RULES
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    assert find_spans(pa.array([text]), PII_RULES).get(0, []) == expected


def test_redacts_name_correlated_with_email_even_where_email_is_absent(spark, chance):
    pii_texts = [
        f"{prose(chance, 9)} Xylia Kalomax at xk@example.com {prose(chance, 9)}"
        for _ in range(9)
    ]
    clean_texts = [f"{prose(chance, 300)} at example com" for _ in range(100)]
    result = sanitise_texts(
        spark, ["É, XYLIA Kalomax called.", *pii_texts, *clean_texts]
    )
    assert result[0] == "É, [REMOVED] Kal* called."
    replacement = "Xylia Kalomax at xk@example.com", "[REMOVED] Kal* at [EMAIL]"
    assert result[1:10] == [text.replace(*replacement) for text in pii_texts]
    assert result[10:] == clean_texts


def test_redacts_name_in_header_when_email_is_in_fixed_signature(spark, chance):
    header = f"Xylia {prose(chance, 15)}"
    signature = f"{prose(chance, 15)} xk@example.com"
    pii_texts = [f"{header} {prose(chance, 200)} {signature}" for _ in range(3)]
    clean_texts = [
        f"{header[5:]} {prose(chance, 300)} {signature[:-15]}" for _ in range(100)
    ]
    redacted_texts = [
        text.replace("Xylia", "[REMOVED]").replace("xk@example.com", "[EMAIL]")
        for text in pii_texts
    ]
    assert (
        sanitise_texts(spark, pii_texts * 2 + clean_texts)
        == redacted_texts * 2 + clean_texts
    )


@pytest.mark.parametrize("alpha, hidden", [(1.32, False), (1.34, True)])
def test_redacts_term_once_disclosure_threshold_is_reached(spark, alpha, hidden):
    # The entity is in 4 of 64 documents (4 bits) and the term in 8, so it discloses 3 bits.
    texts = [
        f"zinc {'marsh fever' if n < 4 else ''} w{n}" if n < 8 else f"w{n}"
        for n in range(64)
    ]
    result = sanitise_texts(
        spark, texts, rules=[Rule("illness", "marsh fever", hint="fever")], alpha=alpha
    )
    assert result[7].split() == ["[REMOVED]" if hidden else "zinc", "w7"]


def test_duplicate_passages_do_not_count_as_correlation_evidence(spark, chance):
    texts = ["Xylia 192.0.2.1"] * 50 + [prose(chance, 20) for _ in range(50)]
    assert sanitise_texts(spark, texts) == ["Xylia [IP]"] * 50 + texts[50:]


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    long_text = f"{'a' * 500_000} @ {'1' * 500_000} 1.2.3.{'9' * 5000} x@example.com"
    rows = [
        (None, "é +1 202 555 0100"),
        (1, None),
        (2, ""),
        *[(3, "4111111111111111@example.com")] * 2,
        (4, long_text),
    ]
    docs = make_docs_df(spark, rows)
    result = sanitise(docs.withColumnRenamed("score", "spans"))
    assert rows_of(result.select("doc_id", "text", "spans.kind")) == [
        (None, "é [PHONE]", ["phone"]),
        (1, None, []),
        (2, "", []),
        *[(3, "[EMAIL]", ["email", "card"])] * 2,
        (4, long_text.replace("x@example.com", "[EMAIL]"), ["email"]),
    ]
    assert set(result.drop("doc_id", "text", "spans").first()) == set(
        CONFLICTING_COLUMNS
    ) - {"score"}
    assert sanitise_texts(spark, []) == []
