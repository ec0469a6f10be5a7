"""Secret scanning tests. All credentials are fake."""

import random
import re
import string

import numpy as np
import pytest

from tests.builders import make_df, rows_of
from tests.llm.corpus import make_docs_df, prose
from topupwatch.llm.automata import infer_automaton
from topupwatch.llm.credentials import scan_secrets

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def make_fake_key(rng, prefix="zq_live_", length=24):
    return prefix + "".join(rng.choices(string.ascii_letters + string.digits, k=length))


def rule_spans(text):
    spans = [
        ("assign", *match.span())
        for match in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(spark, texts, credentials_df=None):
    rows = rows_of(scan_secrets(make_docs_df(spark, enumerate(texts)), credentials_df))
    return [(text, [tuple(span.values()) for span in spans]) for _, text, spans in rows]


def test_rule_spans_match_reference_regexes(spark, chance):
    fragments = [
        "ToKen",
        "api_key",
        "ſecret",
        "=",
        " : ",
        *"'\" é\U0001f4f1",
        "AKIA",
        "ABCD1234",
        "0123abcd",
    ]
    texts = [
        "".join(chance.choices(fragments, [*[1] * 11, 3, 3], k=40)) for _ in range(500)
    ]
    actual = [
        [span for span in spans if span[0] != "inferred"]
        for _, spans in scan(spark, texts)
    ]
    assert actual == list(map(rule_spans, texts))
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_standalone_secret_using_format_inferred_from_assignments(
    spark, chance
):
    assignment_texts = [
        f'{prose(chance, 200)} token = "{make_fake_key(chance)}"' for _ in range(60)
    ]
    benign_text = f"{prose(chance, 50)} kalominesutavozupigon KALOMINESUTAVOZU zq_live_demo {make_fake_key(chance, 'id/')}"
    results = scan(
        spark, [f"é use {make_fake_key(chance)}.", benign_text, *assignment_texts]
    )
    assert results[:2] == [
        ("é use [SECRET].", [("inferred", 6, 38)]),
        (benign_text, []),
    ]
    assert all([span[0] for span in spans] == ["assign"] for _, spans in results[2:])


def test_infers_formats_from_credentials_table(spark, chance):
    rows = [("vendor", make_fake_key(chance, "vk-")) for _ in range(40)] + [
        ("vendor", None),
        (None, "x"),
        ("rare", "é"),
    ]
    texts = [make_fake_key(chance, "vk-"), prose(chance, 5000)]
    assert scan(spark, texts, make_df(spark, rows, "kind string, value string"))[0] == (
        "[SECRET]",
        [("inferred", 0, 27)],
    )


def test_state_merging_preserves_fixed_prefix_and_generalises_random_body():
    rng = random.Random(5)
    automaton = infer_automaton([f"ab-{rng.getrandbits(128):032x}" for _ in range(300)])
    body = f"{rng.getrandbits(128):032x}"
    data = np.frombuffer(f"ab-{body}ba-{body}ab-{body.upper()}".encode(), np.uint8)
    valid_score, wrong_prefix_score, uppercase_score = automaton.log_likelihoods(
        data, np.arange(3) * 35, np.arange(1, 4) * 35
    )
    assert len(automaton.successor) < 15
    assert (
        valid_score == pytest.approx(-32 * np.log(16), abs=6)
        and valid_score > wrong_prefix_score + 8
        and valid_score > uppercase_score + 50
    )
    assert np.exp(automaton.log_probability[:-1]).sum(axis=1) == pytest.approx(1)


def test_handles_edge_case_rows(spark, chance):
    long_text = f"{prose(chance, 300_000)} passwd={'x' * 500_000}"
    rows = [
        (None, "0" * 16),
        (1, None),
        (2, ""),
        (3, "0" * 15),
        (3, "0" * 15),
        (4, long_text),
    ]
    assert rows_of(scan_secrets(make_docs_df(spark, rows)).drop("spans")) == [
        (None, "[SECRET]"),
        *rows[1:5],
        (4, long_text[: long_text.index("passwd")] + "[SECRET]"),
    ]
    assert scan(spark, []) == []
