"""Secret scanning with regex rules and formats inferred from known credentials.

The rules detect secrets with recognizable patterns, such as the value in ``token = "..."``. One automaton
per kind of credential is trained on those matches, and every token in the corpus is scored by its
likelihood under the automata relative to a background model of the corpus's prose. This detects the same
kinds of secret when they appear without context.
"""

import math
import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rtrim

from topupwatch.llm.arrays import counts_to_offsets, concat_ranges
from topupwatch.llm.automata import Automaton, infer_automaton
from topupwatch.llm.sampling import bounded_sample
from topupwatch.llm.spans import (
    REDACTED_SCHEMA,
    Rule,
    Span,
    add_spans,
    find_spans,
    redact,
)
from topupwatch.llm.words import (
    Words,
    build_word_byte_table,
    text_chunks,
    make_text_udf,
)
from topupwatch.storage import stored, temporary_folder

MIN_SECRET_LENGTH = 12

_ASSIGNMENT_RULE = Rule(
    "assign",
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    hint=r"(?i)password|passwd|secret|token|api_?key",
    accept=lambda match: len(match[2]) >= MIN_SECRET_LENGTH,
)
SECRET_RULES = (
    _ASSIGNMENT_RULE,
    Rule(
        "access",
        r"AKIA[A-Z0-9]+",
        hint="AKIA",
        accept=lambda match: len(match[0]) >= 18,
    ),
    Rule("hex", r"[0-9a-f]{16,}", hint=r"[0-9a-f]{16}"),
)
INFERRED = "inferred"

_TOKEN_CHARACTERS = string.ascii_letters + string.digits + "+/_.-"
_TOKEN_ALPHABET = build_word_byte_table(_TOKEN_CHARACTERS.encode())
# A token matches a format if its mean log-probability per character is at most this margin below uniform random.
_MIN_MEAN_LOG_PROB = -math.log(len(_TOKEN_CHARACTERS)) - 0.3
_MAX_EXAMPLE_LENGTH = 2048
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


@dataclass(frozen=True)
class SecretModel:
    """One automaton per kind of credential, plus byte-bigram log-probabilities for prose."""

    formats: Mapping[str, Automaton]
    prose: np.ndarray

    def inferred_spans(
        self, texts: pa.Array, min_log_odds: float
    ) -> Iterator[tuple[int, Span]]:
        """Return the spans of tokens that match a format and score at least ``min_log_odds`` nats above prose."""
        tokens = Words(texts, _TOKEN_ALPHABET)
        ends = tokens.ends - (tokens.bytes[tokens.ends - 1] == ord("."))
        candidates = np.flatnonzero(ends - tokens.starts >= MIN_SECRET_LENGTH)
        starts, ends = tokens.starts[candidates], ends[candidates]
        best_scores = np.full(len(candidates), -np.inf)
        for automaton in self.formats.values():
            np.maximum(
                best_scores,
                automaton.log_likelihoods(tokens.bytes, starts, ends),
                out=best_scores,
            )
        matches = np.flatnonzero(
            best_scores >= _MIN_MEAN_LOG_PROB * (ends - starts + 1)
        )
        detected = matches[
            best_scores[matches]
            - self._as_prose(tokens.bytes, starts[matches], ends[matches])
            >= min_log_odds
        ]
        rows = np.searchsorted(tokens.bounds, candidates[detected], "right") - 1
        span_bounds = (
            tokens.code_points(rows, offsets[detected]).tolist()
            for offsets in (starts, ends)
        )
        return (
            (row, (INFERRED, start, end))
            for row, start, end in zip(rows.tolist(), *span_bounds)
        )

    def _as_prose(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return each token's log-likelihood as prose, taking the higher of its original and lowercased forms."""
        token_bytes = data[concat_ranges(starts, ends - starts)]
        offsets = counts_to_offsets(ends - starts)[:-1]
        totals = []
        for current in (token_bytes, _LOWERCASE_TABLE[token_bytes]):
            previous = np.roll(current, 1)
            previous[offsets] = ord(" ")
            totals.append(np.add.reduceat(self.prose[previous, current], offsets))
        return np.maximum(*totals)


def extract_labelled_credentials(docs: DataFrame) -> DataFrame:
    """Return the ``kind`` and ``value`` of every secret that the regex rules match in ``docs``."""
    return docs.select("text").mapInArrow(
        _extract_rule_matches, "kind string, value string"
    )


def train_secret_model(
    docs: DataFrame,
    credentials: DataFrame | None = None,
    max_examples: int = 500,
    min_examples: int = 3,
) -> SecretModel:
    """Learn formats from ``credentials`` (``kind``, ``value``), which defaults to the rule matches in ``docs``.

    For each kind with at least ``min_examples`` distinct values, an automaton is trained on at most
    ``max_examples`` of them. Values that are null, not a single token or over 2,048 characters are
    ignored. The prose model is fitted on all of ``docs``.
    """
    credentials = (
        extract_labelled_credentials(docs) if credentials is None else credentials
    )
    values = credentials.select(
        "kind", rtrim("value", lit("=.")).alias("value")
    ).dropna()
    values = values.where(
        col("value").rlike(rf"\A[{_TOKEN_CHARACTERS}]{{1,{_MAX_EXAMPLE_LENGTH}}}\z")
    )
    formats = {}
    with temporary_folder(docs.sparkSession) as work_dir:
        values = stored(values.distinct(), work_dir)
        for kind, _ in (
            values.groupBy("kind").count().where(col("count") >= min_examples).collect()
        ):
            examples = bounded_sample(
                values.where(col("kind") == kind), "value", max_examples
            )
            formats[kind] = infer_automaton(
                [example.value for example in examples.collect()]
            )
    return SecretModel(formats, _fit_byte_bigram_model(docs))


def redact_secrets(
    text: Column | str, model: SecretModel, min_log_odds: float = 8.0
) -> Column:
    """Return a struct of the redacted ``text`` and the ``spans`` of the secrets in the original text."""

    def scan(texts: pa.Array) -> pa.Array:
        spans_by_row = find_spans(texts, SECRET_RULES)
        add_spans(spans_by_row, model.inferred_spans(texts, min_log_odds))
        return redact(texts, spans_by_row, lambda kind, original: "[SECRET]")

    return make_text_udf(scan, REDACTED_SCHEMA)(text)


def scan_secrets(docs: DataFrame, credentials: DataFrame | None = None) -> DataFrame:
    """Train on a corpus and scan it, returning ``doc_id``, the redacted ``text`` and ``spans`` for each row.

    A span's kind is that of the matching rule, or :data:`INFERRED`. Each text is scanned independently and
    in full, so duplicate rows and null ids are processed normally. Null and empty texts are returned
    unchanged with no spans. Other columns are ignored, and empty input produces empty output.
    """
    scanned = redact_secrets("text", train_secret_model(docs, credentials))
    return docs.select("doc_id", scanned.alias("scanned")).select("doc_id", "scanned.*")


def _extract_rule_matches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        kinds, values = [], []
        for row, spans in find_spans(chunk["text"], SECRET_RULES).items():
            text = chunk["text"][row].as_py()
            for kind, start, end in spans:
                matched = text[start:end]
                kinds.append(kind)
                values.append(
                    next(_ASSIGNMENT_RULE.matches(matched))[2]
                    if kind == _ASSIGNMENT_RULE.kind
                    else matched
                )
        yield pa.record_batch(
            {
                "kind": pa.array(kinds, pa.string()),
                "value": pa.array(values, pa.string()),
            }
        )


def _fit_byte_bigram_model(docs: DataFrame) -> np.ndarray:
    partial_counts = docs.select("text").mapInArrow(
        _count_byte_pairs, "pair bigint, count bigint"
    )
    totals = partial_counts.groupBy("pair").agg(F.sum("count").alias("count")).toArrow()
    counts = np.full(256 * 256, 0.5)
    counts[totals["pair"].to_numpy()] += totals["count"].to_numpy()
    counts = counts.reshape(256, 256)
    return np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _count_byte_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(256 * 256, np.int64)
    for chunk in text_chunks(batches):
        texts = chunk["text"].drop_null().cast(pa.large_binary()).to_pylist()
        data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
        counts += np.bincount(
            data[:-1].astype(np.uint16) << 8 | data[1:], minlength=len(counts)
        )
    observed_pairs = np.flatnonzero(counts)
    yield pa.record_batch({"pair": observed_pairs, "count": counts[observed_pairs]})
