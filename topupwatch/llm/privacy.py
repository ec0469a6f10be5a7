"""Redact personally identifiable information (PII) and the terms that could re-identify it.

Rules detect the protected *entities*: email and IP addresses, card numbers and phone numbers. Redacting
an entity is not enough if a name that only co-occurs with it remains, so each term's disclosure risk is
estimated from the corpus. An entity ``c`` has information content ``IC(c) = -log p(c)``, of which a term
``t`` discloses ``PMI(c, t) = log p(c, t) / (p(c) p(t))``. All probabilities are relative document
frequencies. A term that discloses at least ``IC(c) / alpha`` is generalised, or removed if its
generalisation also reaches that threshold (Sánchez and Batet, "C-sanitized: a privacy model for
document redaction and sanitization", JASIST 2016).
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    struct,
    xxhash64,
)

from topupwatch.llm.arrays import to_list_array, mix64, find_runs
from topupwatch.llm.filters import build_bloom_filter, might_contain
from topupwatch.llm.spans import (
    REDACTED_SCHEMA,
    Rule,
    Span,
    add_spans,
    find_spans,
    placeholder,
    redact,
)
from topupwatch.llm.words import (
    ROW_MASK,
    Words,
    distinct_per_row,
    text_chunks,
    make_text_udf,
)
from topupwatch.operators.lookups import broadcast_if_small
from topupwatch.operators.skew import find_hot_keys, salted_join
from topupwatch.storage import stored, temporary_folder

GENERALISED, REMOVED = "generalised", "removed"

# Terms are generalised by truncating them to a prefix (stem) of this length.
_STEM_CHARACTERS = 3
_MAX_BUFFERED_COUNTS = 2**20


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip_address(match: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: re.Match) -> bool:
    digits = _extract_digits(match[0])
    luhn_digits = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and sum(luhn_digits) % 10 == 0


def _is_phone(match: re.Match) -> bool:
    return 10 <= len(_extract_digits(match[0])) <= 15


PII_RULES = (
    Rule(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        hint="@",
        lead="[A-Za-z0-9._%+-]",
    ),
    Rule(
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        hint=r"\.[0-9]+\.[0-9]",
        accept=_is_ip_address,
        lead="[0-9]",
    ),
    Rule(
        "card",
        r"[0-9]([\x20-]?[0-9])+",
        hint=r"[0-9]([\x20-]?[0-9]){13}",
        accept=_is_card,
    ),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", hint=r"\+[0-9]", accept=_is_phone),
)


def sanitise(
    docs: DataFrame,
    rules: Sequence[Rule] = PII_RULES,
    alpha: float = 1.05,
    min_contexts: int = 3,
) -> DataFrame:
    """Return ``docs`` with sanitised ``text`` and the ``spans`` of the original text that were replaced.

    A span's kind is a rule's kind, :data:`GENERALISED` or :data:`REMOVED`. Revealing terms are replaced
    everywhere, including in documents that do not contain the entity; see :func:`find_revealing_terms`.

    Each input row yields one output row, including duplicates and rows with a null ID. Texts are scanned
    in full; null and empty texts are unchanged and have no spans. Other columns pass through, but an
    existing ``spans`` column is overwritten. Empty input yields empty output.
    """
    revealing_df = find_revealing_terms(docs, rules, alpha, min_contexts)
    bloom_filter = build_bloom_filter(revealing_df, "term")
    candidates_udf = make_text_udf(
        lambda texts: _term_lists(texts, bloom_filter.value), "array<bigint>"
    )
    # Key collisions are harmless: colliding rows are just checked against additional revealing terms.
    keyed_df = docs.select(
        xxhash64("doc_id", "text").alias("key"), struct("*").alias("row")
    )
    hits_df = keyed_df.select(
        "key", explode_outer(candidates_udf("row.text")).alias("term")
    ).where("term IS NOT NULL")
    hits_df = salted_join(
        hits_df,
        revealing_df.select("term"),
        "term",
        find_hot_keys(revealing_df, "term", "documents"),
    )
    doc_terms_df = broadcast_if_small(
        hits_df.groupBy("key").agg(collect_set("term").alias("terms"))
    )

    cleaned_col = make_text_udf(partial(_sanitise_texts, rules), REDACTED_SCHEMA)(
        "row.text", "terms"
    )
    cleaned_df = keyed_df.join(doc_terms_df, "key", "left").select(
        "row", cleaned_col.alias("cleaned")
    )
    row_col = (
        col("row")
        .withField("text", col("cleaned.text"))
        .withField("spans", col("cleaned.spans"))
    )
    return cleaned_df.select(row_col.alias("row")).select("row.*")


def find_revealing_terms(
    docs: DataFrame,
    rules: Sequence[Rule] = PII_RULES,
    alpha: float = 1.05,
    min_contexts: int = 3,
) -> DataFrame:
    """Return the hash (``term``) and document count (``documents``) of each term or stem that discloses an entity.

    Terms are case-insensitive alphanumeric tokens. A term co-occurs with an entity if both appear in the
    same document. An ``alpha`` of 1 flags only terms that never occur without the entity; higher values
    are stricter. Any rare word would appear to disclose its document's entities, so a term and an entity
    must co-occur in at least ``min_contexts`` documents with distinct term sets. Duplicate documents
    count as one context.
    """
    if alpha < 1:
        raise ValueError("Alpha must be at least 1.")
    texts = docs.select("text")
    mentions = texts.mapInArrow(
        partial(_extract_mentions, rules), "entity string, context bigint"
    )
    mentions = mentions.groupBy(xxhash64("entity").alias("entity"), "context").agg(
        count("*").alias("copies")
    )
    with temporary_folder(docs.sparkSession) as tmp_dir:
        mentions = stored(mentions, tmp_dir)
        entities = stored(_find_supported_entities(mentions, min_contexts), tmp_dir)
        mentions = stored(
            salted_join(
                mentions,
                entities,
                "entity",
                find_hot_keys(entities, "entity", "mentions"),
            ),
            tmp_dir,
        )
        extract_terms = partial(
            _extract_context_terms, rules, build_bloom_filter(mentions, "context")
        )
        contexts = texts.mapInArrow(
            extract_terms, "context bigint, terms array<bigint>"
        ).dropDuplicates(["context"])
        hot_contexts = find_hot_keys(
            mentions.groupBy("context").count(), "context", "count"
        )
        cooccurrences = salted_join(mentions, contexts, "context", hot_contexts)
        cooccurrences = cooccurrences.select(
            "entity", "mentions", "copies", explode("terms").alias("term")
        )
        pairs = _filter_by_min_contexts(
            cooccurrences, ["entity", "mentions", "term"], min_contexts
        )

        # PMI >= IC / alpha, solved for the term's document frequency.
        max_doc_freq = col("documents") * F.pow(
            texts.count() / col("mentions"), 1 - 1 / alpha
        )
        thresholds = stored(
            pairs.groupBy("term").agg(F.max(max_doc_freq).alias("most_documents")),
            tmp_dir,
        )
        bloom_filter = build_bloom_filter(thresholds, "term")
        counts = texts.mapInArrow(
            partial(_count_documents, bloom_filter), "term bigint, documents bigint"
        )
        counts = counts.groupBy("term").agg(F.sum("documents").alias("documents"))
        return stored(
            counts.join(thresholds, "term")
            .where("documents <= most_documents")
            .select("term", "documents")
        )


def _find_supported_entities(mentions: DataFrame, min_contexts: int) -> DataFrame:
    """Return each ``entity`` found in at least ``min_contexts`` contexts, with its ``mentions`` count.

    Entities that occur in exactly the same documents are deduplicated to one representative.
    """
    signature = bit_xor(xxhash64("context", "copies")).alias("company")
    entities = _filter_by_min_contexts(
        mentions, ["entity"], min_contexts, signature
    ).withColumnRenamed("documents", "mentions")
    return (
        entities.groupBy("company", "mentions")
        .agg(F.min("entity").alias("entity"))
        .drop("company")
    )


def _filter_by_min_contexts(
    df: DataFrame, keys: list[str], min_contexts: int, *extra_aggs: Column
) -> DataFrame:
    """Return the keys found in at least ``min_contexts`` contexts, with their ``documents`` count.

    ``df`` must have one row per key and context.
    """
    totals = df.groupBy(*keys).agg(
        F.sum("copies").alias("documents"), count("*").alias("contexts"), *extra_aggs
    )
    return totals.where(col("contexts") >= min_contexts).drop("contexts")


def _term_hashes(terms: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash each term and its stem. A term too short to truncate uses its own hash as the stem hash."""
    stem_ends = terms.starts
    for _ in range(_STEM_CHARACTERS):
        lead_byte = terms.bytes[stem_ends]
        stem_ends = np.minimum(
            stem_ends
            + 1
            + (lead_byte >= 0xC0)
            + (lead_byte >= 0xE0)
            + (lead_byte >= 0xF0),
            terms.ends,
        )
    term_hashes = terms.hashes() & ~ROW_MASK
    stem_hashes = mix64(~terms.load(terms.starts, stem_ends - terms.starts)) & ~ROW_MASK
    return term_hashes, np.where(stem_ends < terms.ends, stem_hashes, term_hashes)


def _filtered_terms(
    texts: pa.Array, bloom_filter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, term or stem hash) pairs that pass the Bloom filter."""
    terms = Words.terms(texts)
    hashes = np.concatenate(_term_hashes(terms))
    is_candidate = might_contain(bloom_filter, hashes)
    rows, hashes = distinct_per_row(
        np.tile(terms.rows(), 2)[is_candidate], hashes[is_candidate]
    )
    return rows, hashes.view(np.int64)


def _count_documents(
    wanted: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial document counts for the terms that pass the ``wanted`` Bloom filter.

    Most terms recur in every chunk, so counts are pre-aggregated across chunks.
    """
    buffer, buffered_rows = [], 0
    for chunk in text_chunks(batches):
        hashes = _filtered_terms(chunk["text"], wanted.value)[1]
        starts, counts = find_runs(hashes)
        buffer.append(pa.record_batch({"term": hashes[starts], "documents": counts}))
        buffered_rows += len(starts)
        if buffered_rows >= _MAX_BUFFERED_COUNTS:
            yield from _merge_counts(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield from _merge_counts(buffer)


def _merge_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    totals = (
        pa.Table.from_batches(counts)
        .group_by("term", use_threads=False)
        .aggregate([("documents", "sum")])
    )
    return (
        totals.rename_columns({"documents_sum": "documents"})
        .select(["term", "documents"])
        .to_batches()
    )


def _term_lists(texts: pa.Array, bloom_filter: np.ndarray) -> pa.Array:
    rows, hashes = _filtered_terms(texts, bloom_filter)
    return to_list_array(
        hashes[np.argsort(rows)], np.bincount(rows, minlength=len(texts))
    )


def _extract_contexts(texts: pa.Array) -> pa.RecordBatch:
    """Return each text's distinct term and stem hashes (``terms``) and a hash of that set (``context``)."""
    terms = Words.terms(texts)
    rows, hashes = distinct_per_row(
        np.tile(terms.rows(), 2), np.concatenate(_term_hashes(terms))
    )
    context_hashes = np.zeros(len(texts), np.uint64)
    np.add.at(context_hashes, rows, mix64(hashes))
    term_lists = to_list_array(
        hashes.view(np.int64)[np.argsort(rows, kind="stable")],
        np.bincount(rows, minlength=len(texts)),
    )
    return pa.record_batch(
        {"context": context_hashes.view(np.int64), "terms": term_lists}
    )


def _extract_mentions(
    rules: Sequence[Rule], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per distinct entity in each document, with the document's context hash."""
    for chunk in text_chunks(batches):
        if spans_by_row := find_spans(chunk["text"], rules):
            texts = chunk["text"].take(list(spans_by_row))
            entity_sets = list(
                map(
                    _extract_normalised_entities,
                    texts.to_pylist(),
                    spans_by_row.values(),
                )
            )
            contexts = (
                _extract_contexts(texts)["context"]
                .to_numpy()
                .repeat([len(entities) for entities in entity_sets])
            )
            yield pa.record_batch(
                {
                    "entity": [
                        entity for entities in entity_sets for entity in entities
                    ],
                    "context": contexts,
                }
            )


def _extract_context_terms(
    rules: Sequence[Rule], wanted: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        if spans_by_row := find_spans(chunk["text"], rules):
            contexts = _extract_contexts(chunk["text"].take(list(spans_by_row)))
            yield contexts.filter(
                might_contain(wanted.value, contexts["context"].to_numpy())
            )


def _extract_normalised_entities(text: str, spans: list[Span]) -> set[str]:
    """Return a text's distinct entities, normalised to digits for cards and phones and to lower case otherwise."""
    values = ((kind, text[start:end]) for kind, start, end in spans)
    return {
        f"{kind}:{_extract_digits(value) if kind in ('card', 'phone') else value.lower()}"
        for kind, value in values
    }


def _sanitise_texts(
    rules: Sequence[Rule], texts: pa.Array, revealing: pa.Array
) -> pa.Array:
    spans_by_row = find_spans(texts, rules)
    flagged_rows = pc.indices_nonzero(revealing.is_valid()).to_numpy()
    terms = Words.terms(texts.take(flagged_rows))
    term_mask, stem_mask = (
        np.isin(hashes.view(np.int64), revealing.flatten().to_numpy())
        for hashes in _term_hashes(terms)
    )
    rows = terms.rows()[term_mask]
    kinds = np.where(stem_mask[term_mask], REMOVED, GENERALISED).tolist()
    starts, ends = (
        terms.code_points(rows, offsets[term_mask]).tolist()
        for offsets in (terms.starts, terms.ends)
    )
    add_spans(spans_by_row, zip(flagged_rows[rows].tolist(), zip(kinds, starts, ends)))
    return redact(texts, spans_by_row, _replacement)


def _replacement(kind: str, original: str) -> str:
    return (
        f"{original[:_STEM_CHARACTERS]}*"
        if kind == GENERALISED
        else placeholder(kind, original)
    )
