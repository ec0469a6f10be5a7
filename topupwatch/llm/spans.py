"""Rule-based detection and redaction of text spans."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# (kind, start, end), with offsets in code points and an exclusive end.
Span = tuple[str, int, int]

REDACTED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


@dataclass(frozen=True)
class Rule:
    """A detection rule for the leftmost non-overlapping matches of ``pattern`` that pass ``accept``.

    ``hint`` is a prefilter for Arrow's linear-time regex engine and must match every text that has an
    accepted match; other texts are never converted to Python strings. If the pattern starts with a
    repeated character class, set ``lead`` to that class so that a long run is tried once instead of
    from every position.
    """

    kind: str
    pattern: str
    hint: str
    accept: Callable[[re.Match], bool] = bool
    lead: str = ""

    def matches(self, text: str) -> Iterator[re.Match]:
        """Yield the accepted matches in ``text``. After a rejected match, the search resumes at its end."""
        match_regex = re.compile(self.pattern)
        search_regex = (
            re.compile(f"(?<!{self.lead}){self.pattern}") if self.lead else match_regex
        )
        position = 0
        while match := match_regex.match(text, position) or search_regex.search(
            text, position
        ):
            position = match.end()
            if self.accept(match):
                yield match


def find_spans(texts: pa.Array, rules: Sequence[Rule]) -> dict[int, list[Span]]:
    """Return matching spans in rule order, keyed by row index. Rows without matches are omitted."""
    spans_by_row: dict[int, list[Span]] = {}
    for rule in rules:
        is_candidate = (
            pc.match_substring_regex(texts, rule.hint)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        for row in np.flatnonzero(is_candidate).tolist():
            for match in rule.matches(texts[row].as_py()):
                spans_by_row.setdefault(row, []).append((rule.kind, *match.span()))
    return spans_by_row


def add_spans(
    spans_by_row: dict[int, list[Span]], new_spans: Iterable[tuple[int, Span]]
) -> None:
    """Add ``new_spans`` to ``spans_by_row`` in place, skipping any fully covered by pre-existing spans."""
    coverage_masks: dict[int, bytearray] = {}
    for row, (kind, start, end) in new_spans:
        if row not in coverage_masks:
            coverage_masks[row] = _coverage_mask(spans_by_row.get(row, []))
        if coverage_masks[row].count(1, start, end) < end - start:
            spans_by_row.setdefault(row, []).append((kind, start, end))


def placeholder(kind: str, original: str) -> str:
    """Return the default replacement, ``[KIND]``, which retains none of the original text."""
    return f"[{kind.upper()}]"


def redact(
    texts: pa.Array,
    spans_by_row: dict[int, list[Span]],
    replace: Callable[[str, str], str] = placeholder,
) -> pa.Array:
    """Redact ``texts`` and return :data:`REDACTED_SCHEMA` structs with spans sorted by start offset.

    Overlapping spans share a single replacement.
    """
    sorted_spans = [
        sorted(spans_by_row.get(row, []), key=lambda span: span[1])
        for row in range(len(texts))
    ]
    redacted_texts = [
        _replace_spans(texts[row].as_py(), spans, replace)
        for row, spans in enumerate(sorted_spans)
        if spans
    ]
    has_spans = pa.array([bool(spans) for spans in sorted_spans], pa.bool_())
    texts = pc.replace_with_mask(texts, has_spans, pa.array(redacted_texts, texts.type))
    return pa.StructArray.from_arrays(
        [texts, pa.array(sorted_spans, _SPANS_TYPE)], ["text", "spans"]
    )


def _coverage_mask(spans: list[Span]) -> bytearray:
    mask = bytearray(max((end for _, _, end in spans), default=0))
    for _, start, end in spans:
        mask[start:end] = b"\1" * (end - start)
    return mask


def _replace_spans(
    text: str, spans: list[Span], replace: Callable[[str, str], str]
) -> str:
    segments, position = [], 0
    for kind, start, end in spans:
        if start >= position:
            segments += text[position:start], replace(kind, text[start:end])
        position = max(position, end)
    return "".join(segments) + text[position:]
