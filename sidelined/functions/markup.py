"""Extract HTML elements with CSS-style selectors.

Spark SQL cannot parse nested markup, so this module handles only that step: it converts pages into
arrays of raw text and attribute values. Filtering, reshaping and cleaning are left to native column
expressions. Parsing is vectorized over Arrow batches.

Parsing rules: entities are decoded; the contents of comments, scripts and styles yield no elements or
text; tag and attribute names are case-insensitive; an unclosed element ends with its parent or the page.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Mapping
from html import entities, unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, when
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value with the UDF so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Special extraction targets; any other string is treated as an attribute name.
TEXT = "#text"
INNER_HTML = "#html"
CHILD_TEXTS = "#children"

# Void elements have no content; the content of raw text elements is not parsed as markup.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = ("script", "style")

_TAG_BODY_PATTERN = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*"""
_TAG_PATTERNS = [
    r"!--.*?(?:-->|\z)",
    r"[!?][^>]*>?",
    *[
        rf"{name}(?:[\s/]{_TAG_BODY_PATTERN})?>.*?(?:</{name}(?:[\s/][^>]*)?>|\z)"
        for name in RAW_TEXT_TAGS
    ],
    rf"/?[a-z][^\s/>]*{_TAG_BODY_PATTERN}>?",
]
_TAG = f"(?is)<(?:{'|'.join(_TAG_PATTERNS)})"
# This byte never occurs in valid UTF-8, so it is a safe delimiter for tag boundaries.
_TOKEN_DELIMITER = b"\xff"
_NAME = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(?:#\w+;?|([a-zA-Z0-9]+[;=]?))", re.ASCII)
_SELECTOR_STEP = re.compile(r"([\w-]+)((?:\.[\w-]+|\[[\w-]+(?:=[^\]]*)?\])*)(?:\s+|\Z)")
_SELECTOR_CONDITION = re.compile(r"\.([\w-]+)|\[([\w-]+)(=?)([^\]]*)\]")
# Limit the batch size because intermediate arrays take about ten times the memory of the input.
_BATCH_BYTES = 2**22


class SelectorSpec(NamedTuple):
    """Extraction spec that produces an array with one entry per ``selector`` match, in document order.

    A selector is a chain of descendant steps like ``tag.class[name][name=value]``. ``take`` specifies
    what to extract: ``TEXT``, ``INNER_HTML``, ``CHILD_TEXTS``, an attribute name, a nested ``SelectorSpec``
    evaluated within the element, or a mapping of these to build a struct. If ``first`` is set, the
    result is the first entry, or null if nothing matches.
    """

    selector: str
    take: str | SelectorSpec | Mapping = TEXT
    first: bool = False


def pick(html: Column, spec: SelectorSpec | Mapping) -> Column:
    """Evaluate a spec, or a mapping of specs as a struct, parsing each page once. Null is treated as an empty page."""

    def extract_elements(batch: pa.Array) -> pa.Array:
        chunk_size = 1 + len(batch) * _BATCH_BYTES // (batch.nbytes + 1)
        chunks = (
            _TokenizedPages(batch.slice(start, chunk_size))
            for start in range(0, len(batch) or 1, chunk_size)
        )
        result = pa.concat_arrays([pages.take(spec, pages.roots) for pages in chunks])
        # Arrow's memory pool would otherwise retain freed memory, even while the worker is idle.
        pa.default_memory_pool().release_unused()
        return result

    # Dry-run on the driver to validate the selectors and infer the return type before any task starts.
    result_type = from_arrow_type(extract_elements(pa.array([""])).type)
    # Mark the UDF nondeterministic so the optimizer does not copy it into filters and evaluate it twice.
    return arrow_udf(extract_elements, result_type).asNondeterministic()(html)


def prefilter_by_class(html: Column, css_class: str) -> Column:
    """Null out pages that cannot contain the CSS class, to avoid shuffling and parsing them."""
    has_entity_in_class = html.rlike(
        r"""(?i)class\s*+=\s*+(?:"[^"&]*+|'[^'&]*+|[^\s>&]*+)&"""
    )
    return when(html.contains(css_class) | has_entity_in_class, html)


class _TokenSpans(NamedTuple):
    """Half-open token ranges for elements or whole pages, from the first token to the end of the content."""

    starts: np.ndarray
    ends: np.ndarray

    def contents(self) -> _TokenSpans:
        return _TokenSpans(self.starts + 1, self.ends)


class _TokenizedPages:
    """A batch of pages flattened into one token array. Text and tag tokens alternate within each page."""

    def __init__(self, html: pa.Array):
        delimited = pc.replace_substring_regex(
            _to_valid_utf8(html), _TAG, _TOKEN_DELIMITER + rb"\0" + _TOKEN_DELIMITER
        )
        tokens_by_page = pc.split_pattern(delimited, _TOKEN_DELIMITER)
        page_offsets = tokens_by_page.offsets.to_numpy().astype(np.int64)
        self.roots = _TokenSpans(page_offsets[:-1], page_offsets[1:])
        self.tokens = tokens_by_page.values.view(pa.large_string())
        page_ids, positions = _expand_spans(self.roots)
        is_tag = (positions - page_offsets[page_ids]) % 2 == 1
        self.is_text = ~is_tag & (pc.binary_length(self.tokens).to_numpy() > 0)

        # Tags repeat often, so dictionary-encode them and parse each once. Text tokens map to the empty tag, ID 0.
        encoded_tags = self.tokens.filter(is_tag).dictionary_encode()
        self.tags = ["", *encoded_tags.dictionary.to_pylist()]
        self.tag_at = np.zeros(len(positions), int)
        self.tag_at[is_tag] = encoded_tags.indices.to_numpy() + 1
        names, tag_deltas = zip(*map(_parse_tag, self.tags))
        self.names, depth_deltas = (
            pa.array(names),
            np.array(tag_deltas, np.int8)[self.tag_at],
        )
        self.is_element = pc.not_equal(self.names, "").to_numpy(zero_copy_only=False)[
            self.tag_at
        ] & (depth_deltas >= 0)
        name_ids = self.names.dictionary_encode().indices.to_numpy()[self.tag_at]
        self.ends = _find_element_ends(
            name_ids, depth_deltas, self.roots.ends[page_ids]
        )

    def take(self, spec: str | SelectorSpec | Mapping, spans: _TokenSpans) -> pa.Array:
        """Extract one value per span according to ``spec``."""
        if isinstance(spec, Mapping):
            return pa.StructArray.from_arrays(
                [self.take(subspec, spans) for subspec in spec.values()], list(spec)
            )
        if isinstance(spec, SelectorSpec):
            span_ids, matches = self._select(spec.selector, spans)
            if not spec.first:
                return _group_by_span(
                    span_ids, spans, self.take(spec.take, self._spans(matches))
                )
            span_ids, first_indices = np.unique(span_ids, return_index=True)
            values = self.take(spec.take, self._spans(matches[first_indices]))
            return values.take(
                pc.index_in(np.arange(len(spans.starts)), pa.array(span_ids))
            )
        if spec == TEXT:
            span_ids, positions = _find_marked_positions(spans, self.is_text)
            return pc.binary_join(
                _group_by_span(
                    span_ids, spans, _decode_entities(self._strings(positions))
                ),
                "",
            )
        if spec == INNER_HTML:
            span_ids, positions = _expand_spans(spans.contents())
            return pc.binary_join(
                _group_by_span(span_ids, spans, self._strings(positions)), ""
            )
        if spec == CHILD_TEXTS:
            span_ids, children = self._outermost(
                *_find_marked_positions(
                    spans.contents(), self.is_text | self.is_element
                )
            )
            return _group_by_span(
                span_ids, spans, self.take(TEXT, self._spans(children))
            )
        tag_ids, inverse = np.unique(self.tag_at[spans.starts], return_inverse=True)
        return pa.array(
            [_get_attribute(self.tags[tag_id], spec) for tag_id in tag_ids], pa.string()
        ).take(inverse)

    def _select(
        self, selector: str, spans: _TokenSpans
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the span IDs and token positions of the elements within ``spans`` that match ``selector``."""
        if not selector or _SELECTOR_STEP.sub("", selector):
            raise ValueError(f"unsupported selector: {selector!r}")
        span_ids = np.arange(len(spans.starts))
        matches = None
        for name, conditions in _SELECTOR_STEP.findall(selector):
            if matches is not None:
                span_ids, matches = self._outermost(span_ids, matches)
                spans = self._spans(matches)
            mask = pc.equal(self.names, name.lower()).to_numpy(zero_copy_only=False)
            for condition in _SELECTOR_CONDITION.findall(conditions):
                mask[mask] = [
                    _matches_condition(self.tags[tag_id], *condition)
                    for tag_id in np.flatnonzero(mask).tolist()
                ]
            ancestor_ids, matches = _find_marked_positions(
                spans.contents(), mask[self.tag_at] & self.is_element
            )
            span_ids = span_ids[ancestor_ids]
        return span_ids, matches

    def _outermost(
        self, span_ids: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Drop positions nested inside an earlier element with the same span ID."""
        offsets = span_ids * len(self.tokens)
        max_prior_end = np.maximum.accumulate(
            np.append(0, offsets + self.ends[positions])
        )[:-1]
        is_outermost = offsets + positions >= max_prior_end
        return span_ids[is_outermost], positions[is_outermost]

    def _spans(self, positions: np.ndarray) -> _TokenSpans:
        return _TokenSpans(positions, self.ends[positions])

    def _strings(self, positions: np.ndarray) -> pa.Array:
        return self.tokens.take(positions).cast(pa.string())


def _to_valid_utf8(html: pa.Array) -> pa.Array:
    """Return the pages as valid UTF-8 bytes. Spark allows invalid sequences, so replace them with U+FFFD."""
    pages = html.fill_null("").cast(pa.large_binary())
    try:
        html.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [page.decode(errors="replace").encode() for page in pages.to_pylist()],
            pages.type,
        )
    return pages


def _find_element_ends(
    name_ids: np.ndarray, depth_deltas: np.ndarray, page_ends: np.ndarray
) -> np.ndarray:
    """Return each token's exclusive end position. Elements end at their or a parent's closing tag, or the page end."""
    ends = np.where(depth_deltas > 0, page_ends, np.arange(1, len(name_ids) + 1))
    unpaired = np.flatnonzero(depth_deltas)
    # Match innermost tag pairs in vectorized passes while worthwhile, then use a stack for the rest, e.g. misnested tags.
    while True:
        left, right = unpaired[:-1], unpaired[1:]
        is_pair = (
            (depth_deltas[left] > depth_deltas[right])
            & (name_ids[left] == name_ids[right])
            & (right < page_ends[left])
        )
        pairs = np.flatnonzero(is_pair)
        if 50 * len(pairs) <= len(unpaired):
            break
        ends[left[pairs]] = right[pairs]
        unpaired = np.delete(unpaired, np.append(pairs, pairs + 1))

    page_end = 0
    for position, name_id, delta in zip(
        unpaired.tolist(), name_ids[unpaired].tolist(), depth_deltas[unpaired].tolist()
    ):
        if position >= page_end:
            page_end = page_ends[position]
            stack = []
            open_count = Counter()
        if delta > 0:
            stack.append((name_id, position))
            open_count[name_id] += 1
            continue
        closed_name_id = None
        while open_count[name_id] and closed_name_id != name_id:
            closed_name_id, start = stack.pop()
            open_count[closed_name_id] -= 1
            ends[start] = position
    return ends


def _expand_spans(spans: _TokenSpans) -> tuple[np.ndarray, np.ndarray]:
    """Expand spans into parallel arrays of span IDs and token positions."""
    sizes = spans.ends - spans.starts
    span_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        span_ids,
        np.arange(len(span_ids)) + (spans.ends - np.cumsum(sizes))[span_ids],
    )


def _find_marked_positions(
    spans: _TokenSpans, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the span IDs and positions of the tokens within ``spans`` where ``mask`` is true."""
    positions = np.flatnonzero(mask)
    span_ids, indices = _expand_spans(
        _TokenSpans(
            np.searchsorted(positions, spans.starts),
            np.searchsorted(positions, spans.ends),
        )
    )
    return span_ids, positions[indices]


def _group_by_span(
    span_ids: np.ndarray, spans: _TokenSpans, values: pa.Array
) -> pa.Array:
    """Group values by span ID into one list per span."""
    return pa.ListArray.from_arrays(
        np.searchsorted(span_ids, np.arange(len(spans.starts) + 1)), values
    )


def _decode_entities(texts: pa.Array) -> pa.Array:
    has_entity = pc.match_substring(texts, "&")
    decoded = pa.array(
        [unescape(text) for text in texts.filter(has_entity).to_pylist()], pa.string()
    )
    return pc.replace_with_mask(texts, has_entity, decoded)


def _parse_tag(tag: str) -> tuple[str, int]:
    """Return the tag name and depth delta: 1 for an opening tag, -1 for a closing tag, 0 if self-contained."""
    match = _NAME.match(tag)
    if not match or not tag.endswith(">"):
        return "", 0
    name = match[2].lower()
    if match[1]:
        return name, -1
    # A trailing slash may be part of an unquoted attribute value.
    is_self_closing = tag.endswith("/>") and _ATTRIBUTE.sub("", tag).endswith("/>")
    return name, (
        0 if is_self_closing or name in VOID_TAGS or name in RAW_TEXT_TAGS else 1
    )


def _get_attribute(tag: str, wanted: str) -> str | None:
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(tag):
        if name.lower() == wanted.lower():
            return _ENTITY.sub(
                _decode_attribute_entity, double_quoted or single_quoted or unquoted
            )
    return None


def _decode_attribute_entity(entity: re.Match) -> str:
    """Decode an attribute entity. Unlike in text, skip names followed by alphanumerics or ``=`` to preserve query strings."""
    return (
        entities.html5.get(entity[1], entity[0]) if entity[1] else unescape(entity[0])
    )


def _matches_condition(
    tag: str, css_class: str, attr_name: str, operator: str, expected: str
) -> bool:
    if css_class:
        return (css_class in tag or "&" in tag) and css_class in (
            _get_attribute(tag, "class") or ""
        ).split()
    actual = _get_attribute(tag, attr_name)
    return actual == expected.strip("\"'") if operator else actual is not None
