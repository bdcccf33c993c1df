"""Detection and redaction of passwords, keys and tokens.

Three fixed patterns match well-known formats. In addition, every long run of key characters is a candidate. Each
segment of a candidate that falls within one character class is scanned with a sliding window whose Shannon entropy
is updated incrementally. A segment with a high-entropy window is reported as a secret unless it is allow-listed.
Entropy alone cannot distinguish short or single-case keys from words, so those are checked with ``looks_random``.
"""

import hashlib
import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starmart.llm.batches import add_columns_in_chunks
from starmart.llm.spans import redact
from starmart.llm.spelling import looks_random
from starmart.llm.tables import sanitize_text_column, unique_column_name

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "entropy")
MIN_ASSIGNED_LENGTH = 6

_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_ASSIGNMENT = re.compile(
    rf"""(?:{_SECRET_NAMES})["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_SECRET_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}
_CANDIDATE = re.compile("[A-Za-z0-9+/_-]{16,}={0,2}")
_CONTEXT_LENGTH = 40

_WORDS_AND_PATHS = r"^[/_+-]*+(?:(?:(?:[A-Z]{0,6}[a-z]{2,}+)++|[A-Z]++|[a-z])?[0-9]*+(?:[/_+-]++|=*$))++$"
_SINGLE_CASE_RUN = re.compile("[a-z0-9]{16,}|[A-Z0-9]{16,}")
# Below this window size, many ordinary identifiers have the same entropy as a key.
_MIN_CONCLUSIVE_WINDOW = 20


class CharacterClass(NamedTuple):
    """A regex for segments of one alphabet, its sliding window size and its entropy threshold in bits per character."""

    stretch: re.Pattern
    window: int
    min_entropy: float


# Thresholds for 20-character windows are near the 5th percentile of entropy for random strings over each alphabet.
# Short keys have few windows to be detected in, so thresholds for 16-character windows are near the 0.1th percentile.
CHARACTER_CLASSES = (
    CharacterClass(re.compile("[A-Za-z0-9+/_-]{20,}={0,2}"), 20, 3.75),
    CharacterClass(re.compile("[A-Za-z0-9]{20,}"), 20, 3.75),
    CharacterClass(re.compile("[A-Z0-9]{20,}|[a-z0-9]{20,}"), 20, 3.5),
    CharacterClass(re.compile("[0-9A-Fa-f]{20,}"), 20, 3.0),
    CharacterClass(re.compile("[A-Za-z0-9+/_-]{16,}={0,2}"), 16, 3.15),
    CharacterClass(re.compile("[A-Za-z0-9]{16,}"), 16, 3.15),
    CharacterClass(re.compile("[A-Z0-9]{16,}|[a-z0-9]{16,}"), 16, 2.85),
    CharacterClass(re.compile("[0-9A-Fa-f]{16,}"), 16, 2.4),
)


class AllowList(NamedTuple):
    """Rules that exempt a high-entropy candidate by its format, its preceding context or a known safe value.

    ``markers`` exempt only the segments that contain them, so a key under the path ``/samples/`` is still detected.
    Known values are given as SHA-256 hex digests so that configuration does not have to hold them in plaintext.
    The words-and-paths pattern does not exempt candidates with a random single-case run of 16 or more characters.
    """

    spellings: tuple[str, ...] = (
        r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",  # UUIDs
        _WORDS_AND_PATHS,
        r"^sha(1|256|384|512)-",  # integrity checksums
    )
    markers: tuple[str, ...] = (
        r"(?i)example|sample|dummy|placeholder|changeme|xxxxx",  # documentation placeholders
        r"(?i)abcdefgh|01234567|12345678",  # sequential characters
    )
    contexts: tuple[str, ...] = (
        r"(?i)\b(commit|checksum|sha-?\d+|md5|etag)\W{0,3}$",
        r";base64,$",
    )
    digests: frozenset[str] = frozenset()

    def excuses(self, candidate: str, preceding_text: str) -> bool:
        """Return whether the candidate is allow-listed by its format, its ``preceding_text`` or its digest."""
        return (
            any(_is_spelling_exempt(pattern, candidate) for pattern in self.spellings)
            or any(re.search(pattern, preceding_text) for pattern in self.contexts)
            or hashlib.sha256(candidate.encode()).hexdigest() in self.digests
        )

    def excuses_stretch(self, segment: str) -> bool:
        """Return whether a segment of a candidate is allow-listed on its own, without context."""
        return any(
            re.search(pattern, segment) for pattern in self.markers
        ) or self.excuses(segment, "")


DEFAULT_ALLOW_LIST = AllowList()
_SPANS_TYPE = "array<struct<start: int, end: int, kind: string, value_start: int, entropy: double, base: boolean>>"


class Secret(NamedTuple):
    """A detected span. The secret value begins at ``value_start``, after any assignment prefix like ``password=``."""

    start: int
    end: int
    kind: str
    value_start: int
    entropy: float | None = None
    base: bool = True


def find_secrets(
    docs: DataFrame,
    allow_list: AllowList = DEFAULT_ALLOW_LIST,
    text_column: str = "text",
    output: str = "secrets",
) -> DataFrame:
    """Add or replace the ``output`` column with a sorted array of the secret spans found in each full text.

    Offsets are in code points and ends are exclusive. ``base`` spans are assignments to names such as ``password``,
    cloud access keys and long hex strings; different kinds may overlap, and the allow-list does not apply to them.
    ``entropy`` spans report their maximum window entropy in bits per character, and are dropped if another span
    contains them. Null or empty text yields no spans, duplicate rows get identical results, and empty input yields
    empty output.
    """

    def scan_batch(texts: pa.Array) -> list[list[list[Secret]]]:
        has_candidate = pc.match_substring_regex(
            texts, f"(?i:{_SECRET_NAMES})|{_CANDIDATE.pattern}"
        )
        return [
            [
                scan_text(text, allow_list)
                for text in pc.if_else(has_candidate, texts, "").to_pylist()
            ]
        ]

    return add_columns_in_chunks(
        docs, sanitize_text_column(text_column), scan_batch, f"{output} {_SPANS_TYPE}"
    )


def redact_secrets(
    docs: DataFrame,
    allow_list: AllowList = DEFAULT_ALLOW_LIST,
    text_column: str = "text",
) -> DataFrame:
    """Replace each secret value with ``[SECRET]``, keeping any assignment prefix. Other columns are unchanged."""
    temp_column = unique_column_name(docs, "secrets")
    value_spans = f"transform({temp_column}, span -> named_struct('start', span.value_start, 'end', span.end, 'kind', 'secret'))"
    return redact(
        find_secrets(docs, allow_list, text_column, temp_column),
        value_spans,
        text_column,
    ).drop(temp_column)


def scan_text(text: str, allow_list: AllowList) -> list[Secret]:
    """Return the secret spans in a text, sorted by start offset and then by descending length."""
    selected, max_end = [], 0
    spans = [*_find_base_spans(text), *_find_high_entropy_spans(text, allow_list)]
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.base or span.end > max_end:
            selected.append(span)
        max_end = max(max_end, span.end)
    return selected


def _find_base_spans(text: str) -> Iterator[Secret]:
    for match in _ASSIGNMENT.finditer(text):
        if len(match[1]) >= MIN_ASSIGNED_LENGTH:
            yield Secret(*match.span(), "assign", match.start(1))
    for kind, pattern in _SECRET_PATTERNS.items():
        yield from (
            Secret(*match.span(), kind, match.start())
            for match in pattern.finditer(text)
        )


def _find_high_entropy_spans(text: str, allow_list: AllowList) -> Iterator[Secret]:
    for candidate in _CANDIDATE.finditer(text):
        start, end = candidate.span()
        if not allow_list.excuses(
            candidate[0], text[max(start - _CONTEXT_LENGTH, 0) : start]
        ):
            yield from _find_high_entropy_spans_in_range(text, start, end, allow_list)


def _find_high_entropy_spans_in_range(
    text: str, start: int, end: int, allow_list: AllowList
) -> Iterator[Secret]:
    for pattern, window_size, min_entropy in CHARACTER_CLASSES:
        for segment in pattern.finditer(text, start, end):
            entropy = max(window_entropies(segment[0].encode(), window_size))
            if entropy < min_entropy or allow_list.excuses_stretch(segment[0]):
                continue
            if window_size >= _MIN_CONCLUSIVE_WINDOW or looks_random(
                segment[0].rstrip("=")
            ):
                yield Secret(
                    *segment.span(), "entropy", segment.start(), entropy, base=False
                )
                if segment.span() == (start, end):
                    return


def _is_spelling_exempt(pattern: str, candidate: str) -> bool:
    if not re.search(pattern, candidate):
        return False
    return pattern != _WORDS_AND_PATHS or not any(
        map(looks_random, _SINGLE_CASE_RUN.findall(candidate))
    )


def window_entropies(data: bytes, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy in bits of each sliding window, in O(1) time per window.

    The entropy is ``log2(window_size)`` minus the sum of ``n * log2(n) / window_size`` over the byte counts.
    Each step updates only two of those counts.
    """
    entropy_terms = [
        0.0,
        *(n * math.log2(n) / window_size for n in range(1, window_size + 1)),
    ]
    counts = [0] * 256
    entropy = math.log2(window_size)
    for i, incoming in enumerate(data):
        counts[incoming] += 1
        entropy -= entropy_terms[counts[incoming]] - entropy_terms[counts[incoming] - 1]
        if i >= window_size - 1:
            yield entropy
            outgoing = data[i - window_size + 1]
            entropy += (
                entropy_terms[counts[outgoing]] - entropy_terms[counts[outgoing] - 1]
            )
            counts[outgoing] -= 1
