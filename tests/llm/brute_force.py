"""Brute-force reference implementations of the corpus operators."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
from xxhash import xxh64_intdigest

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _extract_digits(match: re.Match) -> list[int]:
    return [int(char) for char in match[0] if char in "0123456789"]


def _is_valid_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


def _is_valid_ip_address(match: re.Match) -> bool:
    return all(
        len(octet.lstrip("0")) < 4 and int(octet.lstrip("0") or 0) <= 255
        for octet in match[0].split(".")
    )


PERSONAL_DATA_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", _is_valid_ip_address),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def find_rule_spans(text: str | None, rules: dict) -> list[tuple[str, int, int]]:
    """Return (rule name, start, end) for each valid match, sorted by start offset and then by rule order."""
    spans = [
        (rule_name, *match.span())
        for rule_name, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def summarize_spans(text: str | None, rules: dict) -> tuple:
    """Return the match count for each rule, followed by a SHA-256 digest of the spans."""
    spans = find_rule_spans(text, rules)
    serialized = ",".join(
        f"{rule_name}:{start}:{end}" for rule_name, start, end in spans
    )
    return (
        *(sum(span[0] == rule_name for span in spans) for rule_name in rules),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def compute_quality_metrics(text: str | None) -> tuple:
    """Return counts of words, word characters, symbols, duplicate lines and words in repeated 5-grams, plus a failure flag."""
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def fingerprint(text: str | None) -> int:
    """Return the unsigned SimHash of the text's four-word shingles."""
    words = WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def hamming_adjacency_matrix(
    fingerprints: list[int], max_distance: int = 4
) -> np.ndarray:
    """Return the adjacency matrix of unsigned fingerprints within Hamming distance ``max_distance``."""
    hashes = np.array(fingerprints, np.uint64)
    return np.stack(
        [np.bitwise_count(hashes ^ row_hash) <= max_distance for row_hash in hashes]
    )


def cosine_adjacency_matrix(
    vectors: list, labels: list, min_cosine: float = 0.93
) -> np.ndarray:
    """Return the adjacency matrix of same-label vectors with cosine similarity >= ``min_cosine``, without self-loops."""
    adjacency = np.zeros((len(vectors), len(vectors)), bool)
    groups: dict[tuple, list[int]] = {}
    for row, (vector, label) in enumerate(zip(vectors, labels, strict=True)):
        if (
            label is not None
            and vector
            and None not in vector
            and any(vector)
            and all(map(math.isfinite, vector))
        ):
            groups.setdefault((label, len(vector)), []).append(row)
    for rows in groups.values():
        matrix = np.array([vectors[row] for row in rows])
        norms = np.linalg.norm(matrix, axis=1)
        adjacency[np.ix_(rows, rows)] = (
            matrix @ matrix.T / np.outer(norms, norms) >= min_cosine
        )
    np.fill_diagonal(adjacency, False)
    return adjacency


def label_connected_components(ids: list[int], adjacency: np.ndarray) -> list[int]:
    """Label each row with the minimum id in its connected component, using breadth-first search."""
    component_ids: dict[int, int] = {}
    for start in sorted(range(len(ids)), key=ids.__getitem__):
        if start not in component_ids:
            component_ids[start], queue = ids[start], [start]
            for row in queue:
                unvisited = [
                    neighbor
                    for neighbor in np.flatnonzero(adjacency[row]).tolist()
                    if neighbor not in component_ids
                ]
                component_ids.update(dict.fromkeys(unvisited, ids[start]))
                queue += unvisited
    return [component_ids[row] for row in range(len(ids))]
