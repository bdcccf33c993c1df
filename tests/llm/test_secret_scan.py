"""Tests for secret detection and redaction. All credentials are fake."""

import base64
import hashlib
import math
import random
import string
from collections import Counter

import pytest

from starmart.llm.secret_scan import (
    AllowList,
    find_secrets,
    redact_secrets,
    scan_text,
    window_entropies,
)
from tests.llm.brute_force import SECRET_RULES, find_rule_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    in_order,
    prose,
    with_conflicting_columns,
)

FAKE_SECRET_KEY = "q7Zp2LmX9vB4nR8sT1wY6cKd"


def test_sliding_window_entropy_matches_brute_force():
    characters = bytes(random.Random(1).choices(b"aaaabbc0123XYZ", k=3000))
    window_counts = (
        Counter(characters[start : start + 20]).values()
        for start in range(len(characters) - 19)
    )
    expected = [
        -sum(n / 20 * math.log2(n / 20) for n in counts) for counts in window_counts
    ]
    assert list(window_entropies(characters, 20)) == pytest.approx(expected)


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(2)
    parts = [
        *"=: \"'😀\n",
        "token",
        "API_KEY=",
        "PassWd",
        "ſecret=",
        "toKen=",
        "AKIA",
        "ABCD1234",
        "deadbeef0123",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randint(1, 20))) for _ in range(4000)),
    ]
    for row in in_order(find_secrets(documents(spark, texts))):
        base_spans = sorted(
            (span.kind, span.start, span.end) for span in row.secrets if span.base
        )
        assert base_spans == sorted(find_rule_spans(row.text, SECRET_RULES))


@pytest.mark.parametrize(
    "spell",
    [base64.b64encode, base64.urlsafe_b64encode, base64.b32encode, base64.b16encode],
)
def test_detects_random_keys_in_each_encoding(spell):
    rng = random.Random(3)
    keys = [spell(rng.randbytes(25)).decode() for _ in range(300)]
    assert sum(
        bool(scan_text(f"use {key} here", AllowList())) for key in keys
    ) >= 0.97 * len(keys)


@pytest.mark.parametrize("length", [16, 19, 20, 24])
@pytest.mark.parametrize(
    ("alphabet", "min_recall"),
    [
        (string.ascii_letters + string.digits, 0.99),
        ("0123456789ABCDEF", 0.99),
        (string.ascii_lowercase, 0.9),
        (string.ascii_uppercase, 0.9),
    ],
)
def test_detects_short_and_single_case_keys(alphabet, min_recall, length):
    rng = random.Random(4)
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(2000)]
    assert sum(
        bool(scan_text(f"use {key} here", AllowList())) for key in keys
    ) >= min_recall * len(keys)


def test_redacts_short_and_single_case_keys_but_not_long_words(spark):
    # These keys are fake.
    keys = [FAKE_SECRET_KEY[:16], "xkqvzjwhtbmfpdgu", "QZHXVKWJTBMRFPDGYLCS"]
    words = "internationalization MISUNDERSTANDINGS Geschwindigkeitsbegrenzung getElementsByName 4081726354918273"
    rows = in_order(
        redact_secrets(documents(spark, [*(f"use {key} here" for key in keys), words]))
    )
    assert [row.text for row in rows] == [*["use [SECRET] here"] * 3, words]


def test_sliding_window_detects_key_in_low_entropy_string():
    (span,) = scan_text(
        "a" * 300 + FAKE_SECRET_KEY + "a" * 300, AllowList(spellings=())
    )[:1]
    assert (span.kind, span.start, span.end) == ("entropy", 0, 624) and span.entropy > 4


@pytest.mark.parametrize(
    "text",
    [
        "3f2b8c1e-9d4a-4e7b-a6c5-0b1d2e8f7a94",
        "QuickBrownFoxJumpsOverTheLazyDog",
        "XMLHttpRequestUploadProgressEvent2",
        "src/main/java/org/quickly/JumpingBox_v2",
        "MAX_QUEUED_JOBS_PER_WORKING_THREAD",
        "the-quick-brown-fox-jumps-2024",
        "abcdefghijklmnopqrstuvwxyz0123456789",
        f"sha384-{FAKE_SECRET_KEY}",
        f"data:image/png;base64,{FAKE_SECRET_KEY}",
        "commit 9F86D081884C7D659A2FEAA0C55AD015",
        f"{FAKE_SECRET_KEY}EXAMPLE",
        prose(1, 2000).replace(" ", "", 500),
    ],
)
def test_allow_list_suppresses_false_positives(text):
    assert scan_text(text, AllowList()) == []


@pytest.mark.parametrize(
    "around", ["https://hooks.test/samples/{}/send", "example_app-{}", "{}/12345678"]
)
def test_detects_key_adjacent_to_allow_listed_word(around):
    text = around.format(FAKE_SECRET_KEY)
    assert [text[span.start : span.end] for span in scan_text(text, AllowList())] == [
        FAKE_SECRET_KEY
    ]


def test_allow_listed_digest_suppresses_entropy_spans_but_not_base_spans():
    allow_list = AllowList(
        digests=frozenset({hashlib.sha256(FAKE_SECRET_KEY.encode()).hexdigest()})
    )
    assert scan_text(FAKE_SECRET_KEY, AllowList()) and not scan_text(
        FAKE_SECRET_KEY, allow_list
    )
    assert [
        span.kind for span in scan_text(f"token: {FAKE_SECRET_KEY}", allow_list)
    ] == ["assign"]


def test_redaction_preserves_key_names_other_columns_and_clean_texts(spark):
    texts = [
        f'😀 token = "{"ab12" * 8}" and {FAKE_SECRET_KEY}.',
        f"{FAKE_SECRET_KEY} " * 20_000,
        "token" + " " * 10**6,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "secrets", "_secrets", "hidden"
    )
    rows = in_order(redact_secrets(docs_df))
    assert [row.text for row in rows] == [
        '😀 token = "[SECRET]" and [SECRET].',
        "[SECRET] " * 20_000,
        *texts[2:],
    ]
    assert rows[0].__fields__ == docs_df.columns and rows[0].secrets == "mine"
    assert (
        find_secrets(docs_df).columns.count("secrets") == 1
        and redact_secrets(documents(spark, [])).isEmpty()
    )
