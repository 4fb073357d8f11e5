import math
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from caseflow.llm.secret_scan import find_secrets, sliding_entropy
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_document_rows,
    documents,
    make_edge_case_rows,
    prose,
)
from tests.support import rows

# Fake credentials, for testing only.
HEX_SECRET = "9f2c4e71b08d3a65c1e7f04b92d8"
AWS_ACCESS_KEY = "AKIA" + "Q7ZX2M9KD4TB6WRH"
HIGH_ENTROPY_SECRET = "q8Zr+T1vLx0Kd/W5mYc7HbN2sJ4gFe9A"

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]


def collect_findings(spark, records, **options) -> dict:
    scanned = rows(
        find_secrets(documents(spark, records), **options).select("text", "secrets")
    )
    return {
        text: [(span["kind"], text[span["start"] : span["end"]]) for span in spans]
        for text, spans in scanned
    }


def reference_findings(text):
    matches = [
        (match.start(1), rank, kind, match[1])
        for rank, (kind, pattern, min_length) in enumerate(REFERENCE_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [(kind, value) for *_, kind, value in sorted(matches)]


@given(st.text("abcdef", max_size=40), st.integers(1, 8))
def test_sliding_entropy_matches_brute_force(text, width):
    window_counts = [
        Counter(text[start : start + width]) for start in range(len(text) - width + 1)
    ]
    expected = [
        -sum(n / width * math.log2(n / width) for n in counts.values())
        for counts in window_counts
    ]
    assert list(sliding_entropy(text, width)) == pytest.approx(expected, abs=1e-9)


def test_pattern_findings_match_reference_regexes(spark):
    texts = [
        f'\U0001f600é API_KEY\' : "{HEX_SECRET}" and Token={AWS_ACCESS_KEY}',
        "password=12345 passwd: 123456 token=token =abcdefgh toKen=abcdefgh ſecret=abcdefgh",
        f"{HEX_SECRET[:23]} {HEX_SECRET[:24]} {AWS_ACCESS_KEY[:19]} x{AWS_ACCESS_KEY}Z",
        f"{prose('long', 30_000)} secret = {HEX_SECRET}",
    ]
    for text, findings in collect_findings(
        spark, make_document_rows(texts) + make_edge_case_rows()
    ).items():
        assert [
            span for span in findings if not span[0].startswith("entropy")
        ] == reference_findings(text)
    assert [kind for kind, _ in reference_findings(texts[0])] == [
        "assign",
        "hex",
        "assign",
        "access",
    ]


def test_entropy_scan_detects_secrets_and_allow_list_suppresses_false_positives(spark):
    benign_texts = [
        "123e4567-e89b-12d3-a456-426614174000",
        "theQuickBrownFoxJumpsOverLazyDogs",
        "abcdefghijklmnopqrstuvwxyzABCDEF",
        "https://example.com/blog/2021/why-quick-fixes-jump-v5/page-37",
        "a" * 12 + "Z" * 40,
        prose("clean", 2000),
    ]
    findings = collect_findings(
        spark,
        make_document_rows(
            [f"é {HIGH_ENTROPY_SECRET}.", HEX_SECRET.upper(), *benign_texts]
        ),
    )
    assert findings[f"é {HIGH_ENTROPY_SECRET}."] == [
        ("entropy_base64", HIGH_ENTROPY_SECRET)
    ]
    assert ("entropy_hex", HEX_SECRET.upper()) in findings[HEX_SECRET.upper()]
    assert [findings[text] for text in benign_texts] == [[]] * len(benign_texts)


def test_allow_list_does_not_suppress_pattern_matches(spark):
    assert collect_findings(
        spark, make_document_rows([HEX_SECRET]), allow_list=["^9f2c"]
    ) == {HEX_SECRET: [("hex", HEX_SECRET)]}


def test_empty_input_returns_no_rows(spark):
    result = find_secrets(documents(spark, []))
    assert rows(result) == []
    assert_extra_columns_preserved(result, "secrets")
