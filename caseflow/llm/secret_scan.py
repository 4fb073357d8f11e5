"""Detect credentials in text using regex patterns and Shannon entropy."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, concat_ws, struct, transform

from caseflow.llm.documents import make_text_udf, text_or_empty, with_struct_fields

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


@dataclass(frozen=True)
class PatternRule:
    """Regex rule that reports capture ``group`` of each match if it has at least ``min_length`` characters.

    Matches are leftmost and non-overlapping. The pattern must be valid in both Python and RE2. With
    ``whole_match``, a finding spans the entire match and the group is only used for the length check.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(self.group)
            if end - start >= self.min_length:
                yield match.span() if self.whole_match else (start, end)


@dataclass(frozen=True)
class EntropyRule:
    """Rule that flags any ``window`` consecutive ``characters`` with at least ``min_bits`` of entropy per character."""

    kind: str
    characters: str
    window: int
    min_bits: float

    @property
    def pattern(self) -> str:
        return f"[{self.characters}]{{{self.window},}}"

    def find(self, candidate: str) -> Iterator[tuple[int, int]]:
        """Yield the merged spans covered by high-entropy windows."""
        for match in re.finditer(self.pattern, candidate):
            spans: list[list[int]] = []
            for start, entropy in enumerate(
                sliding_entropy(match[0], self.window), match.start()
            ):
                if entropy < self.min_bits - 1e-9:
                    continue
                if not spans or start > spans[-1][1]:
                    spans.append([start, start])
                spans[-1][1] = start + self.window
            yield from map(tuple, spans)


# Credential assignments, cloud access key ids, and long hexadecimal strings.
PATTERN_RULES = (
    PatternRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    PatternRule("access", "AKIA[A-Z0-9]{16,}"),
    PatternRule("hex", "[0-9a-f]{24,}"),
)

# Each threshold is about two standard deviations below the entropy of a random window over that alphabet.
ENTROPY_RULES = (
    EntropyRule("entropy_hex", "0-9A-Fa-f", 20, 3.0),
    EntropyRule("entropy_base36", "0-9A-Z", 20, 3.5),
    EntropyRule("entropy_base64", r"0-9A-Za-z+/_\-", 24, 4.0),
)

# Common high-entropy false positives: numbers, UUIDs, words and identifiers, paths, and placeholders.
ALLOW_LIST = (
    r"^[0-9-]+$",
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^[A-Z]?[a-z/_-]+$",
    r"^[A-Z/_-]+$",
    r"^[a-z]*([A-Z][a-z]{2,})+$",
    r"^[a-z0-9]{0,12}([/_-][a-z0-9]{0,12}){2,}$",
    r"(?i)example|placeholder|abcdefgh|01234567",
)


def sliding_entropy(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each sliding window of ``window`` characters.

    For character counts c, the entropy is log2(window) - sum(c * log2(c)) / window. Each step changes only two terms
    of the sum, so it is updated incrementally.
    """
    terms = [0.0] + [count * math.log2(count) for count in range(1, window + 1)]
    counts: Counter[str] = Counter()
    total = 0.0
    for index, new_char in enumerate(text):
        if index >= window:
            old_char = text[index - window]
            counts[old_char] -= 1
            total -= terms[counts[old_char] + 1] - terms[counts[old_char]]
        total += terms[counts[new_char] + 1] - terms[counts[new_char]]
        counts[new_char] += 1
        if index >= window - 1:
            yield math.log2(window) - total / window


def find_secrets(
    docs: DataFrame,
    pattern_rules: Sequence[PatternRule] = PATTERN_RULES,
    entropy_rules: Sequence[EntropyRule] = ENTROPY_RULES,
    allow_list: Sequence[str] = ALLOW_LIST,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``secrets`` column with each finding's ``kind``, ``start`` and exclusive ``end`` (0-based code points).

    Findings are sorted by start offset, then by rule order; findings of different kinds may overlap. Candidates for
    the entropy check are runs of characters from any of the ``entropy_rules``. Candidates containing a match for an
    ``allow_list`` pattern are skipped; findings from ``pattern_rules`` are never suppressed.

    Null or empty text has no findings. Rows are scanned independently, so duplicate rows get the same result, empty
    input produces empty output, and no shuffle is needed.
    """
    if not entropy_rules:
        raise ValueError("At least one alphabet is needed")
    kinds = [rule.kind for rule in (*pattern_rules, *entropy_rules)]
    characters = "".join(rule.characters for rule in entropy_rules)
    candidate_re = re.compile(
        f"[{characters}]{{{min(rule.window for rule in entropy_rules)},}}"
    )
    allow_patterns = [re.compile(pattern) for pattern in allow_list]

    def find_entropy_spans(text: str) -> Iterator[tuple[int, int, int]]:
        for candidate in candidate_re.finditer(text):
            if not any(pattern.search(candidate[0]) for pattern in allow_patterns):
                for rule_idx, rule in enumerate(entropy_rules, len(pattern_rules)):
                    for start, end in rule.find(candidate[0]):
                        yield candidate.start() + start, rule_idx, candidate.start() + end

    def scan_batch(texts: pa.Array) -> pa.Array:
        findings: list[list[tuple]] = [[] for _ in range(len(texts))]
        for rule_idx, rule in enumerate(pattern_rules):
            for row, text in _iter_matching_texts(rule.pattern, texts):
                findings[row] += [
                    (start, rule_idx, end) for start, end in rule.find(text)
                ]
        for row, text in _iter_matching_texts(candidate_re.pattern, texts):
            findings[row] += find_entropy_spans(text)
        return pa.array(
            [
                [
                    (kinds[rule_idx], start, end)
                    for start, rule_idx, end in sorted(spans)
                ]
                for spans in findings
            ],
            _SPANS_ARROW_TYPE,
        )

    secrets = make_text_udf(scan_batch, "array<struct<kind:string,start:int,end:int>>")(
        text_or_empty(text_col)
    )
    return with_struct_fields(docs, struct(secrets.alias("secrets")))


def format_spans(spans: Column) -> Column:
    """Format findings as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def _iter_matching_texts(pattern: str, texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Return ``(row index, text)`` for texts matching ``pattern``. RE2 prefilters much faster than Python's ``re``."""
    rows = np.flatnonzero(
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    )
    return zip(rows.tolist(), texts.take(rows).to_pylist())
