"""Detect credentials using regex patterns and sliding-window Shannon entropy.

Three patterns match well-known secret formats. In addition, every long run of key-like characters is a candidate, and
is reported if any window in it has nearly the entropy of a random string from its character class. Sliding windows
detect a key even when a long, low-entropy prefix would lower the overall entropy. The scan requires no shuffle.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tickweave.llm.frames import text_or_empty, with_struct_fields
from tickweave.llm.words import make_text_udf

# Well-known secret formats: a regex, and the minimum length of its last capture group for a match to count.
KNOWN_SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

_CANDIDATE_CHARACTER = "[A-Za-z0-9+/_=-]"

# In a 20-character window, code identifiers have nearly the entropy of keys. Keys have more transitions that are rare
# in words: only one or two lowercase letters after an uppercase letter or digit, a digit before a letter, or an
# uppercase letter that does not start a word.
_CHARACTER_TRANSITION = (
    r"(?<=[A-Z\d+])[a-z]{1,2}(?![a-z])|\d(?=[A-Za-z])|(?<=[a-z\d])[A-Z](?![a-z])"
)
_SHORT_KEY_PATTERN = rf"^(?=.*[a-z])(?=.*[A-Z])(?>.*?(?:{_CHARACTER_TRANSITION})){{4}}"

# Number of characters before a candidate that are passed to the allowlist.
_CONTEXT_CHARACTERS = 24


@dataclass(frozen=True)
class CharacterClass:
    """Detection rule for one alphabet: ``window`` consecutive characters must reach ``min_bits`` per character.

    A string must also match ``mixture``, which distinguishes keys from words, numbers and code identifiers. Strings
    longer than ``max_length`` are left to a class with a wider window.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    mixture: str
    max_length: float = math.inf


# Ordered from smallest to largest alphabet. About 99% of random strings reach these entropy thresholds.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "[0-9A-Fa-f]", 20, 2.85, r"\d[A-Fa-f]{1,8}\d"),
    CharacterClass("entropy_base36", "[0-9A-Z]", 20, 3.35, r"\d[A-Z]{1,12}\d"),
    CharacterClass("entropy_base36", "[0-9a-z]", 20, 3.35, r"\d[a-z]{1,4}\d"),
    CharacterClass(
        "entropy_base64",
        _CANDIDATE_CHARACTER,
        20,
        3.6,
        _SHORT_KEY_PATTERN,
        max_length=23,
    ),
    CharacterClass(
        "entropy_base64",
        _CANDIDATE_CHARACTER,
        24,
        3.85,
        r"([A-Z\d+][a-z]{1,2}(?![a-z]).{0,24}?){3}",
    ),
)


@dataclass(frozen=True)
class AllowList:
    """Rules that suppress false positives: candidates that look random but are harmless.

    A candidate is allowed if it is in ``values``, contains a match for one of the ``patterns``, or immediately
    follows a match for one of the ``prefixes``. Patterns and prefixes are case-insensitive.
    """

    values: frozenset[str] = frozenset()
    # Placeholders, sequential characters, UUIDs and integrity hashes.
    patterns: Sequence[str] = (
        r"example|placeholder|changeme|dummy|x{6}",
        r"abcdefgh|01234567|12345678",
        r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
        r"^sha(1|256|384|512)-",
    )
    # Embedded files, checksums, commit hashes and public keys.
    prefixes: Sequence[str] = (
        r";base64,",
        r"\b(commit|checksum|md5|sha-?\d+)\W{1,3}",
        r"\bssh-(rsa|ed25519) ",
    )

    def allows(self, candidate: str, preceding_text: str) -> bool:
        return (
            candidate in self.values
            or any(
                re.search(pattern, candidate, re.IGNORECASE)
                for pattern in self.patterns
            )
            or any(
                re.search(rf"(?:{prefix})\Z", preceding_text, re.IGNORECASE)
                for prefix in self.prefixes
            )
        )


def find_secrets(
    docs_df: DataFrame,
    allowed: AllowList = AllowList(),
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
) -> DataFrame:
    """Add a ``secrets`` column with the (kind, start, end) of each finding in ``text``.

    Offsets are in code points, with an exclusive end. Findings are sorted by start, then by kind in the order defined
    in this module. Matches of ``KNOWN_SECRET_PATTERNS`` are always reported. The entropy scan adds spans that those
    matches do not fully cover and that ``allowed`` does not suppress.

    Null or empty text produces an empty list. Each row is scanned independently and in full, regardless of its length
    or other columns. Empty input returns no rows, and an existing ``secrets`` column is replaced.
    """
    candidate_pattern = f"{_CANDIDATE_CHARACTER}{{{min(char_class.window for char_class in char_classes)},}}"
    prefilter_pattern = "|".join(
        [candidate_pattern, *(pattern for pattern, _ in KNOWN_SECRET_PATTERNS.values())]
    )
    result_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    )

    def detect_secrets(texts: pa.Array) -> pa.Array:
        findings = [[] for _ in range(len(texts))]
        for row_idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter_pattern)
        ).to_pylist():
            findings[row_idx] = _scan_text(
                texts[row_idx].as_py(), candidate_pattern, allowed, char_classes
            )
        return pa.array(findings, result_type)

    scan_udf = make_text_udf(
        detect_secrets, "array<struct<kind: string, start: long, end: long>>"
    )
    return with_struct_fields(
        docs_df, struct(scan_udf(text_or_empty()).alias("secrets"))
    )


def window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield the entropy of each sliding window in bits per character. Each step updates only two counts."""
    entropy_terms = [
        count * math.log2(count) if count else 0.0 for count in range(window_size + 1)
    ]
    counts = Counter(text[:window_size])
    total = sum(entropy_terms[count] for count in counts.values())
    if len(text) >= window_size:
        yield math.log2(window_size) - total / window_size
    for outgoing, incoming in zip(text, text[window_size:]):
        for char, delta in ((outgoing, -1), (incoming, 1)):
            total += entropy_terms[counts[char] + delta] - entropy_terms[counts[char]]
            counts[char] += delta
        yield math.log2(window_size) - total / window_size


def _scan_text(
    text: str,
    candidate_pattern: str,
    allowed: AllowList,
    char_classes: Sequence[CharacterClass],
) -> list[tuple]:
    findings = [
        (kind, *match.span())
        for kind, (pattern, min_length) in KNOWN_SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    covered_mask = bytearray(len(text))
    for _, start, end in findings:
        covered_mask[start:end] = b"\x01" * (end - start)
    for match in re.finditer(candidate_pattern, text):
        if not allowed.allows(
            match[0], text[max(match.start() - _CONTEXT_CHARACTERS, 0) : match.start()]
        ):
            spans_longest_first = sorted(
                _find_high_entropy_spans(match, char_classes),
                key=lambda span: span[1] - span[2],
            )
            for kind, start, end in spans_longest_first:
                if covered_mask.find(0, start, end) >= 0:
                    findings.append((kind, start, end))
                    covered_mask[start:end] = b"\x01" * (end - start)
    return sorted(findings, key=lambda finding: finding[1])


def _find_high_entropy_spans(
    candidate: re.Match, char_classes: Sequence[CharacterClass]
) -> Iterator[tuple[str, int, int]]:
    for char_class in char_classes:
        for match in re.compile(
            f"{char_class.alphabet}{{{char_class.window},}}"
        ).finditer(candidate.string, *candidate.span()):
            entropies = window_entropies(match[0], char_class.window)
            is_key_like = len(match[0]) <= char_class.max_length and re.search(
                char_class.mixture, match[0]
            )
            if is_key_like and any(
                entropy >= char_class.min_bits for entropy in entropies
            ):
                yield char_class.kind, *match.span()
