"""Secret detection and redaction using regex patterns and data-flow analysis of literals.

Data-flow analysis finds secrets that have no recognizable format. In `a = "x7..."` followed by
`db_pass = a`, constant propagation tracks the literal through the assignments, and it is scored by
the variable names it reaches. No shuffle is required.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidwright.llm.assignments import Assignment, find_assignments
from bidwright.llm.runtime import Columns, unique_column_name, with_text_columns

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "literal")

_KEYWORD_PATTERN = "password|passwd|secret|token|api_?key"
# Maps each kind to (regex, minimum secret length). The secret is the last capture group.
_PATTERNS = {
    "assign": (
        re.compile(
            rf"""({_KEYWORD_PATTERN})["']? *[:=] *["']?([a-z0-9+/_.=-]+)""", re.I | re.A
        ),
        6,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}

# Confidence that a variable whose name contains the keyword holds a secret.
_KEYWORD_SENSITIVITY = {
    **dict.fromkeys(
        ("password", "passwd", "passphrase", "passcode", "pwd", "secret"), 1.0
    ),
    **dict.fromkeys(
        ("apikey", "accesskey", "privatekey", "secretkey", "signingkey"), 1.0
    ),
    **dict.fromkeys(
        ("authorization", "bearer", "credential", "credentials", "token"), 0.9
    ),
    **dict.fromkeys(("auth", "pass"), 0.8),
    **dict.fromkeys(("key", "salt"), 0.55),
}
# Name suffixes that indicate metadata about a secret rather than the secret itself.
_METADATA_WORDS = {
    *(
        "count",
        "dir",
        "endpoint",
        "env",
        "field",
        "file",
        "format",
        "hint",
        "label",
        "length",
    ),
    *("name", "path", "pattern", "policy", "prompt", "size", "type", "uri", "url"),
}
_PLACEHOLDER_PATTERN = re.compile(
    r"none|null|true|false|undefined|required|optional|changeme|example|placeholder|"
    r"your[\w -]*|x+|\*+|<.*>|\[.*\]|\{.*\}|%\(?\w+\)?s?%?",
    re.IGNORECASE,
)
_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z]+(?:[._][A-Za-z]+)+|[a-z]+(?:[A-Z][a-z]+)+")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_CHARACTER_CLASSES = tuple(
    map(re.compile, ("[a-z]", "[A-Z]", "[0-9]", r"[^A-Za-z0-9\s]"))
)
_MIN_SECRET_LENGTH = 6

# Any text with a finding matches one of these prefilters, so other texts can skip the full scan.
_PATTERN_PREFILTER = rf"(?i:{_KEYWORD_PATTERN})[\"']? *[:=]|AKIA|[0-9a-f]{{24}}"
_ASSIGNMENT_PREFILTER = (
    rf"(?i:{'|'.join(_KEYWORD_SENSITIVITY)})[\w.\"'\]-]*[ \t]*[:=>+]"
)

_FINDINGS_SCHEMA = (
    "array<struct<kind string, start bigint, end bigint, value_start bigint, name string, "
    "score double>>"
)


class Finding(NamedTuple):
    """A match span in code points, end exclusive. The secret runs from `value_start` to `end`."""

    kind: str
    start: int
    end: int
    value_start: int
    name: str | None = None
    score: float = 1.0


@dataclass(frozen=True)
class _Constant:
    """Summary statistics used to score a constant. The string itself is never built, because
    concatenation can double its length with every assignment."""

    length: int = 0
    n_spaces: int = 0
    classes: int = 0

    @classmethod
    def of(cls, literal: str, is_quoted: bool) -> "_Constant":
        if (
            _PLACEHOLDER_PATTERN.fullmatch(literal)
            or not is_quoted
            and _IDENTIFIER_PATTERN.fullmatch(literal)
        ):
            return cls()
        class_flags = (bool(pattern.search(literal)) for pattern in _CHARACTER_CLASSES)
        return cls(
            len(literal),
            literal.count(" "),
            sum(bit << i for i, bit in enumerate(class_flags)),
        )

    def __add__(self, other: "_Constant") -> "_Constant":
        length = self.length + other.length
        n_spaces = self.n_spaces + other.n_spaces
        return _Constant(
            min(length, 1 << 30), min(n_spaces, 1 << 30), self.classes | other.classes
        )

    def plausibility(self) -> float:
        """Score the value from 0 (too short or prose-like) to 1 (long, mixed character classes)."""
        if self.length < _MIN_SECRET_LENGTH or self.n_spaces > 3:
            return 0.0
        points = (
            4
            + 2 * self.classes.bit_count()
            + 2 * (self.length >= 16)
            - 2 * self.n_spaces
        )
        return min(points, 10) / 10


def scan_text(text: str, min_score: float = 0.5) -> list[Finding]:
    """Return all findings, sorted by start offset and then in `KINDS` order."""
    findings = [*_scan_patterns(text), *_scan_literals(text, min_score)]
    return sorted(
        findings,
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


def with_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add a `secrets` column listing every `Finding` in `text`. Null and empty texts have none.

    All rows, including duplicates, and other columns are preserved. An existing `secrets` column
    is replaced.
    """

    def scan(texts: pa.Array) -> Columns:
        findings_by_row = {
            row: findings for row, _, findings in _scan_batch(texts, min_score)
        }
        return [[findings_by_row.get(row, ()) for row in range(len(texts))]]

    return with_text_columns(docs, scan, f"secrets {_FINDINGS_SCHEMA}")


def redact_secrets(
    docs: DataFrame, mask: str = "[REDACTED]", min_score: float = 0.5
) -> DataFrame:
    """Replace every secret in `text` with `mask`, merging overlapping secrets into one mask.

    Texts without secrets, including nulls, are unchanged. All rows and other columns are preserved.
    """

    def redact(texts: pa.Array) -> Columns:
        redacted_texts = [None] * len(texts)
        for row, text, findings in _scan_batch(texts, min_score):
            segments, cursor = [], 0
            for start, end in sorted(
                (finding.value_start, finding.end) for finding in findings
            ):
                segments += [text[cursor:start], mask] * (start >= cursor)
                cursor = max(cursor, end)
            redacted_texts[row] = "".join(segments) + text[cursor:]
        return [redacted_texts]

    redacted_col = unique_column_name(docs, "redacted")
    redacted_df = with_text_columns(docs, redact, f"{redacted_col} string")
    return redacted_df.withColumn("text", F.coalesce(redacted_col, "text")).drop(
        redacted_col
    )


def _scan_batch(
    texts: pa.Array, min_score: float
) -> Iterator[tuple[int, str, list[Finding]]]:
    is_candidate = pc.match_substring_regex(
        texts, f"{_PATTERN_PREFILTER}|{_ASSIGNMENT_PREFILTER}"
    )
    for row in pc.indices_nonzero(is_candidate).to_pylist():
        text = texts[row].as_py()
        if findings := scan_text(text, min_score):
            yield row, text, findings


def _scan_patterns(text: str) -> Iterator[Finding]:
    for kind, (pattern, min_length) in _PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[pattern.groups]) >= min_length:
                yield Finding(kind, *match.span(), match.start(pattern.groups))


def _scan_literals(text: str, min_score: float) -> Iterator[Finding]:
    """Propagate constants forward through assignments, then scores back to the source literals."""
    values: dict[Assignment, _Constant] = {}
    scores: dict[Assignment, tuple[float, str]] = {}
    for assignment in find_assignments(text):
        parts = [
            _Constant.of(text[start:end], assignment.is_quoted)
            for start, end in assignment.literals
        ]
        parts += [values[source] for source in assignment.sources]
        values[assignment] = value = sum(parts, _Constant())
        scores[assignment] = (
            _score_name_sensitivity(assignment.name) * value.plausibility(),
            assignment.name,
        )
    for assignment in reversed(values):
        score, name = scores[assignment]
        if score and score >= min_score:
            for source in assignment.sources:
                scores[source] = max(scores[source], (score, name))
            for start, end in assignment.literals:
                yield Finding("literal", start, end, start, name, score)


@lru_cache(maxsize=4096)
def _score_name_sensitivity(name: str) -> float:
    words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
    if not words or words[-1] in _METADATA_WORDS or "public" in words:
        return 0.0
    words += map("".join, list(pairwise(words)))
    return max(_KEYWORD_SENSITIVITY.get(word, 0.0) for word in words)
