"""Detect credentials using regex patterns and assignments to sensitive variable names."""

import math
import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.assignments import parse_assignments
from shopsignal.llm.batches import map_texts
from shopsignal.llm.documents import text_or_empty
from shopsignal.llm.spans import (
    SpanPattern,
    find_spans,
    sort_spans,
    replace_spans,
    span,
)

# Secrets that are detected by pattern matching alone.
SECRET_PATTERNS = (
    SpanPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9+/_.=-]++""",
        lambda match: match.rlike(r"""^[^:=]++[:=][\x20"']*+.{6}"""),
    ),
    SpanPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SpanPattern("hex", r"[0-9a-f]{24,}"),
)

# Confidence that a snake_case name holds a secret. The first matching pattern takes precedence.
SENSITIVE_NAMES = (
    (r"(^|_)(public|pub|primary|foreign|sort|cache|partition)_key", 0.0),
    (
        r"_(id|name|file|path|dir|url|uri|type|field|label|prompt|hint|length|len|size|count|env|regex|format)s?$",
        0.0,
    ),
    (
        r"pass(word|wd|phrase)|secret(?!ar)|(api|private|access|signing|encryption|master)_?key",
        1.0,
    ),
    (r"token(?!i[sz])|credential|(^|_)(pass|pwd|bearer|authorization)(_|$)", 0.9),
    (r"(^|_)(key|auth|salt|signature|cookie|dsn)(_|$)", 0.6),
)
# Placeholder values: variable references, templates and instructional text.
_PLACEHOLDER = re.compile(
    r"\$\w+|.*(\$\{|\{\{|%\().*|[<\[{].*[>\]}]|(your|my|example|sample|dummy|insert|enter)[ _-].*"
    r"|change_?me|placeholder|redacted|undefined|required|optional|pass(word|wd)|secret|string",
    re.IGNORECASE | re.DOTALL,
)
# When unquoted, these are more likely to be prose or identifiers than literal values.
_WORD_OR_VARIABLE = re.compile(r"[^\W\d]+([.-][^\W\d]+)*[.!?:]*")
# Entropy at which a value gets its name's full score. Character counts above 2 to this power have no effect.
_FULL_SCORE_ENTROPY_BITS = 64

_LITERAL_LIST_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "target": pa.string(),
            "score": pa.float64(),
        }
    )
)


class _ValueStats(NamedTuple):
    """Character frequencies of a constant, and whether any of its literals is a ``plausible`` secret."""

    characters: Counter[str]
    plausible: bool


def scan_secrets(documents: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Detect and redact the secrets in each document.

    In addition to matching ``SECRET_PATTERNS``, texts are lexed into names and the constants assigned to them. A
    literal gets the highest score of any name that its value flows into, so ``a = "x9T..."`` is detected when
    followed by ``db_password = a + b``. Only texts that may contain an assignment are sent to Python for this step.

    Adds ``literals`` (``start``, ``end``, ``target`` and ``score`` of those scoring at least ``min_score``),
    ``spans`` (pattern matches and those literals, sorted by offset) and ``redacted_text``. Null or empty text has
    no spans and is unchanged. Rows are processed independently, so ids and duplicate rows have no effect. Column
    name collisions and empty tables follow the package-wide conventions.
    """
    text = text_or_empty()
    literals = map_texts(
        lambda texts: pa.array(
            [find_secret_literals(doc, min_score) for doc in texts.to_pylist()],
            _LITERAL_LIST_TYPE,
        ),
        _LITERAL_LIST_TYPE,
        F.when(text.rlike("[=:<#]"), text),
    )
    literal_spans = F.transform(
        "literals", lambda x: span("literal", x["start"], x["end"], "[SECRET]")
    )
    scanned_df = documents.withColumn("literals", literals)
    scanned_df = scanned_df.withColumn(
        "spans", sort_spans(find_spans(text, SECRET_PATTERNS), literal_spans)
    )
    return scanned_df.withColumn(
        "redacted_text", replace_spans(F.col("text"), F.col("spans"))
    )


def find_secret_literals(
    text: str, min_score: float
) -> list[tuple[int, int, str, float]]:
    """Return ``(start, end, target, score)`` for each literal whose value flows into a sensitive name."""
    assignments = parse_assignments(text)
    value_stats: list[_ValueStats] = []
    for assignment in assignments:
        literal_stats = (
            _literal_stats(text[start:end], assignment.quoted)
            for start, end in assignment.spans
        )
        value_stats.append(
            _merge_stats(
                [*literal_stats, *(value_stats[dep] for dep in assignment.uses)]
            )
        )
    scored_targets = [
        (_score_secret(assignment.name, stats), assignment.name)
        for assignment, stats in zip(assignments, value_stats, strict=True)
    ]
    for i in reversed(range(len(assignments))):
        for dep in assignments[i].uses:
            scored_targets[dep] = max(scored_targets[dep], scored_targets[i])
    return [
        (start, end, target, score)
        for assignment, (score, target) in zip(assignments, scored_targets, strict=True)
        if score >= min_score
        for start, end in assignment.spans
    ]


def _literal_stats(literal: str, quoted: bool) -> _ValueStats:
    is_value = quoted or not _WORD_OR_VARIABLE.fullmatch(literal)
    return _ValueStats(
        Counter(literal), is_value and not _PLACEHOLDER.fullmatch(literal)
    )


def _merge_stats(parts: Sequence[_ValueStats]) -> _ValueStats:
    if len(parts) == 1:
        return parts[0]
    char_counts: Counter[str] = Counter()
    for part in parts:
        char_counts.update(part.characters)
    capped_counts = Counter(
        {
            char: min(count, 1 << _FULL_SCORE_ENTROPY_BITS)
            for char, count in char_counts.items()
        }
    )
    return _ValueStats(capped_counts, any(part.plausible for part in parts))


def _score_secret(name: str, stats: _ValueStats) -> float:
    """Return a score in [0, 1]: the name's sensitivity times an entropy factor from 0.5 (0 bits) to 1 (64 bits).

    Values shorter than six characters, or masked with a single repeated character, score 0.
    """
    if not stats.plausible or len(stats.characters) < 2:
        return 0.0
    name = re.sub(r"(?<=[a-z0-9])(?=[A-Z])|[.-]", "_", name).lower()
    sensitivity = next(
        (weight for pattern, weight in SENSITIVE_NAMES if re.search(pattern, name)), 0.0
    )
    if not sensitivity or (length := stats.characters.total()) < 6:
        return 0.0
    entropy_bits = sum(
        count * math.log2(length / count) for count in stats.characters.values()
    )
    return sensitivity * (1 + min(entropy_bits / _FULL_SCORE_ENTROPY_BITS, 1)) / 2
