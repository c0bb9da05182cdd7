"""Detect credentials, including multi-part credentials whose parts look harmless in isolation.

Strong patterns are always reported. Usernames, high-entropy strings and server addresses are weak matches: they are
reported only when a complementary part appears nearby in the same scope, such as a configuration block.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbook.llm.corpus import apply_text_udf

STRONG_KINDS = ("assign", "access", "hex")
MAX_DISTANCE_CHARS = 300

_COMPLEMENTARY_ROLES = {
    "secret": ("identifier", "endpoint"),
    "identifier": ("secret",),
    "endpoint": ("secret",),
}
_STANDALONE_KINDS = (*STRONG_KINDS, "issued", "private_key")
_KINDS = (*_STANDALONE_KINDS, *_COMPLEMENTARY_ROLES)

# A blank line, section header or document separator starts a new scope. PEM block delimiters do not.
_SCOPE_BREAK_PATTERN = re.compile(
    r"\n[ \t\r]*+(?=\n|\[[^\]\n]*+\][ \t\r]*+\n|---(?!--[A-Z]))"
)
_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "linked": pa.bool_()}
)


def _is_high_entropy(match: re.Match) -> bool:
    token = match[0]
    entropy = -sum(
        count / len(token) * math.log2(count / len(token))
        for count in Counter(token).values()
    )
    return entropy >= 3.5 and all(
        re.search(char_class, token) for char_class in ("[0-9]", "[a-z]", "[A-Z]")
    )


class Detector(NamedTuple):
    """A regex, valid in both `re` and RE2, whose `group` captures a credential part if the match passes `plausible`."""

    kind: str
    role: str
    pattern: str
    group: int = 0
    plausible: Callable[[re.Match], bool] = bool


DETECTORS = (
    Detector(
        "assign",
        "secret",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        plausible=lambda match: len(match[1]) >= 6,
    ),
    Detector("access", "identifier", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", "secret", r"[0-9a-f]{24,}"),
    # Documented token prefixes for GitHub, GitLab, Slack, Stripe and Google, followed by the JSON Web Token format.
    Detector(
        "issued",
        "secret",
        r"\b(?:gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[\w-]{20,}",
    ),
    Detector(
        "issued", "secret", r"(?:^|[^\w-])(eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,})", 1
    ),
    Detector(
        "private_key",
        "secret",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:-?[A-Za-z0-9+/=:,\\\s])+-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
    Detector(
        "secret", "secret", r"[A-Za-z0-9+/_-]{20,}={0,2}", plausible=_is_high_entropy
    ),
    Detector(
        "secret",
        "secret",
        rf"""(?:\b|_)(?i:pwd|pass|passphrase|auth|credential){_ASSIGNMENT_PATTERN}([^\s"';,]{{4,}})""",
        1,
    ),
    Detector("secret", "secret", r"://[^\s:/@]*:([^\s/@]{3,})@", 1),
    Detector("identifier", "identifier", r"\bASIA[A-Z0-9]{16}\b"),
    Detector(
        "identifier",
        "identifier",
        rf"(?:\b|_)(?i:user(?:_?name)?|login|uid|(?:client|app|account|tenant|key|user)[_ ]?s?id){_ASSIGNMENT_PATTERN}([\w.@-]+)",
        1,
    ),
    Detector("identifier", "identifier", r"://([^\s:/@]+):[^\s/@]{3,}@", 1),
    Detector("endpoint", "endpoint", r"://[^\s/@]+@([\w.-]+(?::\d+)?)", 1),
    Detector(
        "endpoint",
        "endpoint",
        r"(?:postgres(?:ql)?|mysql|mongodb|redis|amqp|s?ftp|s3)://([\w.-]+(?::\d+)?)",
        1,
    ),
    Detector(
        "endpoint",
        "endpoint",
        r"https?://((?:api|auth|login|oauth|vault)[\w.-]+|[\w.-]+:\d+)",
        1,
    ),
    Detector(
        "endpoint",
        "endpoint",
        rf"(?:\b|_)(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}([\w.:/-]{{3,}})",
        1,
    ),
)


class _CredentialPart(NamedTuple):
    start: int
    rank: int
    end: int
    role: str


def _flag_linked_parts(
    parts: Sequence[_CredentialPart], scope_bounds: Sequence[int], reach: int
) -> Iterator[bool]:
    """Yield whether each part has a non-overlapping complementary part within `reach` characters in the same scope.

    This is an interval semi-join on sorted offsets, so it stays O(n log n) even for texts with many matches.
    """
    starts = {
        role: sorted(part.start for part in parts if part.role in complements)
        for role, complements in _COMPLEMENTARY_ROLES.items()
    }
    ends = {
        role: sorted(part.end for part in parts if part.role in complements)
        for role, complements in _COMPLEMENTARY_ROLES.items()
    }
    for start, _, end, role in parts:
        scope_index = bisect_right(scope_bounds, start)
        window_start = max(start - reach, scope_bounds[scope_index - 1])
        window_end = min(end + reach, scope_bounds[scope_index] - 1)
        has_match_before = bisect_left(ends[role], window_start) < bisect_right(
            ends[role], start
        )
        yield has_match_before or bisect_left(starts[role], end) < bisect_right(
            starts[role], window_end
        )


def _find_spans(text: str, detectors: Sequence[Detector], reach: int) -> list[dict]:
    candidates = {
        _CredentialPart(match.start(group), _KINDS.index(kind), match.end(group), role)
        for kind, role, pattern, group, is_plausible in detectors
        for match in re.finditer(pattern, text, re.ASCII)
        if is_plausible(match)
    }
    # Drop weak matches contained in an earlier match, since they are redundant.
    parts, max_end = [], 0
    for part in sorted(candidates):
        if part.rank < len(_STANDALONE_KINDS) or part.end > max_end:
            parts.append(part)
            max_end = max(max_end, part.end)
    scope_bounds = [
        0,
        *(match.end() for match in _SCOPE_BREAK_PATTERN.finditer(text)),
        len(text) + 1,
    ]
    return [
        {
            "kind": _KINDS[part.rank],
            "start": part.start,
            "end": part.end,
            "linked": is_linked,
        }
        for part, is_linked in zip(
            parts, _flag_linked_parts(parts, scope_bounds, reach)
        )
        if is_linked or part.rank < len(_STANDALONE_KINDS)
    ]


def _scan_batch(reach: int, texts: pa.Array) -> pa.Array:
    """Prefilter the texts in one fast RE2 pass, then locate spans in the matching texts with `re`."""
    combined_pattern = "|".join(f"(?:{detector.pattern})" for detector in DETECTORS)
    candidate_rows = np.flatnonzero(pc.match_substring_regex(texts, combined_pattern))
    candidate_texts = texts.take(candidate_rows)
    spans = [[]] * len(texts)
    hits_by_detector = [
        pc.match_substring_regex(candidate_texts, detector.pattern).to_pylist()
        for detector in DETECTORS
    ]
    for row, text, *hits in zip(
        candidate_rows, candidate_texts.to_pylist(), *hits_by_detector
    ):
        spans[row] = _find_spans(
            text, [detector for detector, hit in zip(DETECTORS, hits) if hit], reach
        )
    return pa.array(spans, pa.list_(_SPAN_TYPE))


def _mask_spans(text: str, spans: Sequence[dict]) -> str:
    segments, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            segments += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*segments, text[cursor:]])


def _redact_batch(reach: int, texts: pa.Array) -> pa.Array:
    """Return each text with its secrets masked, or null if it has none."""
    texts_with_spans = zip(texts, _scan_batch(reach, texts).to_pylist())
    return pa.array(
        [
            _mask_spans(text.as_py(), spans) if spans else None
            for text, spans in texts_with_spans
        ],
        pa.string(),
    )


def find_secrets(docs: DataFrame, reach: int = MAX_DISTANCE_CHARS) -> DataFrame:
    """Detect secrets and return each row's `doc_id` and `spans` (`kind`, `start`, `end`, `linked`).

    Offsets are zero-based code points with an exclusive end. Spans are sorted by start, then kind. The strong kinds are
    `assign` (a password or token assigned a value of six or more characters), `access` (a cloud access key id) and `hex`
    (24 or more hex digits). `issued` tokens, identified by prefix, and `private_key` blocks are also always reported.
    The weak kinds are `secret`, `identifier` and `endpoint`. A span is `linked` if a complementary part appears within
    `reach` characters in the same scope: secrets pair with identifiers or endpoints, and vice versa.

    Rows are scanned independently and in full, without a shuffle, so duplicate rows and null ids are preserved.
    Null or empty texts have no spans. Other columns are ignored, and empty input returns no rows.
    """
    spans = apply_text_udf(
        partial(_scan_batch, reach),
        "array<struct<kind: string, start: int, end: int, linked: boolean>>",
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_secrets(docs: DataFrame, reach: int = MAX_DISTANCE_CHARS) -> DataFrame:
    """Replace each span that `find_secrets` detects in `text` with a `[KIND]` placeholder, preserving other columns.

    Overlapping spans are merged and use the first span's kind. Null texts and texts without spans are unchanged.
    """
    return docs.withColumn(
        "text",
        F.coalesce(apply_text_udf(partial(_redact_batch, reach), "string"), "text"),
    )
