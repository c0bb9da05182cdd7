"""Test high-confidence patterns against plain regexes, and low-confidence linking against examples and brute force.

All credentials in this module are fake.
"""

import hashlib
import random
import re
from collections import Counter

from marketbook.llm import queries
from marketbook.llm.secrets import find_secrets, redact_secrets
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    write_documents,
    make_documents_df,
    collect_id_text_pairs,
)

HIGH_ENTROPY_STRING = "q8Zr2LmX0vTk5NwPy7Hs3GdJ"
ACCESS_KEY = "AKIA" + "TEST" * 4
ISSUED_TOKEN = "ghp_" + "Test" * 9
PRIVATE_KEY = f"-----BEGIN TEST PRIVATE KEY-----\n{HIGH_ENTROPY_STRING}\n{HIGH_ENTROPY_STRING}==\n-----END TEST PRIVATE KEY-----"

HIGH_CONFIDENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}

LINKING_CASES = {
    f"the build id is {HIGH_ENTROPY_STRING}": [],
    "user: robin\nhost: db.example.com": [],
    f"{ACCESS_KEY} {HIGH_ENTROPY_STRING}": [
        ("access", ACCESS_KEY, True),
        ("secret", HIGH_ENTROPY_STRING, True),
    ],
    f"{ACCESS_KEY}\n\n{HIGH_ENTROPY_STRING}": [("access", ACCESS_KEY, False)],
    f"{ACCESS_KEY}\n[other]\n{HIGH_ENTROPY_STRING}": [("access", ACCESS_KEY, False)],
    f"user=robin{' ' * (300 - len('pwd='))}pwd=hunter2": [
        ("identifier", "robin", True),
        ("secret", "hunter2", True),
    ],
    f"user=robin{' ' * (301 - len('pwd='))}pwd=hunter2": [],
    f"client_id: {HIGH_ENTROPY_STRING}": [],
    f"Use {ISSUED_TOKEN}.": [("issued", ISSUED_TOKEN, False)],
    f"login: robin\n{PRIVATE_KEY}\n": [
        ("identifier", "robin", True),
        ("private_key", PRIVATE_KEY, True),
    ],
    "é😀 DB_HOST=db.example.com\nPassword = 'opensesame'": [
        ("endpoint", "db.example.com", True),
        ("assign", "Password = 'opensesame", True),
    ],
    "postgres://robin:hunter2@db.example.com:5432/shop": [
        ("identifier", "robin", True),
        ("secret", "hunter2", True),
        ("endpoint", "db.example.com:5432", True),
    ],
}


def find_high_confidence_spans(text: str) -> list[str]:
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            HIGH_CONFIDENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


def test_linking_matches_brute_force(spark):
    parts = [
        ("user=", "robin", "identifier"),
        ("pwd=", "hunter2", "secret"),
        ("host=", "db.example.com", "endpoint"),
    ]
    parts += [("", ACCESS_KEY, "access"), ("", HIGH_ENTROPY_STRING, "secret")]
    separators = {
        " ": 0,
        ";\n": 0,
        " " * 25: 0,
        " " * 36: 0,
        "\n\n": 1,
        "\n[next]\n": 1,
        "\n---\n": 1,
    }

    def generate_case(rng: random.Random) -> tuple[str, list[tuple]]:
        text, scope, candidates, spans = "", 0, [], []
        for (prefix, value, kind), separator in zip(
            rng.choices(parts, k=8), rng.choices(list(separators), k=8)
        ):
            candidates.append(
                (kind, len(text + prefix), len(text + prefix + value), scope)
            )
            text, scope = (
                text + prefix + value + separator,
                scope + separators[separator],
            )
        for kind, start, end, scope in candidates:
            neighbors = [
                other
                for other in candidates
                if other[3] == scope and max(other[1] - end, start - other[2]) <= 40
            ]
            linked = any(
                (other[0] == "secret") != (kind == "secret") for other in neighbors
            )
            spans += [(kind, start, end, linked)] * (linked or kind == "access")
        return text, spans

    texts, expected = zip(*(generate_case(random.Random(seed)) for seed in range(500)))
    rows = sorted(
        find_secrets(make_documents_df(spark, enumerate(texts)), reach=40).collect()
    )
    assert tuple(list(map(tuple, row.spans)) for row in rows) == expected


def test_low_confidence_spans_are_reported_only_when_linked(spark):
    texts = list(LINKING_CASES)
    for row in find_secrets(make_documents_df(spark, enumerate(texts))).collect():
        text = texts[row.doc_id]
        assert [
            (span.kind, text[span.start : span.end], span.linked) for span in row.spans
        ] == LINKING_CASES[text]


def test_high_confidence_spans_match_reference_regexes(spark, tmp_path, sample_texts):
    parts = ["token", "API_KEY", "ſecret", "toKen", "passwd", *"=: \"'\né😀"]
    parts += ["AKIA", "0123456789AB", "abcdef012345", "x"]
    texts = [
        "".join(random.Random(seed).choices(parts, k=150)) for seed in range(2000)
    ] + list(sample_texts.values())
    texts += [
        "user=a pwd=abcd " * 30_000,
        "0" * 200_000,
        "://" * 50_000,
        "eyJ-" * 50_000,
        PRIVATE_KEY[:40] * 9000,
    ]
    rows = queries.secret_scan(
        spark, write_documents(tmp_path, enumerate(texts))
    ).collect()
    assert len(rows) == len(texts) and all(
        sum(row[f"n_{kind}"] for row in rows) > 50 for kind in HIGH_CONFIDENCE_PATTERNS
    )
    for row in rows:
        expected = find_high_confidence_spans(texts[row.doc_id])
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span.startswith(tuple(HIGH_CONFIDENCE_PATTERNS))
        ] == expected
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind in HIGH_CONFIDENCE_PATTERNS
        )


def test_edge_case_rows_have_no_spans(odd_docs, no_docs):
    rows = find_secrets(odd_docs).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert (
        all(row.spans == [] for row in rows) and find_secrets(no_docs).collect() == []
    )


def test_redaction_masks_all_spans_and_preserves_other_rows(spark, no_docs):
    raw_row = (
        20,
        f"é😀 token = {'ab12' * 8}, user: robin\n\nuser: kim\n\n{PRIVATE_KEY}",
    )
    redacted_row = (
        20,
        "é😀 [ASSIGN], user: [IDENTIFIER]\n\nuser: kim\n\n[PRIVATE_KEY]",
    )
    assert collect_id_text_pairs(
        redact_secrets(make_documents_df(spark, [*EDGE_CASE_ROWS, raw_row]))
    ) == sorted([*EDGE_CASE_ROWS, redacted_row], key=repr)
    assert collect_id_text_pairs(redact_secrets(no_docs)) == []
