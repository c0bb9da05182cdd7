"""Test line quality rules on examples, and check metrics and filtering against a pure Python reference."""

import random
import re
from collections import Counter
from itertools import pairwise

from marketbook.llm import queries
from marketbook.llm.__main__ import main
from marketbook.llm.quality import BOILERPLATE, LINE_RULES, NAVIGATION, clean_lines
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    write_documents,
    make_documents_df,
    generate_text,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BAD_LINES = {
    "punctuation": "a heading without an end",
    "symbols": "so ### very *** cheap $$$ today.",
    "shouting": "BUY THIS GREAT THING NOW.",
    "navigation": "Start » World news » Sport.",
    "boilerplate": "This site uses cookies.",
    "stutter": "buy buy buy buy buy now now now now please.",
    "repeated": generate_text(1, 5),
}


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 20 or 100 * n_repeated_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def is_low_quality_line(line: str) -> bool:
    words = re.findall(WORD_PATTERN, line)
    n_symbols, n_upper, n_lower = (
        len(re.findall(pattern, line)) for pattern in ("[#*$%&|<>]", "[A-Z]", "[a-z]")
    )
    n_separators = len(re.findall(r"\s[|>»›·•/](\s|$)", line))
    n_adjacent_repeats = sum(left == right for left, right in pairwise(words))
    return bool(words) and any(
        [
            not re.search(r"""[.!?…]["'”’»)\]]*(\s|$)|[。！？।؟]""", line),
            n_symbols >= 3 and n_symbols > 0.1 * len("".join(words)),
            n_upper >= 10 and n_upper > 0.6 * (n_upper + n_lower),
            n_separators >= 2 and len(words) - n_separators <= 4 * (n_separators + 1),
            len(words) <= 4
            and re.sub(r"(?a)^\W+|\W+$", "", line.lower()) in NAVIGATION,
            len(words) <= 30 and any(phrase in line.lower() for phrase in BOILERPLATE),
            n_adjacent_repeats >= 3 and n_adjacent_repeats > len(words) / 2,
        ]
    )


def verdict(text: str) -> tuple[str, bool]:
    lines = text.split("\n")
    deduplicated_lines = [
        line
        for i, line in enumerate(lines)
        if not line.strip() or line not in lines[:i]
    ]
    clean_text = "\n".join(
        line for line in deduplicated_lines if not is_low_quality_line(line)
    )
    (_, n_chars, *_, base_failed), n_clean_chars = counts(text), counts(clean_text)[1]
    return clean_text, not base_failed and (n_chars - n_clean_chars) / n_chars <= 0.4


def test_clean_text_and_kept_flag_match_reference(spark, sample_texts):
    lines = [
        *BAD_LINES.values(),
        "",
        "Read more...",
        *(generate_text(seed, seed) for seed in range(3, 12)),
    ]
    texts = [
        "\n".join(random.Random(seed).choices(lines, k=9)) for seed in range(500)
    ] + list(sample_texts.values())
    rows = sorted(clean_lines(make_documents_df(spark, enumerate(texts))).collect())
    assert [(row.clean_text, row.kept) for row in rows] == list(map(verdict, texts))
    assert (
        min(Counter(row.kept for row in rows[:500] if not row.base_failed).values())
        > 50
    )


def test_each_rule_removes_only_its_matching_line(spark):
    valid_text = f"{generate_text(1, 5)}\n\n{generate_text(2, 40)}"
    rows = clean_lines(
        make_documents_df(
            spark, enumerate(f"{valid_text}\n{BAD_LINES[rule]}" for rule in LINE_RULES)
        )
    ).collect()
    for row in rows:
        assert row.clean_text == valid_text and row.kept
        assert [rule for rule in LINE_RULES if row[f"n_{rule}_lines"]] == [
            LINE_RULES[row.doc_id]
        ]


def test_rejects_document_when_over_40_percent_is_removed(spark):
    valid_text = " ".join(f"w{i:04d}." for i in range(20))
    rows = clean_lines(
        make_documents_df(
            spark, [(size, f"{valid_text}\n{'x' * size}") for size in (80, 81)]
        )
    ).collect()
    assert {row.doc_id: (row.base_failed, row.kept) for row in rows} == {
        80: (False, True),
        81: (False, False),
    }


def test_edge_case_metrics_match_reference(spark):
    ngram = "a b c d e f g h"
    rows = [
        *EDGE_CASE_ROWS,
        (20, ngram),
        (21, ngram),
        (22, f"{ngram}\n{ngram}\r\n \n \n{ngram}"),
    ]
    rows += [(23, "ha " * 9 + "é\x0b<b>")]
    actual = clean_lines(make_documents_df(spark, rows)).collect()
    assert Counter(tuple(row[:7]) for row in actual) == Counter(
        (doc_id, *counts(text)) for doc_id, text in rows
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_sample_metrics_match_reference_and_filter_agrees_with_labels(
    spark, sample_dir, sample_texts, sample_labels
):
    rows = queries.quality_rules(spark, sample_dir).collect()
    assert sorted(tuple(row[:7]) for row in rows) == sorted(
        (doc_id, *counts(text)) for doc_id, text in sample_texts.items()
    )
    eval_rows = [
        row for row in rows if row.doc_id in sample_labels and row.n_words >= 20
    ]
    confusion_matrix = Counter(
        (sample_labels[row.doc_id]["quality"], row.kept) for row in eval_rows
    )
    assert (
        confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 5 * confusion_matrix[0, True]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert clean_lines(no_docs).collect() == []


def test_cli_writes_result(spark, tmp_path):
    main(
        [
            "quality_rules",
            write_documents(tmp_path, [(1, generate_text(1, 30)), (2, "Short.")]),
            str(tmp_path / "result"),
        ]
    )
    assert dict(
        spark.read.parquet(str(tmp_path / "result")).select("doc_id", "kept").collect()
    ) == {1: True, 2: False}
