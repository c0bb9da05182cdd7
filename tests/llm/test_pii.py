"""Tests for high-confidence PII spans against reference regexes, and for the boosted trees on held-out sentences.

All PII in this module is synthetic.
"""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from marketbook.llm import boosting, pii_examples, queries
from marketbook.llm.pii import (
    EXAMPLE_SCHEMA,
    PiiModel,
    default_pii_model,
    find_pii,
    fit_pii_model,
)
from marketbook.llm.pii_candidates import KINDS, generate_candidates, features
from marketbook.models.store import load_parameters, save_parameters
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    write_documents,
    make_documents_df,
    has_python_operator,
)

REDACTIONS = {
    "😀 Mail jo@example.com or +1 (555) 555-0100.": "😀 Mail [EMAIL] or [PHONE].",
    "﻿From 192.0.2.1@example.org﻿!": "﻿From [EMAIL]﻿!",
    "Please call 4155550123 after six.": "Please call [PHONE] after six.",
    "We sent order 4155550123 after six.": "We sent order 4155550123 after six.",
    "Robin, born 1984-03-12, moved away.": "Robin, born [BIRTH_DATE], moved away.",
    "The bridge opened on 1984-03-12.": "The bridge opened on 1984-03-12.",
    "Try robin [at] example [dot] org instead.": "Try [EMAIL] instead.",
    "The form shows 219-45-6789 twice.": "The form shows [SSN] twice.",
    "Pay DE89 3704 0044 0532 0130 00 soon.": "Pay [IBAN] soon.",
    "They meet at 42 Maple Street on Fridays.": "They meet at [ADDRESS] on Fridays.",
    "Born on March 12, 1984 in a village.": "Born on [BIRTH_DATE] in a village.",
    "It falls under section 123-45-6789.": "It falls under section 123-45-6789.",
}

# Sentences written independently of the library's seed examples, with PII marked by angle brackets.
ANNOTATED_TEXTS = {
    "name": """Yesterday <Maria Okonkwo> resigned from the board. | The award went to <James T. Holloway> last year.
        | Please forward this to Mrs. <Brandvold> by noon. | <Tendai Marufu>, 41, runs a bakery.
        | Kind regards, <Ilse Vogt> | The patient <Radomir Kesh> was discharged. | We thank <Sophie de Lorme> for this.
        | Professor <Peter O'Hallon> disagrees. | Dr <Nkem Adeyra> signed the form. | Then <Bao Trinh> scored twice.""",
    "birth_date": """The applicant (born <July 4th, 1976>) is eligible. | Birth date <03/11/1992> | d.o.b. <1961-02-28>
        | He was born in Leeds on <9 January 1958>. | Her birthday: <Sept. 30, 2001>""",
    "passport": """Passport number <X4820193> was reported lost. | Bring passport <C01X00T47> along.
        | He holds a French passport, no. <18AB47201>. | PASSPORT: <533380006> | My new passport (<PA7654321>).""",
    "phone": """Ring <(212) 555-0147> after dinner. | My cell is <646.555.0199>. | Fax <030 1234 5678>
        | Questions? <800-555-0133> | You may telephone us on <01632 960123>.""",
    "ssn": """Employee SSN <512 44 8307> | Her social security card reads <401338256>. | On file: <078-05-1120>
        | The taxpayer id is <223-71-9044>, I think. | Social Security No. <345-67-8123>""",
    "address": """Send it to <1180 Birchwood Avenue>, flat 2. | She moved to <7 Old Mill Lane> in May.
        | Returns: <950 Harbor View Drive> | Our home is <23 Larkspur Way>. | Police went to <310 Canal St> at dawn.""",
    "iban": """Wire it to <GB82 WEST 1234 5698 7654 32> today. | IBAN:<NL91ABNA0417164300>
        | Refunds go to <DE89370400440532013000>.""",
    "email": """Reach me via <kim (at) example (dot) net>. | Mail <lee at example dot com> for a copy.
        | <pat.doe[at]example[dot]org> is the maintainer.""",
    "ip": "Blocked <2001:db8:85a3::8a2e:370:7334> again. | Login from <2001:db8::ff00:42>",
}
NON_PII_TEXT = """Read our Privacy Policy and the Terms Of Use. | New York is larger than San Jose.
    | The Middle Ages ended.
    | Contact Customer Support for help. | She studied at George Mason University. | Model AB1234567 is sold out.
    | The treaty was signed on March 12, 1984. | Machine Learning changes little. | Flight 212-555-0147 is late."""


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits(value)))
    )
    return 13 <= len(digits(value)) <= 19 and luhn_sum % 10 == 0


HIGH_CONFIDENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


@pytest.fixture(scope="module")
def model(spark):
    return default_pii_model(spark)


def test_trees_learn_feature_interaction_and_sql_margins_match_numpy(spark):
    feature_matrix = np.random.default_rng(0).integers(0, 10, (600, 3)).astype(float)
    labels = (feature_matrix[:, 0] > 3) ^ (feature_matrix[:, 2] > 6)
    trees = boosting.fit_trees(feature_matrix[:400], labels[:400])
    expected = boosting.predict_margins(trees, feature_matrix[400:])
    assert ((expected > 0) == labels[400:]).all()
    features_df = spark.createDataFrame(
        [(row,) for row in feature_matrix[400:].tolist()], "numbers array<double>"
    )
    margins = features_df.selectExpr(boosting.margin_sql(trees, "numbers")).collect()
    assert [row[0] for row in margins] == pytest.approx(expected)


def test_reloaded_model_redacts_by_format_and_context(spark, model, tmp_path):
    texts = list(REDACTIONS)
    save_parameters(spark, str(tmp_path), "pii", model._asdict())
    rows = find_pii(
        make_documents_df(spark, enumerate(texts)),
        PiiModel(**load_parameters(spark, str(tmp_path), "pii")),
    ).collect()
    assert {texts[row.doc_id]: row.redacted for row in rows} == REDACTIONS


def test_high_precision_and_recall_on_unseen_examples(spark, model):
    examples = pii_examples.generate_seed_examples(seed=1)
    rows = find_pii(
        make_documents_df(spark, enumerate(example["text"] for example in examples)),
        model,
    ).collect()
    predicted_spans = {
        (row.doc_id, *span[:3])
        for row in rows
        for span in row.spans
        if not span.certain
    }
    high_confidence_spans = {
        (row.doc_id, *span[:3]) for row in rows for span in row.spans if span.certain
    }
    labeled_spans = {
        (doc_id, *span.values())
        for doc_id, example in enumerate(examples)
        for span in example["spans"]
    }
    assert len(predicted_spans & labeled_spans) > 0.95 * max(
        len(predicted_spans), len(labeled_spans - high_confidence_spans)
    )


def test_detects_each_pii_kind_in_independently_written_sentences(spark, model):
    cases = [
        (kind, text.strip())
        for kind, texts in {**ANNOTATED_TEXTS, None: NON_PII_TEXT}.items()
        for text in texts.split("|")
    ]
    rows = sorted(
        find_pii(
            make_documents_df(
                spark, enumerate(re.sub("[<>]", "", text) for _, text in cases)
            ),
            model,
        ).collect()
    )
    true_positives = Counter(
        kind
        for (kind, text), row in zip(cases, rows)
        if kind
        and (kind, text.index("<"), text.index(">") - 1)
        in [span[:3] for span in row.spans]
    )
    recall = {
        kind: true_positives[kind] / (texts.count("|") + 1)
        for kind, texts in ANNOTATED_TEXTS.items()
    }
    assert min(recall.values()) >= 0.6 and sum(recall.values()) >= 0.85 * len(
        recall
    ), recall
    assert [
        row.redacted for (kind, _), row in zip(cases, rows) if row.spans and not kind
    ] == []


def test_overlap_resolution_matches_brute_force(spark, model):
    sentences = [
        example["text"] for example in pii_examples.generate_seed_examples(seed=2)[::20]
    ]
    sentences += ["Call +1 415-555-0123 now.", "Dear Anna Maria Vogt,", *REDACTIONS] * 5
    docs = make_documents_df(
        spark,
        [
            (seed, " ".join(random.Random(seed).sample(sentences, 8)))
            for seed in range(150)
        ],
    )
    candidate_features_expr = f"transform({generate_candidates()}, span -> (span AS span, {features('span')} AS numbers))"
    spans_by_doc = dict(find_pii(docs, model).select("doc_id", "spans").collect())
    nested_count = 0
    for doc_id, candidates in docs.selectExpr(
        "doc_id", candidate_features_expr
    ).collect():
        margins = boosting.predict_margins(
            model.trees, np.array([feature_vector for _, feature_vector in candidates])
        )
        probabilities = boosting.sigmoid(model.slope * margins + model.offset)
        accepted_spans = sorted(
            (span.start, -span.end, not span.certain, span.kind)
            for (span, _), probability in zip(candidates, probabilities)
            if span.certain or probability >= model.thresholds[span.kind]
        )
        expected = [
            (KINDS[kind], start, -negated_end)
            for i, (start, negated_end, is_uncertain, kind) in enumerate(accepted_spans)
            if not is_uncertain
            or all(previous[1] > negated_end for previous in accepted_spans[:i])
        ]
        assert [span[:3] for span in spans_by_doc[doc_id]] == expected
        nested_count += len(accepted_spans) - len(expected)
    assert nested_count > 5


def test_fit_raises_without_candidates(spark):
    with pytest.raises(ValueError, match="no candidate"):
        fit_pii_model(spark.createDataFrame([(None, None), ("", [])], EXAMPLE_SCHEMA))


def test_high_confidence_spans_match_reference_regexes(spark, tmp_path, sample_texts):
    parts = [
        *"@@...  -+(_aé😀\n\x01",
        "1",
        "25",
        "256",
        "0007",
        "1.2.",
        "4242",
        "4242424242424242",
        "b.c",
        "+49 30 ",
    ]
    texts = [
        "".join(random.Random(seed).choices(parts, k=40)) for seed in range(2000)
    ] + list(sample_texts.values())
    result = queries.pii_scan(spark, write_documents(tmp_path, enumerate(texts)))
    rows = result.collect()
    assert len(rows) == len(texts) and all(
        sum(row[f"n_{kind}"] for row in rows) > 30 for kind in HIGH_CONFIDENCE_PATTERNS
    )
    for row in rows:
        expected = [
            f"{kind}:{match.start()}:{match.end()}"
            for kind, (pattern, is_valid) in HIGH_CONFIDENCE_PATTERNS.items()
            for match in re.finditer(pattern, texts[row.doc_id])
            if is_valid(match[0])
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [span for span in row.spans.split(",") if span in expected] == expected
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind in HIGH_CONFIDENCE_PATTERNS
        )
        assert row.doc_id < 2000 or row.spans == ",".join(expected)
    assert not has_python_operator(result)


def test_keeps_edge_case_rows_and_scans_long_runs_without_truncation(
    spark, model, no_docs
):
    stress_cases = {
        "7" * 200_000: "7" * 200_000,
        "a@b" + ".c" * 100_000: "[EMAIL]",
        "é a@b.c " * 20_000: "é [EMAIL] " * 20_000,
    }
    rows = (
        find_pii(
            make_documents_df(spark, [*EDGE_CASE_ROWS, *enumerate(stress_cases, 20)]),
            model,
        )
        .select("doc_id", "redacted")
        .collect()
    )
    assert Counter(map(tuple, rows)) == Counter(
        [*EDGE_CASE_ROWS, *enumerate(stress_cases.values(), 20)]
    )
    assert find_pii(no_docs, model).collect() == []
