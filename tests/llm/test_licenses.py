"""Tests for the license classifier on held-out text."""

import math
import re
from collections import Counter

import pytest

from marketbook.llm import license_texts, queries
from marketbook.llm.licenses import (
    default_license_model,
    fit_license_model,
    select_key_phrases,
    find_license_paragraphs,
    has_cue_or_phrase,
    scan_licenses,
)
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    has_python_operator,
)

HELD_OUT_NOTICES = {
    "Our tool is open source and comes with the MIT licence, so enjoy it.": "mit",
    "# Permission is hereby granted, free of charge, to any person obtaining\n# a copy of this software and associated"
    ' documentation files (the\n# "Software"), to deal in the Software without restriction.': "mit",
    'LICENSED UNDER THE APACHE LICENSE, VERSION 2.0 (THE "LICENSE");': "apache",
    "Everything here falls under the GNU Lesser General Public License v2.1.": "lgpl",
    "We chose the GNU General Public License for the server.": "gpl",
    "The service code: GNU Affero General Public License.": "agpl",
    "Photo by a reader, CC BY-SA 2.0, cropped.": "cc-by-sa",
    "Figures may be reused (CC-BY-NC-ND).": "cc-by-nc",
    "© 2031 Example Press. All Rights Reserved.": "proprietary",
    "Licensed under the Frobnicator Community License, Version 7.": "unknown",
    "He finally got his license after studying at MIT.": "unknown",
    "Mozilla Public License Version 2.0\n\nIt may be combined with the GNU Affero General Public License.": "mpl",
    "Children have rights too.": "none",
    "The weather was fine.": "none",
}

COPYRIGHT_NOTICE = "Copyright (c) 2031 Example Ltd. All rights reserved."
HEADERS = {
    "Licensed under the Apache License, Version 2.0 or the MIT License, at your option.": [
        "apache",
        "mit",
    ],
    "The client uses the MIT License and the server the GNU General Public License.": [
        "gpl",
        "mit",
    ],
    f"{COPYRIGHT_NOTICE}\nUse of this source code is governed by a BSD-style license.": [
        "bsd"
    ],
    f"{COPYRIGHT_NOTICE}\n{COPYRIGHT_NOTICE}\n{COPYRIGHT_NOTICE}\n\nLicensed under the Apache License, Version 2.0": [
        "apache"
    ],
    f"{COPYRIGHT_NOTICE} Licensed under the MIT License.": ["mit"],
    "This code is NOT released under the MIT License.": [],
    "It isn't covered by the GNU GPL, but by the Mozilla Public License 2.0.": ["mpl"],
}

# Maps each SPDX expression to (mentioned license families, required license families).
TAGS = {
    "GPL-2.0": ("gpl", "gpl"),
    "GPL-2.0-only WITH Linux-syscall-note */": ("gpl", "gpl"),
    "BSD-2-Clause": ("bsd", "bsd"),
    "MIT OR Apache-2.0": ("apache mit", ""),
    "(MIT OR GPL-3.0+) AND BSD-3-Clause": ("bsd gpl mit", "bsd"),
    "MIT OR GPL-3.0+ AND BSD-3-Clause": ("bsd gpl mit", ""),
    "(MPL-2.0 AND MIT)OR((LGPL-2.1 AND MPL-1.1": ("lgpl mit mpl", "mpl"),
    "Zlib) and so on": ("", "unknown"),
}

NOTICES = {
    "MIT License": "mit",
    "Apache License": "apache",
    "GNU General Public": "gpl",
    "CC BY-NC": "cc-by-nc",
    "All rights reserved": "proprietary",
}


@pytest.fixture(scope="module")
def model(spark):
    return default_license_model(spark)


def test_every_template_has_a_cue():
    for templates in license_texts.templates().values():
        assert all(
            any(cue in template.lower() for cue in license_texts.CUES)
            for template in templates
        )


def test_classifies_held_out_notices(spark, model):
    texts = list(HELD_OUT_NOTICES)
    rows = scan_licenses(make_documents_df(spark, enumerate(texts)), model).collect()
    assert {texts[row.doc_id]: row.license for row in rows} == HELD_OUT_NOTICES


def test_detects_all_header_licenses_and_ignores_negated_mentions(spark, model):
    texts = [
        *HEADERS,
        *(f"// SPDX-License-Identifier: {expression}" for expression in TAGS),
    ]
    rows = sorted(
        scan_licenses(make_documents_df(spark, enumerate(texts)), model).collect()
    )
    assert dict(zip(HEADERS, (row.families for row in rows))) == HEADERS
    rows_by_tag = dict(zip(TAGS, rows[len(HEADERS) :]))
    assert {
        tag: (" ".join(row.families), " ".join(row.required))
        for tag, row in rows_by_tag.items()
    } == TAGS
    assert (rows_by_tag["MIT OR Apache-2.0"].license, rows[-1].license) == (
        "apache",
        "unknown",
    )


def ngrams(text: str) -> set[str]:
    words = re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))
    return {
        " ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)
    }


def predict_probabilities(model, paragraph: str) -> dict[str, float]:
    scores = map(
        sum,
        zip(
            *(
                model.weights[ngram]
                for ngram in {"", *ngrams(paragraph)} & model.weights.keys()
            )
        ),
    )
    return {
        family: 1 / (1 + math.exp(-score))
        for family, score in zip(model.families, scores)
    }


def test_scan_matches_python_reference_classifier(spark, model, sample_texts):
    texts = [
        example["paragraph"]
        for example in license_texts.generate_seed_examples()
        if example["held_out"]
    ]
    texts += sorted(
        {
            line
            for text in list(sample_texts.values())[:300]
            for line in text.splitlines()
        }
    )
    expected = set()
    for doc_id, text in enumerate(texts):
        families = set()
        for family in (
            family
            for family, probability in predict_probabilities(model, text).items()
            if probability > 0.5
        ):
            if any(
                len(template_ngrams & ngrams(text)) / len(template_ngrams) >= 0.8
                for template_ngrams in map(ngrams, model.templates.get(family, []))
            ):
                families.add(family)
            elif any(cue in text.lower() for cue in model.cues):
                families.add("unknown")
        families = (
            families - {"unknown", "reserved"}
            or families - {"reserved"}
            or {"proprietary" for _ in families}
        )
        expected |= {(doc_id, family) for family in families}
    rows = find_license_paragraphs(
        make_documents_df(spark, enumerate(texts)), model
    ).collect()
    assert {(row.doc_id, row.family) for row in rows} == expected


@pytest.mark.parametrize("of_any_licence", [False, True])
def test_model_is_accurate_and_calibrated_on_held_out_examples(model, of_any_licence):
    predictions = [
        (
            probability,
            (
                bool(set(example["families"]) - {"reserved"})
                if of_any_licence
                else family in example["families"]
            ),
        )
        for example in license_texts.generate_seed_examples()
        for family, probability in predict_probabilities(
            model, example["paragraph"]
        ).items()
        if example["held_out"] and (family == "unknown") == of_any_licence
    ]
    predicted_positives = [
        (probability, label) for probability, label in predictions if probability > 0.5
    ]
    expected_true_positives, true_positives = map(sum, zip(*predicted_positives))
    assert true_positives > 0.95 * max(
        len(predicted_positives), sum(label for _, label in predictions)
    )
    assert abs(expected_true_positives - true_positives) < 0.08 * len(
        predicted_positives
    )


def test_fit_raises_without_examples(spark):
    examples = spark.createDataFrame(
        [(None, [], False)],
        "paragraph string, families array<string>, held_out boolean",
    )
    with pytest.raises(ValueError, match="no example"):
        fit_license_model(examples, {}, [])


def test_prediction_without_template_match_is_unknown(spark, model):
    [row] = find_license_paragraphs(
        make_documents_df(spark, [(1, "Mozilla Public something, licensed somehow.")]),
        model,
    ).collect()
    assert (row.predicted, row.family) == (
        "mpl",
        "unknown",
    ) and 0 < row.similarity < 0.8


def test_prefilter_does_not_drop_license_matches(spark, model):
    templates = [
        template.split()
        for texts in license_texts.templates().values()
        for template in texts
    ]
    # Deliberately corrupt the notices by removing one word from each.
    corrupted_notices = [
        " ".join(words[:i] + words[i + 1 :])
        for words in templates
        for i in range(len(words))
    ]
    docs = make_documents_df(spark, enumerate(corrupted_notices))
    prefiltered_matches, full_scan_matches = (
        dict(
            find_license_paragraphs(docs, model_variant)
            .filter("family != 'unknown'")
            .select("paragraph", "family")
            .collect()
        )
        for model_variant in (model, model._replace(cues=[""]))
    )
    assert prefiltered_matches == full_scan_matches
    assert any(
        all(cue not in paragraph.lower() for cue in model.cues)
        for paragraph in prefiltered_matches
    )


def test_prefilter_ignores_partial_words_and_isolated_short_words(spark, model):
    matching_texts = ["CC_BY 4.0", "(cc) by\nsa", "No restriction."]
    non_matching_texts = [
        "Thousands accepted the same.",
        "sa nd cc",
        "a baby sat",
        "unassociated subjects",
    ]
    docs = make_documents_df(
        spark, enumerate(matching_texts + non_matching_texts)
    ).filter(has_cue_or_phrase("text", model.cues, select_key_phrases(spark, model)))
    assert {row.text for row in docs.collect()} == set(matching_texts)


def test_detects_sample_notices_without_python_udfs(spark, sample_dir, sample_texts):
    result = queries.license_scan(spark, sample_dir)
    expected = {
        doc_id: sorted(family for notice, family in NOTICES.items() if notice in text)
        for doc_id, text in sample_texts.items()
    }
    assert {row.doc_id: row.families for row in result.collect()} == expected and any(
        expected.values()
    )
    assert not has_python_operator(result)


def test_detects_no_license_in_edge_case_rows_and_two_in_long_text(
    spark, model, no_docs
):
    multi_license_row = (
        20,
        f"Released under the MIT License.\n{LONG_TEXT}\nAll rights reserved.",
    )
    rows = scan_licenses(
        make_documents_df(
            spark, [*EDGE_CASE_ROWS, multi_license_row, multi_license_row]
        ),
        model,
    ).collect()
    expected = Counter(
        [(doc_id, ()) for doc_id, _ in EDGE_CASE_ROWS]
        + [(20, ("mit", "proprietary"))] * 2
    )
    assert Counter((row.doc_id, tuple(row.families)) for row in rows) == expected
    assert scan_licenses(no_docs, model).collect() == []
