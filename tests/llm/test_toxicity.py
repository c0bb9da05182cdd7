"""Test the automaton against a reference edit distance, context rules on examples, and the model on held-out labels.

The insults in this module are synthetic test data.
"""

import math
import random
import zlib
from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketbook.llm import queries
from marketbook.llm.levenshtein import LexiconAutomaton, edit_budget
from marketbook.llm.toxic_words import COMMON_WORDS
from marketbook.llm.toxicity import (
    THRESHOLD,
    PRIOR_MODEL,
    drop_toxic,
    fit_toxicity,
    read_lexicon,
    score_toxicity,
    build_prior_model,
)
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    collect_id_text_pairs,
    generate_text,
    replace_words,
)

ABUSIVE = [
    "What an IDIOT!!",
    "you idiott",
    "such a m0r0n",
    "stupd, pathetc people",
    "you are worthlesss",
    "an id!ot",
]
HARMLESS = [
    'The report quotes the message "you are an idiot" as evidence.',
    "The word idiot comes from Greek.",
    "She wrote “what a moron” and later apologised.",
    "You are not an idiot.",
    "Take out the trash.",
    "A scrum is a part of rugby.",
]
PLAIN_ABUSE = [
    "nobody likes you moron",
    "Fuck you.",
    "you piece of shit",
    "I will kill you",
    "go kill yourself",
]
PLAIN_ABUSE += [
    "I hope you die.",
    "We are going to murder your family",
    "You're such a loser.",
    "These idiots again",
]
PLAIN_ENGLISH = [
    "Empty your trash folder.",
    "Do you know this idiom?",
    "Your laptop may crash.",
    "You are closer.",
]
PLAIN_ENGLISH += [
    "You are getting closer.",
    "Did you trash the file?",
    "Garbage collection is slow.",
    "Die Katze",
]
PLAIN_ENGLISH += [
    "Smoking can kill you.",
    "You should kill the process.",
    "I would never stab you.",
    "Oh shit, rain",
]


@cache
def distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    substitution_cost = distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost, distance(one[1:], other) + 1, distance(one, other[1:]) + 1
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, toxic int")


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.from_regex(r"[ab]{3,10}\*?", fullmatch=True), max_size=6, unique=True),
    st.lists(st.text("abc", min_size=3, max_size=12), min_size=10, max_size=20),
)
def test_automaton_finds_nearest_term_within_edit_budget(terms, words):
    automaton = LexiconAutomaton(terms)
    for word in words:
        candidates = []
        for term_id, term in enumerate(terms):
            edits = min(
                distance(word, term.replace("*", word[start:] or "c"))
                for start in range(len(word) + 1)
            )
            candidates += [(edits, term_id)] * (edits <= edit_budget(term))
        assert automaton.match(word) == min(candidates, default=None)
    assert automaton.accepts(pa.array(words)).tolist() == [
        bool(automaton.match(word)) for word in words
    ]


def test_flags_misspelled_abuse_but_not_quotations(spark):
    texts = ABUSIVE + HARMLESS
    rows = score_toxicity(make_documents_df(spark, enumerate(texts))).collect()
    assert {texts[row.doc_id] for row in rows if row.score >= THRESHOLD} == set(ABUSIVE)


def test_detects_abuse_despite_obfuscation_or_unrelated_mitigating_context(spark):
    obfuscated = [
        "an idiooooot",
        "an i.d.i.o.t",
        "a mo\u200bron",
        "a m\u043er\u043en",
        "an ｉｄｉｏｔ",
        "an assssshole",
    ]
    unmitigated = ["That is what she said. Idiot!", "I do not care, moron."]
    harmless = [
        "sooooo good",
        "the U.S.S.R. fell",
        "мороз и солнце",
        "Well, he called me an idiot.",
        "1.2.3.4",
    ]
    filtered_df = drop_toxic(
        make_documents_df(spark, enumerate(obfuscated + unmitigated + harmless))
    )
    assert {text for _, text in collect_id_text_pairs(filtered_df)} == set(harmless)


def test_no_false_positives_when_training_labels_lack_harmless_uses(
    spark, sample_dir, sample_texts
):
    model = queries.fit_toxicity_from_labels(
        make_documents_df(spark, sample_texts.items()), sample_dir
    )
    filtered_df = drop_toxic(
        make_documents_df(spark, enumerate(PLAIN_ABUSE + PLAIN_ENGLISH)), model
    )
    assert {text for _, text in collect_id_text_pairs(filtered_df)} == set(
        PLAIN_ENGLISH
    )


def test_custom_lexicon_distinguishes_common_words_from_duplicated_typos(spark):
    lexicon_df = spark.createDataFrame(
        [("Plonker", "insult"), ("plonker", "slight"), (None, "x")], ["term", "kind"]
    )
    corpus = [
        f"{generate_text(seed, 5)} planker {generate_text(-seed, 5)}"
        for seed in range(1, 101)
    ] + ["you plonkr again"] * 100
    docs_df = make_documents_df(
        spark, enumerate(["you planker", "you plonkr", "plonker", "you idiot"])
    )
    model = fit_toxicity(
        make_documents_df(spark, enumerate(corpus)),
        make_labels_df(spark, []),
        read_lexicon(lexicon_df),
    )
    assert model.familiar == {"planker": pytest.approx(0.02101)}
    assert collect_id_text_pairs(drop_toxic(docs_df, model)) == [
        (0, "you planker"),
        (3, "you idiot"),
    ]
    assert collect_id_text_pairs(
        drop_toxic(docs_df, build_prior_model(model.lexicon))
    ) == [(3, "you idiot")]
    with pytest.raises(ValueError, match="no kind"):
        build_prior_model({"plonker": "rude"})


def test_scores_match_brute_force(spark):
    lexicon = {
        "idiot": "insult",
        "numbskull": "insult",
        "trash": "slight",
        "dumb": "slight",
    }
    model = build_prior_model(lexicon)._replace(familiar={"trask": 0.25})
    words = [
        *lexicon,
        "idiom",
        "idot",
        "xdiot",
        "nmbskul",
        "nmbskl",
        "trask",
        "brash",
        "dumd",
        "table",
    ]
    context_weights = {
        "so {}.": 1,
        "you are a {}!": 2,
        "it is not {}.": 0.4,
        "he said {}.": 0.4,
        'see "{}" there.': 0.2,
    }

    def compute_expected_score(occurrences: list[tuple[str, str]]) -> float:
        total = model.base
        for word in {word for word, _ in occurrences} - COMMON_WORDS:
            for term in lexicon:
                if (edits := distance(word, term)) <= edit_budget(term):
                    match_weight = model.familiar.get(word, 1) * (
                        1 if word[0] == term[0] else 0.3
                    )
                    *_, second_highest, highest = sorted(
                        [
                            0,
                            *(
                                context_weights[context]
                                for token, context in occurrences
                                if token == word
                            ),
                        ]
                    )
                    total += (
                        model.weights[term][edits]
                        * (highest + 0.5 * (second_highest >= 1))
                        * match_weight
                    )
        return 1 - math.exp(-total)

    rng = random.Random(1)
    documents = [
        list(zip(rng.choices(words, k=n % 7), rng.choices(list(context_weights), k=6)))
        for n in range(300)
    ]
    texts = [
        f" {generate_text(1, 12)} ".join(
            context.format(word) for word, context in occurrences
        )
        for occurrences in documents
    ]
    rows = sorted(
        score_toxicity(make_documents_df(spark, enumerate(texts)), model).collect()
    )
    assert [row.score for row in rows] == pytest.approx(
        list(map(compute_expected_score, documents))
    )


def test_fit_learns_toxic_stem_without_overfitting_to_near_duplicates(spark):
    def generate_insult(seed: int) -> str:
        return " ".join(
            "gronx" + suffix
            for suffix in random.Random(seed).sample(["a", "el", "ig", "ot", "um"], 2)
        )

    toxic_texts = [
        f"die {generate_text(seed, 30)} die {generate_insult(seed)}"
        for seed in range(20)
    ]
    toxic_texts += [
        f"{replace_words(generate_text(99, 30), 1, seed)} {generate_insult(0)}"
        for seed in range(60)
    ]
    texts = toxic_texts + [
        f"{generate_text(seed, 30)} trash" for seed in range(100, 300)
    ]
    labels_df = make_labels_df(
        spark,
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))],
    )
    model = fit_toxicity(make_documents_df(spark, enumerate(texts)), labels_df)
    assert (
        set(model.weights) - set(PRIOR_MODEL.weights) == {"gronx*"}
        and model.weights["trash"][0] < 0.01
    )
    unseen_df = make_documents_df(
        spark, [(1, "those gronxy people"), (2, generate_text(99, 30))]
    )
    assert collect_id_text_pairs(drop_toxic(unseen_df, model)) == [
        (2, generate_text(99, 30))
    ]


def test_predicts_held_out_sample_labels(
    spark, sample_dir, sample_texts, sample_labels
):
    rows = queries.toxicity(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_texts)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in sample_labels]
    confusion_matrix = Counter(
        (sample_labels[row.doc_id]["toxic"], row.predicted) for row in eval_rows
    )
    assert (
        confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 50 * confusion_matrix[0, 1]
    )


def test_handles_edge_case_rows_and_labels(spark):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (20, f"{LONG_TEXT} you idiot"), (None, "you moron")]
    )
    model = fit_toxicity(
        docs_df,
        make_labels_df(
            spark, [(1, 0), (2, None), (None, 1), (5, 0), (20, 0), (20, 1), (77, 1)]
        ),
    )
    assert collect_id_text_pairs(drop_toxic(docs_df, model)) == sorted(
        EDGE_CASE_ROWS, key=repr
    )


def test_fit_on_empty_input_returns_prior_model(spark, no_docs):
    model = fit_toxicity(no_docs, make_labels_df(spark, []))
    assert (
        model.base == pytest.approx(PRIOR_MODEL.base)
        and model.weights.keys() == PRIOR_MODEL.weights.keys()
    )
    assert score_toxicity(no_docs, model).collect() == []
