"""Match lexicon terms in text, including misspelled and obfuscated forms, and score each match by its context."""

import re
import string
import unicodedata
import zlib
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketbook.llm import toxic_words as english
from marketbook.llm.levenshtein import LexiconAutomaton

HITS_SCHEMA = "array<struct<word: string, term: string, edits: int, context: double, credit: double>>"
OCCURRENCES_SCHEMA = (
    "array<struct<word: string, term: string, edits: int, setting: bigint>>"
)

# Term weights by context type, relative to a baseline of 1.
QUOTED = 0.2
REPORTED = 0.4
NEGATED = 0.4
LITERAL = 0.5
ADDRESSED = 2.0

# Bonus for a spelling that occurs more than once in a text without mitigating context.
REPEAT_WEIGHT = 0.5

# Learned terms are less likely to occur by chance in short texts. At this length they are boosted by a factor of 1.5.
SHORT_TEXT_CHARS = 1000

# Down-weight fuzzy matches with a different first letter, since typos rarely change it.
INITIAL_MISMATCH_WEIGHT = 0.3

_SPELLING_FIELDS = {"word": pa.string(), "term": pa.string(), "edits": pa.int32()}
_QUOTE_WINDOW, _CUE_WINDOW = 12, 4
_TOKEN_CACHE_SIZE = 500_000

# Symbols are treated as letter substitutes only inside a word.
_WORD = re.compile(r"[^\W_]+(?:[@$!*][^\W_]+)*")
_LEETSPEAK_MAP = str.maketrans("013457@$!", "oieastasi")
# Cyrillic letters that look like Latin ones.
_HOMOGLYPH_MAP = str.maketrans("асеіјорѕху", "aceijopsxy")
# Zero-width characters, and words spelled out with a separator between letters.
_INVISIBLE = re.compile("[\u00ad\u200b-\u200d\u2060\ufeff]")
_SPELLED_OUT = re.compile(r"(?<![^\W_])[^\W_](?:[._-][^\W_]){3,}(?![^\W_])")
_SECOND_PERSON_PATTERN = r"y[o0]u|\bu\b|urself"
_LATIN = string.ascii_lowercase + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_NEEDS_NORMALIZATION_PATTERN = "|".join(
    [f"[^{_LATIN}]", *(3 * letter for letter in _LATIN)]
)
_REPEATED_CHARS = re.compile(r"(.)\1{2,}")
_SENTENCE_END = re.compile(r"[.!?]\W{0,3}(?:\s|$)")
_CLAUSE_END = re.compile(r"[.!?,;:]\W{0,3}(?:\s|$)")
_OPEN_QUOTE = re.compile(
    r"""(?:[“„«‘]|(?<![^\s(:])["'`](?!\s))(?:[^"'`“”«»’]|\b['’]\b)*$"""
)
_CLOSE_QUOTE = re.compile(r"""[”“»]|(?<!\s)["'`’](?!\w)""")


def extract_words(text: str) -> list[str]:
    """Split lowercase text into words, normalizing leetspeak digits and symbols to letters."""
    words = _WORD.findall(
        _SPELLED_OUT.sub(lambda match: match[0][::2], _INVISIBLE.sub("", text))
    )
    return [
        word if word.isalpha() else word.translate(_LEETSPEAK_MAP)
        for word in words
        if not word.isdigit()
    ]


def _spelling_variants(word: str) -> list[str]:
    """Return the word and its variants with homoglyphs normalized to ASCII and repeated characters collapsed."""
    variants = [word]
    if (
        not word.isascii()
        and (
            normalized := unicodedata.normalize("NFKC", word).translate(_HOMOGLYPH_MAP)
        ).isascii()
    ):
        variants.append(word := normalized.lower())
    if _REPEATED_CHARS.search(word):
        variants += [
            _REPEATED_CHARS.sub(r"\1\1", word),
            _REPEATED_CHARS.sub(r"\1", word),
        ]
    return variants


def _preceding_words(
    tokens_before: Sequence[str], boundary_pattern: re.Pattern
) -> list[str]:
    """Return the words in `tokens_before` that follow the last sentence or clause boundary."""
    return extract_words(boundary_pattern.split(" ".join(tokens_before))[-1])


def _is_threat(words_before: Sequence[str], words_after: Sequence[str]) -> bool:
    """Return whether the words around a violent term state an intent or wish to harm the reader, without negation."""
    next_word, second_word = [*words_after, "", ""][:2]
    has_target = next_word in english.THREAT_TARGETS or (
        next_word == "your" and second_word in english.FAMILY_WORDS
    )
    has_intent = has_target and english.FIRST_PERSON_WORDS.intersection(words_before)
    has_wish = english.WISH_WORDS.intersection(
        words_before[-_CUE_WINDOW:]
    ) and english.THREAT_TARGETS.intersection(words_before[-3:])
    targets_reader = (
        has_intent
        or next_word in english.REFLEXIVE_PRONOUNS
        or (has_wish and next_word not in english.DETERMINERS)
    )
    return bool(targets_reader) and english.NEGATION_WORDS.isdisjoint(words_before)


def context_score(
    kind: str, tokens_before: Sequence[str], token: str, tokens_after: Sequence[str]
) -> float:
    """Score a term of the given `kind` in `token` by its surrounding tokens, relative to a baseline of 1.

    Reported speech down-weights a term only within its sentence. Otherwise the cue is the nearest preceding word in the
    clause, skipping linking words and other terms. It may signal negation, direct address or literal use of a slight.
    """
    word_start = _WORD.search(token).start()
    word_end = len(token) - _WORD.search(token[::-1]).start()
    text_after = " ".join([token[word_end:], *tokens_after])
    words_before = _preceding_words(tokens_before, _CLAUSE_END)
    words_after = extract_words(_CLAUSE_END.split(text_after, 1)[0])
    if kind == english.VIOLENCE and not _is_threat(words_before, words_after):
        return 0.0
    if _OPEN_QUOTE.search(
        " ".join([*tokens_before, token[:word_start]])
    ) and _CLOSE_QUOTE.search(text_after):
        return QUOTED * (
            REPORTED
            if english.REPORTING_WORDS.intersection(
                extract_words(" ".join(tokens_before))
            )
            else 1
        )
    if english.REPORTING_WORDS.intersection(
        _preceding_words(tokens_before[-_CUE_WINDOW:], _SENTENCE_END)
    ):
        return REPORTED

    cue = next(
        (
            word
            for word in reversed(words_before)
            if word not in english.LINKING_WORDS and word not in english.LEXICON
        ),
        "",
    )
    second_prev_word, prev_word = ["", "", *words_before][-2:]
    if cue in english.NEGATION_WORDS:
        return NEGATED
    if kind == english.SLIGHT and (
        prev_word in english.DETERMINERS
        or second_prev_word in english.QUESTION_WORDS
        and prev_word == "you"
    ):
        return LITERAL
    is_directed_profanity = kind == english.PROFANITY and {
        "off",
        *english.THREAT_TARGETS,
        *english.REFLEXIVE_PRONOUNS,
    }.intersection(words_after[:1])
    return (
        ADDRESSED
        if is_directed_profanity
        or kind == english.VIOLENCE
        or cue in english.SECOND_PERSON_WORDS
        else 1.0
    )


class TermMatcher:
    """Fuzzy matcher for lexicon terms. Its automaton is built lazily, after the matcher is sent to executors.

    `familiar` maps real words in the corpus to the probability that an occurrence is nevertheless a typo of a term.
    """

    def __init__(self, lexicon: Mapping[str, str], familiar: Mapping[str, float]):
        self._lexicon = lexicon
        self._familiar = familiar
        self._terms = list(lexicon)
        self._known: dict[str, tuple] = {}

    @cached_property
    def _automaton(self) -> LexiconAutomaton:
        return LexiconAutomaton(self._terms)

    def _match(self, word: str) -> tuple[str, str, int] | None:
        edits, term_idx = min(
            filter(None, map(self._automaton.match, _spelling_variants(word))),
            default=(0, None),
        )
        return (
            None
            if term_idx is None or edits and word in english.COMMON_WORDS
            else (word, self._terms[term_idx], edits)
        )

    def _spellings(self, token: str) -> tuple:
        if token in self._known:
            return self._known[token]
        if len(self._known) > _TOKEN_CACHE_SIZE:
            self._known.clear()
        words = [token] if token.isalpha() else extract_words(token)
        self._known[token] = spellings = tuple(filter(None, map(self._match, words)))
        return spellings

    def _suspects(self, tokens: pa.Array) -> np.ndarray:
        """Return a mask of tokens that may match a term. Most need no normalization, so the automaton can reject them."""
        words = pc.utf8_trim(tokens, string.punctuation)
        return self._automaton.accepts(words) | np.asarray(
            pc.match_substring_regex(words, _NEEDS_NORMALIZATION_PATTERN)
        )

    def _credit(self, word: str, term: str, edits: int) -> float:
        """Estimate the probability that `word` is intended as `term`."""
        has_same_initial = any(
            variant[0] == term[0] for variant in _spelling_variants(word)
        )
        return (
            self._familiar.get(word, 1.0)
            * (1.0 if has_same_initial else INITIAL_MISMATCH_WEIGHT)
            if edits
            else 1.0
        )

    def _hit(
        self,
        spelling: tuple[str, str, int],
        context_scores: Sequence[float],
        short_text_boost: float,
    ) -> tuple:
        """Build a hit from a spelling, its aggregated context score within a text and its match probability."""
        combined_score = max(context_scores) + REPEAT_WEIGHT * (
            sum(score >= 1 for score in context_scores) > 1
        )
        is_learned = self._lexicon[spelling[1]] == english.LEARNED
        return (
            *spelling,
            combined_score * (1 + is_learned * short_text_boost),
            self._credit(*spelling),
        )

    def _occurrences(self, texts: pa.Array) -> Iterator[tuple[int, tuple, tuple]]:
        """Yield `(row, spelling, (tokens_before, token, tokens_after))` for each term occurrence."""
        token_lists = pc.utf8_split_whitespace(pc.utf8_lower(texts))
        tokens = token_lists.flatten().dictionary_encode()
        bounds = token_lists.offsets.to_numpy()
        vocabulary = tokens.dictionary.to_numpy(zero_copy_only=False)
        codes = tokens.indices.to_numpy()
        is_candidate = self._suspects(tokens.dictionary)
        spellings = {
            code: self._spellings(vocabulary[code])
            for code in np.flatnonzero(is_candidate).tolist()
        }
        is_candidate[list(spellings)] = list(map(bool, spellings.values()))
        positions = np.flatnonzero(is_candidate[codes])
        for position, row in zip(
            positions.tolist(),
            (np.searchsorted(bounds, positions, "right") - 1).tolist(),
        ):
            tokens_before = vocabulary[
                codes[max(position - _QUOTE_WINDOW, bounds[row]) : position]
            ]
            tokens_after = vocabulary[
                codes[position + 1 : min(position + 1 + _QUOTE_WINDOW, bounds[row + 1])]
            ]
            for spelling in spellings[codes[position]]:
                yield row, spelling, (
                    tokens_before,
                    vocabulary[codes[position]],
                    tokens_after,
                )

    def uses(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct occurrences as `OCCURRENCES_SCHEMA`. `setting` is a checksum of adjacent tokens."""
        occurrences: list[set] = [set() for _ in range(len(texts))]
        for row, spelling, (tokens_before, _, tokens_after) in self._occurrences(texts):
            occurrences[row].add(
                (
                    *spelling,
                    zlib.crc32(
                        " ".join([*tokens_before[-1:], *tokens_after[:1]]).encode()
                    ),
                )
            )
        return pa.array(
            map(sorted, occurrences),
            pa.list_(pa.struct({**_SPELLING_FIELDS, "setting": pa.int64()})),
        )

    def hits(self, texts: pa.Array) -> pa.Array:
        """Return each text's hits as `HITS_SCHEMA`: one per distinct spelling, scored across all its occurrences."""
        scores_by_text: list[dict] = [{} for _ in range(len(texts))]
        # Violent terms are common, so skip scoring their context when the text has no second-person reference.
        has_second_person = pc.match_substring_regex(
            texts, _SECOND_PERSON_PATTERN, ignore_case=True
        ).to_pylist()
        for row, spelling, context_window in self._occurrences(texts):
            kind = self._lexicon[spelling[1]]
            if (has_second_person[row] or kind != english.VIOLENCE) and (
                score := context_score(kind, *context_window)
            ):
                scores_by_text[row].setdefault(spelling, []).append(score)
        short_text_boosts = (
            SHORT_TEXT_CHARS / (SHORT_TEXT_CHARS + pc.utf8_length(texts).to_numpy())
        ).tolist()
        hits = [
            [self._hit(key, scores[key], boost) for key in sorted(scores)]
            for scores, boost in zip(scores_by_text, short_text_boosts)
        ]
        return pa.array(
            hits,
            pa.list_(
                pa.struct(
                    {
                        **_SPELLING_FIELDS,
                        "context": pa.float64(),
                        "credit": pa.float64(),
                    }
                )
            ),
        )
