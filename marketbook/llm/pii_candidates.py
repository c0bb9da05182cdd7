"""SQL expressions that generate candidate PII spans and the features used to score them.

Generators run independently and favour recall, so their spans overlap and include many false positives. Quantifiers
are possessive and a run is matched only from its start, so any text takes linear time and cannot overflow the stack.
"""

from typing import NamedTuple

from marketbook.functions.sql import let
from marketbook.llm.pii_names import GIVEN_NAMES, NON_PERSON_WORDS, TITLES

# Context keywords for each kind of PII. The first four kinds can be identified by format alone.
CUES = {
    "email": "e-?mail|mail|write|contact|reach",
    "ip": "ip|ipv6|address|client|visitor|logged|connected",
    "card": "card|visa|mastercard|amex|credit|debit",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|text|reach",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|transfer|bank",
    "birth_date": r"born|birth|birthday|d\.?o\.?b",
    "address": "lives?|address|home|ship|deliver",
    "passport": "passport|travel document",
    "name": "named?|dear|signed|sincerely|regards|patient|author|contact|written by|i am|attn",
}
KINDS = tuple(CUES)
CERTAIN_KINDS = KINDS[:4]

# Context keywords for numbers that identify a thing rather than a person.
_NON_PII_CUES = (
    "order|invoice|isbn|version|build|serial|part|sku|ticket|tracking|total|price|released?|updated|checksum"
    "|section|article|clause|chapter|item|model|product|flight"
)

_CONTEXT_CHARS = 32
_DIGITS_EXPR = "regexp_replace(value, '[^0-9]', '')"
_CANDIDATE_TYPE = "struct<kind: int, start: int, end: int, valid: boolean, certain: boolean, around: array<string>>"


def _is_luhn_valid(digits: str) -> str:
    doubled = "array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)"
    terms = f"transform(split(reverse({digits}), ''), (digit, at) -> if(at % 2 = 0, int(digit), {doubled}[int(digit)]))"
    return f"aggregate({terms}, 0, (total, term) -> total + term) % 10 = 0"


def _is_iban_valid() -> str:
    rotated = "split(substr(replace(value, ' ', ''), 5) || left(value, 4), '')"
    mod97_step = "(rest * if(symbol <= '9', 10, 100) + int(conv(symbol, 36, 10))) % 97"
    return f"aggregate({rotated}, 0, (rest, symbol) -> {mod97_step}) = 1"


class CandidateGenerator(NamedTuple):
    """A rule that finds leftmost, non-overlapping matches of `pattern`.

    `trigger` is a prefilter that every text containing a match must pass. `valid` is a predicate on the matched
    `value`. A valid match of a `certain` generator is PII regardless of context.
    """

    kind: str
    pattern: str
    valid: str = "true"
    certain: bool = False
    trigger: str = "has_digit"


_AT = r"(?: ?[\[(]at[\])] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
_MONTH_PATTERN = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
_NAME_TAIL_PATTERN = r"(?:[\x27’]\p{Lu})?\p{Ll}{1,20}+(?:-?\p{Lu}\p{Ll}{1,20}+)?+"
_NAME_PART_PATTERN = rf" (?:\p{{Lu}}\. |(?:van der|van|von|de la|de|del|di|da|bin|al) )?\p{{Lu}}{_NAME_TAIL_PATTERN}"
_TITLE_PATTERN = rf"\b(?:{'|'.join(TITLES)})\.? "

GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        certain=True,
        trigger="contains(plain, '@')",
    ),
    CandidateGenerator(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        r"forall(split(value, r'\.'), part -> coalesce(try_cast(part AS int) <= 255, false))",
        certain=True,
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        let(
            "digits",
            _DIGITS_EXPR,
            f"length(digits) <= 19 AND {_is_luhn_valid('digits')}",
        ),
        certain=True,
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"length({_DIGITS_EXPR}) BETWEEN 9 AND 15",
        certain=True,
    ),
    CandidateGenerator(
        "email",
        rf"(?i)(?<![\w.+-])[\w.+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
        r"value RLIKE r'[\[(@]'",
        trigger="contains(plain, 'dot') OR contains(plain, 'DOT') OR contains(plain, 'Dot')",
    ),
    CandidateGenerator(
        "ip",
        r"(?i)(?<![\w:])[0-9a-f]{1,4}+(?:::?+[0-9a-f]{1,4}+){2,7}+",
        "contains(value, '::') OR size(split(value, ':')) = 8",
        trigger="has_digit AND contains(plain, ':')",
    ),
    CandidateGenerator(
        "phone",
        r"[(0-9](?<![0-9].)[0-9]{1,4}\)?[ ./-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])",
    ),
    CandidateGenerator(
        "ssn",
        r"[0-9](?<![0-9]{2})[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])",
        f"{_DIGITS_EXPR} NOT RLIKE '^(000|666|9|...00)|0000$'",
    ),
    CandidateGenerator(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9][A-Z0-9]{0,2})?",
        _is_iban_valid(),
    ),
    CandidateGenerator(
        "birth_date",
        rf"\d(?<!\d\d)(?:\d\d\d-\d\d-\d\d|\d?(?:[./]\d\d?[./]| {_MONTH_PATTERN} )\d\d\d\d)",
    ),
    CandidateGenerator(
        "address",
        r"[0-9](?<![0-9]{2})[0-9]{0,4}(?: [A-Z][a-z]{1,20}){1,3} (?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Way)\b",
    ),
    CandidateGenerator(
        "birth_date", rf"{_MONTH_PATTERN}\.? \d\d?(?:st|nd|rd|th)?,? \d{{4}}(?!\d)"
    ),
    CandidateGenerator(
        "passport", r"[A-Z0-9](?<!\w.)(?=[A-Z]{0,3}[0-9])[A-Z0-9]{7,8}+(?!\w)"
    ),
    # A run's first word may be capitalised only because it starts the sentence, so match its last two and last three.
    *(
        CandidateGenerator(
            "name",
            rf"\p{{Lu}}(?<![\p{{L}}\x27’-].){_NAME_TAIL_PATTERN}{_NAME_PART_PATTERN * num_parts}(?!{_NAME_PART_PATTERN}|\p{{L}})",
            f"split_part(split_part(value, ' ', 1), '-', 1) IN {GIVEN_NAMES}",
            trigger="has_capitals",
        )
        for num_parts in (1, 2)
    ),
    CandidateGenerator(
        "name",
        rf"\p{{Lu}}(?<={_TITLE_PATTERN}.){_NAME_TAIL_PATTERN}(?!{_NAME_PART_PATTERN})",
        "false",
        trigger="has_title",
    ),
)


def running(values: str, combine: str) -> str:
    """Build SQL for an inclusive prefix scan of an array, in a logarithmic number of passes.

    `combine` is an expression over `own` and `earlier`, and must have 0 as its identity element.
    """
    previous = "coalesce(get(so_far, place - shiftleft(1, pass)), 0)"
    scan_step = (
        f"transform(so_far, (own, place) -> {combine.replace('earlier', previous)})"
    )
    passes = "sequence(0, int(log2(greatest(size(elements), 1))))"
    return let(
        "elements",
        values,
        f"aggregate({passes}, elements, (so_far, pass) -> {scan_step})",
    )


def _extract_matches(generator: CandidateGenerator) -> str:
    """Build SQL that extracts one generator's candidates.

    Matches are delimited with a control character, so a single split yields both them and the text between them.
    """
    kind, pattern, valid, certain, trigger = generator
    parts = rf"split(regexp_replace(plain, r'{pattern}', '\u0001$0\u0001'), '\u0001')"
    ends = running("transform(pieces, piece -> length(piece))", "own + earlier")
    context = f"array(right(pieces[at - 1], {_CONTEXT_CHARS}), pieces[at], left(pieces[at + 1], {_CONTEXT_CHARS}))"
    fields = f"{KINDS.index(kind)}, ends[at - 1], ends[at], valid, valid AND {certain}, {context}"
    candidate = let(
        "valid",
        let("value", "pieces[at]", valid),
        f"CAST(struct({fields}) AS {_CANDIDATE_TYPE})",
    )
    matches = f"transform(filter(sequence(0, size(pieces) - 1), at -> at % 2 = 1), at -> {candidate})"
    return f"if({trigger}, {let('pieces', parts, let('ends', ends, matches))}, array())"


def generate_candidates() -> str:
    """Build SQL for the candidate spans in `text`.

    `kind` is an index into `KINDS`, and `around` holds the text before, inside and after the span.
    """
    candidates = f"concat({', '.join(map(_extract_matches, GENERATORS))})"
    sanitised_text = r"replace(coalesce(text, ''), '\u0001', '\u0002')"
    triggers = {
        "has_digit": "plain RLIKE '[0-9]'",
        "has_capitals": rf"plain RLIKE r'\p{{Lu}}{_NAME_TAIL_PATTERN}{_NAME_PART_PATTERN}'",
        "has_title": rf"plain RLIKE r'[{''.join(title[0] for title in TITLES)}](?<=(?={_TITLE_PATTERN}).)'",
    }
    for name, predicate in triggers.items():
        candidates = let(name, predicate, candidates)
    return let("plain", sanitised_text, candidates)


def features(candidate: str) -> str:
    """Build SQL for a feature vector describing a candidate's format and context."""
    before, value, after = (f"{candidate}.around[{i}]" for i in range(3))
    cue_cases = (
        rf"WHEN {kind} THEN {before} RLIKE r'(?i)\b({cues})\b'"
        for kind, cues in enumerate(CUES.values())
    )
    feature_exprs = (
        *(f"{candidate}.kind = {kind}" for kind in range(len(KINDS))),
        f"{candidate}.valid",
        f"length({value})",
        f"regexp_count({value}, '[0-9]')",
        f"regexp_count({value}, '[ ./:-]')",
        f"{value} RLIKE '[(-]'",
        rf"{before} RLIKE r'([\w#$/=]|[0-9][ .,-])\z' OR {after} RLIKE r'^([\w%]|[ .,-][0-9])'",
        f"CASE {candidate}.kind {' '.join(cue_cases)} END",
        rf"{before} RLIKE r'(?i)\b({_NON_PII_CUES})\b'",
        rf"{before} RLIKE r'(?i)\b(i|me|my|his|her|their|your|our)\b'",
        rf"{before} RLIKE r'{_TITLE_PATTERN}\z'",
        rf"{before} RLIKE r'(?i)\b(the|in|near|at|san|saint|st\.?) \z'",
        rf"{value} RLIKE r'\b({'|'.join(NON_PERSON_WORDS)})\b|^({_TITLE_PATTERN}|(?i:{CUES['name']}) )'",
        rf"{after} RLIKE r'^,? ((said|says|told|wrote|asked|lives|died|was born|who|aged)\b|[0-9][0-9],)'",
    )
    return f"array({', '.join(f'double({expr})' for expr in feature_exprs)})"
