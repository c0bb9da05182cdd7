"""Labelled sentences for training the default PII model. All names and numbers are synthetic."""

import random
import string

from marketbook.llm.pii_names import GIVEN_NAMES, NON_PERSON_WORDS, TITLES

EXAMPLES_PER_KIND = 450

# Placeholders: # is any digit, ^ a digit from 2 to 8, ~ a hex digit, * an uppercase letter and {word} a random word.
# Per kind: unambiguous formats, formats that need a context cue, and sentences that provide the cue.
_TEMPLATES_BY_KIND = {
    "email": (
        (
            "{word} [at] {word} [dot] com",
            "{word}.{word}(at){word}(dot)org",
            "{word}## @ {word} dot net",
        ),
        ("{word} at {word} dot com", "{word}.{word} AT {word} DOT org"),
        (
            "Email me: {}",
            "You can write to {} any time.",
            "Contact {} for details.",
            "e-mail {}",
        ),
    ),
    "ip": (
        ("2001:db8:~~~~:~~~~:~~~~:~~~:~~~~:~~~~", "2001:db8::~~~~:~~~"),
        (),
        ("The visitor connected from {}.", "client ip {}", "My address is {} now."),
    ),
    "card": (
        (),
        (
            "4### #### #### ####",
            "5###-####-####-####",
            "4###############",
            "37## ###### #####",
        ),
        ("My credit card is {}.", "Visa {} expires soon.", "card number: {}"),
    ),
    "phone": (
        ("(^##) ^##-####", "^##-^##-####", "(0##) #### ####"),
        ("^##.^##.####", "^#########", "0#### ######", "0## ### ####", "0###/#######"),
        (
            "Call me on {}.",
            "Tel: {}",
            "Her mobile is {}, day or night.",
            "phone {}",
            "Reach us at {} today.",
        ),
    ),
    "ssn": (
        ("^##-^#-^###",),
        ("^##^#^###", "^## ^# ^###"),
        ("SSN: {}", "His social security number is {}.", "taxpayer {} filed late."),
    ),
    "iban": (
        ("{iban}",),
        ("DE## #### #### #### #### ##", "NL##BANK##########"),
        ("IBAN {}", "Transfer the rent to {}.", "My account: {}"),
    ),
    "birth_date": (
        (),
        (
            "19##-0^-1#",
            "200#-0^-2^",
            "^/1#/19##",
            "1#.0^.19##",
            "^ March 19##",
            "2^ Oct 200#",
            "May 1#, 19##",
        ),
        (
            "She was born on {}.",
            "Date of birth: {}",
            "DOB {}",
            "My birthday is {}, by the way.",
        ),
    ),
    "address": (
        ("^## {Word} Street", "^# {Word} {Word} Road", "^### {Word} Ave"),
        ("^ {Word} Way",),
        ("He lives at {}.", "Ship to {}, please.", "Home address: {}"),
    ),
    "passport": (
        (),
        ("*########", "**#######", "*#######", "*##*#####", "^########"),
        ("Passport no. {}", "Her passport {} has expired.", "travel document: {}"),
    ),
    "name": (
        (
            "{Given} {Word}",
            "{Given} *. {Word}",
            "{Given} van {Word}",
            "{Given} {Word} {Word}",
        ),
        ("{Word} {Word}", "{Word} {Word}-{Word}"),
        (
            "My name is {}.",
            "Dear {},",
            "Signed: {}",
            "ask {Title} {} first",
            "{} said no.",
            "with {}, who left",
        ),
    ),
}

# Capitalised phrases, their context sentences, and whether the phrase is a person's name in that context.
_CAPITALISED_TEMPLATES = (
    (("{Word}",), ("{Title}. {} will come.", "We saw {Title} {} there."), True),
    (
        ("{Word} {Thing}", "{Given} {Word} {Thing}"),
        ("{}", "Contact {} today.", "Dear {},", "{} said no."),
        False,
    ),
    (
        ("{Word} {Word}", "{Word} {Word} {Word}"),
        ("It is in {}.", "See the {} first.", "Contact us at {}."),
        False,
    ),
)

_HARD_NEGATIVE_FORMATS = (
    "1#:^#:0#",
    "~~:~~:~~:~~:~~:~~",
    "^.9##.###.^",
    "+^ ###",
    "978-#-###-#####-#",
    "AB##########",
)
_NEUTRAL_CONTEXTS = (
    "{}",
    "{word} {word} {} {word}.",
    "See {} and the rest.",
    "It was {}, they said.",
    "{Word}. {} {Word} {word}",
)
_NON_PII_CONTEXTS = (
    "Order {} has shipped.",
    "Your invoice {} is due.",
    "ISBN {}",
    "Version {} is out.",
    "serial no. {}",
    "See section {} below.",
    "Tracking: {}",
    "Last updated {}.",
    "Call about ticket {}.",
    "The total came to {} units.",
    "item_{}_b",
    "https://example.com/p?id={}",
)


def _generate_iban(rng: random.Random) -> str:
    account = "".join(rng.choices(string.digits, k=18))
    compact = f"DE{98 - int(account + '131400') % 97:02d}{account}"
    return rng.choice(
        [compact, " ".join(compact[i : i + 4] for i in range(0, len(compact), 4))]
    )


def _fill_template(template: str, rng: random.Random) -> str:
    for _ in range(template.lower().count("{word}")):
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        template = template.replace("{word}", word, 1).replace(
            "{Word}", word.title(), 1
        )
    for placeholder, words in (
        ("{Given}", GIVEN_NAMES),
        ("{Title}", TITLES),
        ("{Thing}", NON_PERSON_WORDS),
    ):
        template = template.replace(placeholder, rng.choice(words))
    charsets = {
        "#": string.digits,
        "^": "2345678",
        "~": "0123456789abcdef",
        "*": string.ascii_uppercase,
    }
    return "".join(rng.choice(charsets.get(char, char)) for char in template).replace(
        "{iban}", _generate_iban(rng)
    )


def generate_seed_examples(seed: int = 0) -> list[dict]:
    """Generate rows of `text` with labelled PII `spans`. The output is deterministic for a given seed."""
    rng, examples = random.Random(seed), []
    for kind, (unambiguous, ambiguous, cue_contexts) in _TEMPLATES_BY_KIND.items():
        cases = [
            (unambiguous + ambiguous, cue_contexts, True),
            (unambiguous, _NEUTRAL_CONTEXTS, True),
            (ambiguous, _NEUTRAL_CONTEXTS, False),
            (
                ambiguous + (unambiguous if kind in ("phone", "ssn") else ()),
                _NON_PII_CONTEXTS,
                False,
            ),
            (_HARD_NEGATIVE_FORMATS, _NEUTRAL_CONTEXTS + _NON_PII_CONTEXTS, False),
            *(_CAPITALISED_TEMPLATES if kind == "name" else ()),
        ]
        for formats, contexts, is_pii in rng.choices(
            [case for case in cases if case[0]], k=EXAMPLES_PER_KIND
        ):
            before, after = (
                _fill_template(part, rng) for part in rng.choice(contexts).split("{}")
            )
            value = _fill_template(rng.choice(formats), rng)
            span = {"kind": kind, "start": len(before), "end": len(before + value)}
            examples.append({"text": before + value + after, "spans": [span] * is_pii})
    return examples
