"""Market question parsing: detect asset price questions, classify their time horizons and extract price targets."""

from marketbook.functions.times import SECONDS_PER_DAY

MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# Lowercase phrases that identify price questions (prefix and suffix around the asset name) and hourly markets.
PRICE_PHRASES = (("will the price of ", " be "), ("", " up or down"), ("will ", ""))
HOURLY_PHRASES = ("pm et", "am et")

SHORT_TERM = "Short-term"
MEDIUM_TERM = "Medium-term"
LONG_TERM = "Long-term"
IGNORED = "Ignore"

# Inclusive lower bound of each sentiment band. The maximum score is 100.
SENTIMENT_BANDS = {
    "Strongly Bearish": 0,
    "Bearish": 15,
    "Slightly Bearish": 30,
    "Neutral": 45,
    "Slightly Bullish": 55,
    "Bullish": 70,
    "Strongly Bullish": 85,
}

# Price target extraction rules, in order of precedence:
# (trigger phrases, regex, capture groups containing the amounts, offset added to their mean).
TARGET_RULES = (
    (("dip to $", "reach $"), r"(?U)\$\s?([0-9,]+K?)", (1,), 0),
    (("be less than $",), r"(?i)less than \$([0-9,]+K?)", (1,), -1),
    (("be greater than $",), r"(?i)greater than \$([0-9,]+K?)", (1,), 1),
    (("be between $",), r"(?i)between \$([0-9,]+K?) and \$([0-9,]+K?)", (1, 2), 0),
)
NO_DIRECTION, NO_TARGET = 0, -1


def _contains_any(question: str, *phrases: str) -> str:
    return (
        "("
        + " OR ".join(f"contains(lower({question}), {phrase})" for phrase in phrases)
        + ")"
    )


def is_price_question(question: str, asset: str) -> str:
    """Check whether the question is about the asset's price, excluding hourly markets.

    Matching is by substring and ignores case and word boundaries.
    """
    asset_name = f"lower({asset})"
    has_price_phrase = _contains_any(
        question,
        *(
            f"concat('{prefix}', {asset_name}, '{suffix}')"
            for prefix, suffix in PRICE_PHRASES
        ),
    )
    has_asset_and_month = f"{_contains_any(question, asset_name)} AND lower({question}) RLIKE 'in ({'|'.join(MONTHS)})'"
    return f"(({has_price_phrase} OR {has_asset_and_month}) AND NOT {_contains_any(question, *map(repr, HOURLY_PHRASES))})"


def has_no_price_target(question: str, asset: str) -> str:
    """Check for up-or-down and asset purchase questions, which have no price target."""
    return _contains_any(
        question, "'up or down'", f"concat('purchase ', lower({asset}))"
    )


def classify_horizon(question: str, asset: str, end_time: str, as_of: str) -> str:
    """Classify the time horizon by the number of whole days from `as_of` to `end_time`.

    Under 7 is short-term, up to 30 is medium-term, and anything else is long-term. Questions that match
    `has_no_price_target` are labeled `IGNORED`.
    """
    days = f"floor((unix_micros({end_time}) - unix_micros({as_of})) / {SECONDS_PER_DAY * 1_000_000})"
    return f"""CASE WHEN {has_no_price_target(question, asset)} THEN '{IGNORED}'
                    WHEN {days} < 7 THEN '{SHORT_TERM}'
                    WHEN {days} <= 30 THEN '{MEDIUM_TERM}'
                    ELSE '{LONG_TERM}' END"""


def parse_dollar_amount(amount: str) -> str:
    """Parse an amount such as `90,000` or `110K`, returning null if it has no digits or overflows."""
    digits = f"try_cast(translate({amount}, ',Kk', '') AS bigint)"
    return f"try_multiply({digits}, IF({amount} ILIKE '%k', 1000, 1))"


def price_target(question: str, asset: str) -> str:
    """Extract the whole-dollar price target. Return 0 if the question type has none, or -1 if it cannot be parsed.

    Amounts are digits and commas with an optional K. Parsing stops at a decimal point or any other suffix, so
    `$112.5K` is parsed as 112.
    """
    cases = [f"WHEN {has_no_price_target(question, asset)} THEN {NO_DIRECTION}"]
    for phrases, pattern, groups, offset in TARGET_RULES:
        amounts = (
            parse_dollar_amount(f"regexp_extract({question}, r'{pattern}', {group})")
            for group in groups
        )
        amount_sum = " + ".join(
            f"cast({amount} AS decimal(20, 0))" for amount in amounts
        )
        condition = f"{_contains_any(question, *map(repr, phrases))} AND {question} RLIKE r'{pattern}'"
        cases.append(
            f"WHEN {condition} THEN try_add(({amount_sum}) DIV {len(groups)}, {offset})"
        )
    return f"coalesce(CASE {' '.join(cases)} END, {NO_TARGET})"


def classify_sentiment(score: str) -> str:
    """Map a score to its sentiment band. Return `Invalid` outside 0 to 100, or null for a null score."""
    cases = " ".join(
        f"WHEN {score} >= {min_score} THEN '{band}'"
        for band, min_score in reversed(SENTIMENT_BANDS.items())
    )
    return f"CASE WHEN {score} NOT BETWEEN 0 AND 100 THEN 'Invalid' {cases} END"
