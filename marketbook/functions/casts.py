"""Conversions between strings and typed values. Strings that are invalid for the target type are parsed as null."""

from marketbook.functions.sql import let, is_in

# String representations of null, true and false in the raw tables.
NULL_STRINGS = ("", "nan", "N/A")
TRUE_STRINGS = ("true", "t", "yes", "y", "1")
FALSE_STRINGS = ("false", "f", "no", "n", "0")

_NUMBER_PATTERN = r"^[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


def present(text: str) -> str:
    """Replace missing-value placeholders with null."""
    return f"IF({is_in(text, NULL_STRINGS)}, NULL, {text})"


def to_boolean(text: str) -> str:
    """Parse a boolean, ignoring case."""
    lowercased = f"lower({text})"
    return f"CASE WHEN {is_in(lowercased, TRUE_STRINGS)} THEN true WHEN {is_in(lowercased, FALSE_STRINGS)} THEN false END"


def to_int(text: str) -> str:
    """Parse a 32-bit integer, allowing an all-zero fractional part."""
    return rf"IF({text} RLIKE r'^[+-]?[0-9]+(\.0+)?\z', try_cast(substring_index({text}, '.', 1) AS int), NULL)"


def to_epoch_seconds(text: str) -> str:
    """Parse an unsigned integer as a bigint, allowing an all-zero fractional part."""
    return rf"IF({text} RLIKE r'^[0-9]++(\.0+)?\z', try_cast(substring_index({text}, '.', 1) AS bigint), NULL)"


def to_epoch_millis(text: str) -> str:
    """Parse a digits-only string as a bigint."""
    return rf"IF({text} RLIKE r'^[0-9]++\z', try_cast({text} AS bigint), NULL)"


def to_rounded_epoch(text: str) -> str:
    """Parse an unsigned decimal as a bigint, rounding half to even."""
    rounded = f"try_cast(bround(try_cast({text} AS decimal(38, 19))) AS bigint)"
    return rf"IF({text} RLIKE r'^[0-9]+(\.[0-9]+)?\z', {rounded}, NULL)"


def to_finite(text: str, kind: str = "double") -> str:
    """Parse a finite number in decimal or scientific notation."""
    number = f"try_cast({text} AS {kind})"
    return rf"""CASE WHEN {text} RLIKE r'^[0-9]{{1,30}}+(?:\.[0-9]++)?+\z' THEN {number}
                     WHEN {text} RLIKE r'{_NUMBER_PATTERN}' AND abs({number}) < double('inf') THEN {number} END"""


def format_boolean(value: str) -> str:
    """Format a boolean as `True` or `False` to match the raw tables."""
    return f"CASE {value} WHEN true THEN 'True' WHEN false THEN 'False' END"


def format_plain_decimal(value: str) -> str:
    """Format a double as the shortest round-trip decimal without an exponent, such as 1.0 or 0.00004."""
    candidates = f"transform(sequence(0, 16), places -> format_string(concat('%.', places, 'e'), abs({value})))"
    shortest = f"filter({candidates}, attempt -> double(attempt) = abs({value}))[0]"
    digits = "replace(substring_index(scientific, 'e', 1), '.')"
    point_pos = "(int(substring_index(scientific, 'e', -1)) + 1)"
    formatted = f"""CASE WHEN {point_pos} <= 0 THEN concat('0.', repeat('0', -{point_pos}), {digits})
                       WHEN {point_pos} >= length({digits}) THEN concat(rpad({digits}, {point_pos}, '0'), '.0')
                       ELSE concat(left({digits}, {point_pos}), '.', substr({digits}, {point_pos} + 1)) END"""
    return f"""IF(string({value}) RLIKE 'E|.{{17}}',
                  concat(IF({value} < 0, '-', ''), {let("scientific", shortest, formatted)}),
                  string({value}))"""


def format_fixed_decimal(value: str, scale: int) -> str:
    """Format a number to `scale` decimal places regardless of locale, rounding its exact binary value like printf."""
    # `format_number` matches printf except at half a unit in the last place, such as 0.0005, which it treats as a tie.
    return f"""IF(abs({value}) < 1e-{scale}, format_string('%.{scale}f', {value}),
                  format_number({value}, '0.{"0" * scale}'))"""
