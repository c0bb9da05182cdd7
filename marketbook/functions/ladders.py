"""Expressions for price ladders, which represent one side of an order book as a map from price to size.

Each ladder is stored in one row. Best prices and depth are computed on the map, so most jobs never need to explode it.
"""

from marketbook.functions.casts import to_finite
from marketbook.functions.json_text import to_map_keep_last, parse_json

_PLAIN_NUMBER_PATTERN = r"[0-9]{1,30}+(?:\.[0-9]++)?+"
_PLAIN_ENTRY_PATTERN = f'"{_PLAIN_NUMBER_PATTERN}": ?+{_PLAIN_NUMBER_PATTERN}'
_PLAIN_LADDER_PATTERN = (
    rf"^\{{(?:{_PLAIN_ENTRY_PATTERN}(?:, ?+{_PLAIN_ENTRY_PATTERN})*+)?+\}}\z"
)


def parse_valid_levels(
    levels: str, price_field: str = "price", size_field: str = "size"
) -> str:
    """Parse string levels into numeric `price` and `size` structs, dropping any where either is not a finite number."""
    # Adding zero normalizes -0.0 to 0.0, since a map treats them as the same key.
    parsed_level = f"named_struct('price', {to_finite(f'level.{price_field}')} + 0D, 'size', {to_finite(f'level.{size_field}')})"
    return f"filter(transform({levels}, level -> {parsed_level}), level -> level.price + level.size IS NOT NULL)"


def build_ladder(
    levels: str, price_field: str = "price", size_field: str = "size"
) -> str:
    """Build a ladder from `parse_valid_levels`, keeping the last size for duplicate prices such as 0.5 and 0.50."""
    return to_map_keep_last(
        parse_valid_levels(levels, price_field, size_field), "price"
    )


def parse_ladder(text: str) -> str:
    """Parse a JSON object mapping price to size into a ladder, following the rules of `build_ladder`.

    Invalid JSON and non-object values return null, never a partial ladder.
    """
    return build_ladder(
        f"map_entries({parse_json(text, 'map<string, string>')})", "key", "value"
    )


def parse_plain_ladder(text: str) -> str:
    """Fast path for `parse_ladder` that casts all levels at once and returns null unless all are plain decimals.

    Requires ANSI mode. The result is valid only if it passes `has_distinct_prices`.
    """
    parsed = f"from_json(IF({text} RLIKE r'{_PLAIN_LADDER_PATTERN}', {text}, NULL), 'map<string, double>')"
    return f"cast({parsed} AS map<double, double>)"


def has_distinct_prices(ladder: str) -> str:
    """Check that the ladder has no duplicate prices."""
    return f"array_size(array_distinct(map_keys({ladder}))) = {level_count(ladder)}"


def filter_tradable_levels(ladder: str) -> str:
    """Keep only levels with a positive size."""
    return f"map_filter({ladder}, (price, size) -> size > 0)"


def level_count(ladder: str) -> str:
    """Count the price levels in a ladder."""
    return f"array_size(map_keys({ladder}))"


def highest_price(ladder: str) -> str:
    """Return the highest price (the best bid on a bid ladder), or null if the ladder is empty."""
    return f"array_max(map_keys({ladder}))"


def lowest_price(ladder: str) -> str:
    """Return the lowest price (the best ask on an ask ladder), or null if the ladder is empty."""
    return f"array_min(map_keys({ladder}))"


def total(values: str) -> str:
    """Sum an array of doubles, returning 0 for an empty array."""
    return f"aggregate({values}, 0D, (so_far, number) -> so_far + number)"


def total_shares(ladder: str) -> str:
    """Sum the sizes across all levels."""
    return total(f"map_values({ladder})")


def total_notional(ladder: str) -> str:
    """Sum price times size across all levels."""
    return total(
        f"zip_with(map_keys({ladder}), map_values({ladder}), (price, size) -> price * size)"
    )
