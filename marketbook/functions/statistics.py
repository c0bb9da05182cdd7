"""Statistical expressions that return null for zero-variance input instead of an error or floating-point noise."""


def has_multiple_values(value: str) -> str:
    """Build an aggregate that checks whether the group has at least two distinct values."""
    return f"min({value}) < max({value})"


def correlation(x: str, y: str) -> str:
    """Build an aggregate for the Pearson correlation, which is null if either input is constant."""
    return f"IF({has_multiple_values(x)} AND {has_multiple_values(y)}, try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)"


def slope(x: str, y: str) -> str:
    """Build an aggregate for the least-squares slope of `y` on `x`, which is null if `x` is constant."""
    return f"IF({has_multiple_values(x)}, IF({has_multiple_values(y)}, try_divide(covar_pop({x}, {y}), var_pop({x})), 0D), NULL)"


def log_odds(price: str) -> str:
    """Compute the log-odds of a non-null price, clamping the price to [0.01, 0.99] to keep the result finite."""
    probability = f"least(greatest({price}, 0.01D), 0.99D)"
    return f"ln({probability} / (1 - {probability}))"
