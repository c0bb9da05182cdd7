"""Join optimizations for cases where Spark's planner cannot detect key skew or a broadcastable side."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbook.functions.sql import to_aliased_columns
from marketbook.sources.scratch import materialize

MAX_BROADCAST_BYTES = 64 << 20
SIEVE_WORDS = 1 << 20


def prepare_for_skew_join(lookup: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join on its grouping key, where the other side may be skewed.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. An aggregate is
    already partitioned by its key, so it would not be shuffled again. Coalescing to more partitions than it has leaves
    the data unchanged, but discards the known output partitioning.
    """
    return lookup.coalesce(1 << 30)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's size as JSON is at most `MAX_BROADCAST_BYTES`.

    Spark would only learn the size after it had started shuffling the other side of the join.
    """
    size_bytes = df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame for joins with a much larger table, and broadcast it if it is small enough."""
    materialized = materialize(prepare_for_skew_join(df))
    return F.broadcast(materialized) if fits_broadcast(materialized) else materialized


def build_key_lookup(keys: DataFrame) -> DataFrame:
    """Deduplicate `keys` and apply `prepare_lookup_table`, for semi and anti joins with a large history table."""
    return prepare_lookup_table(keys.distinct())


def _hash(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(key)})"


def _word(hash_expr: str) -> str:
    return f"pmod(shiftright({hash_expr}, 18), {SIEVE_WORDS})"


def _bloom_mask(hash_expr: str) -> str:
    return (
        "("
        + " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        + ")"
    )


class Sieve:
    """A Bloom filter over a set of keys, used to avoid shuffling most non-matching rows.

    `caught` returns every matching row plus some false positives, so it must be followed by an exact check. Rows with
    equal keys always get the same result. The filter never exceeds `SIEVE_WORDS` rows.
    """

    def __init__(self, hashes: DataFrame, key: Sequence[str]):
        words = hashes.groupBy(*to_aliased_columns(_word=_word("_hash"))).agg(
            *to_aliased_columns(_bits=f"bit_or({_bloom_mask('_hash')})")
        )
        self._words = F.broadcast(materialize(prepare_for_skew_join(words)))
        self._hit = F.expr(
            f"_word = {_word(_hash(key))} AND (~_bits & {_bloom_mask(_hash(key))}) = 0"
        )

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str]) -> "Sieve":
        """Build a Bloom filter over all keys in `df`."""
        return cls(df.select(*to_aliased_columns(_hash=_hash(key))), key)

    @classmethod
    def of_repeats(
        cls, dfs: Sequence[DataFrame], key: Sequence[str], more_than: int = 1
    ) -> "Sieve":
        """Build a Bloom filter over the keys whose total count across `dfs` exceeds `more_than`."""
        hashes = reduce(
            DataFrame.union,
            (df.select(*to_aliased_columns(_hash=_hash(key))) for df in dfs),
        )
        return cls(
            hashes.groupBy("_hash").count().filter(f"count > {more_than:d}"), key
        )

    def caught(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives."""
        return df.join(self._words, self._hit, "left_semi")

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return df.join(self._words, self._hit, "left_anti")


def split_by_keys(
    df: DataFrame, known_keys: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into matched (semi join) and unmatched (anti join) rows against `known_keys`.

    Optimized for wide rows where most match: for those, only the key is shuffled. The key columns must have the same
    types on both sides.
    """
    join_keys = list(key)
    unmatched_filter = Sieve.of(
        df.select(*join_keys).join(known_keys, join_keys, "left_anti"), key
    )
    candidates = unmatched_filter.caught(df)
    candidate_keys = unmatched_filter.caught(known_keys)
    matched = unmatched_filter.passed(df).unionByName(
        candidates.join(candidate_keys, join_keys, "left_semi")
    )
    return matched, candidates.join(candidate_keys, join_keys, "left_anti")


def drop_sparse_duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate wide rows by `key` when duplicates are rare. For most unique rows, only a key hash is shuffled."""
    duplicate_filter = Sieve.of_repeats([df], key)
    return duplicate_filter.passed(df).union(
        duplicate_filter.caught(df).dropDuplicates(list(key))
    )
