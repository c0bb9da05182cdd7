"""Property-based tests of the array helpers against pure Python reference implementations."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marketbook.llm import arrays

no_deadline = settings(deadline=None)


@no_deadline
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 7))
def test_rebatch_by_key_never_splits_a_group(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    batch_keys = [
        table["key"].to_pylist()
        for table in arrays.rebatch_by_key(iter(batches), "key")
    ]
    assert sum(batch_keys, []) == sorted(keys) and all(
        left[-1] < right[0] for left, right in pairwise(batch_keys)
    )


@no_deadline
@given(st.lists(st.none() | st.text("ab\0é \n\x0b\xa0", max_size=40), max_size=8))
def test_word_hashes_match_iff_words_match(texts):
    hashes, offsets = arrays.hash_words(
        *arrays.to_utf8_bytes(pa.array(["skipped", *texts], pa.string())[1:])
    )
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, words))
    assert (
        len(set(zip(sum(words, []), hashes)))
        == len(set(sum(words, [])))
        == len(set(hashes))
    )


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6)), max_size=8))
def test_merge_spans_returns_union_of_spans(spans):
    coverage_mask = "".join(
        "x" if any(0 <= pos - start < size for start, size in spans) else " "
        for pos in range(40)
    )
    starts, sizes = np.array(spans, int).reshape(-1, 2).T
    assert list(zip(*arrays.merge_spans(starts, starts + sizes))) == [
        run.span() for run in re.finditer("x+", coverage_mask)
    ]
