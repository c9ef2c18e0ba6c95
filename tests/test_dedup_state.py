import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from loglens.streaming.dedup import covered, merge


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(0, 200), max_size=40), max_size=6))
def test_intervals_hold_exactly_the_seen_positions(batches):
    starts = ends = np.empty(0, dtype=np.int64)
    seen: set[int] = set()
    for batch in batches:
        pos = np.asarray(batch, dtype=np.int64)
        assert covered(starts, ends, pos).tolist() == [p in seen for p in batch]
        starts, ends = merge(starts, ends, pos)
        seen |= set(batch)
        assert np.all(starts <= ends) and np.all(starts[1:] > ends[:-1] + 1)
        expanded = {p for a, b in zip(starts.tolist(), ends.tolist()) for p in range(a, b + 1)}
        assert expanded == seen


def test_contiguous_positions_make_one_interval():
    starts, ends = merge(np.empty(0, np.int64), np.empty(0, np.int64), np.arange(1, 100_001))
    starts, ends = merge(starts, ends, np.arange(100_001, 200_001)[::-1])
    assert starts.tolist() == [1] and ends.tolist() == [200_000]
