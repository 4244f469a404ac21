"""The word index and the search for repeated windows against plain enumeration."""

import numpy as np
import pytest

from tablerules.llm.fm_index import FMIndex, repeated_windows, suffix_order


def _texts(seed, letters=3, count=12, longest=25):
    draw = np.random.default_rng(seed)
    texts = [draw.integers(1, letters + 1, draw.integers(1, longest)) for _ in range(count)]
    return texts, np.concatenate(texts), np.array([len(t) for t in texts])


@pytest.mark.parametrize("seed", range(5))
def test_suffixes_are_in_order(seed):
    text = np.append(_texts(seed)[1], 0)
    order = suffix_order(text)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


@pytest.mark.parametrize("seed", range(5))
def test_backward_search_counts_places(seed):
    texts, text, lengths = _texts(seed)
    index = FMIndex(text, lengths)
    for pattern in ([1], [2, 1], [1, 1, 3], [3, 2, 1, 2]):
        low, high = np.array([0]), np.array([index.all])
        for word in reversed(pattern):
            low, high = index.extend(np.array([word]), low, high)
        places = sum(t[i:i + len(pattern)].tolist() == pattern for t in texts for i in range(len(t)))
        assert (high - low)[0] == places


@pytest.mark.parametrize("window", [1, 3, 6])
@pytest.mark.parametrize("seed", range(12))
def test_repeated_windows(seed, window):
    texts, text, lengths = _texts(seed, letters=2 + seed % 4)
    places = {}
    for i, t in enumerate(texts):
        for j in range(len(t) - window + 1):
            places.setdefault(tuple(t[j:j + window]), []).append((i, j))
    expected = {p for at in places.values() if len(at) > 1 for p in at}
    found = repeated_windows(text, lengths, window)
    begin = np.cumsum(lengths) - lengths
    assert {(i, j) for i, t in enumerate(texts) for j in range(len(t)) if found[begin[i] + j]} == expected
