"""Look words up once per distinct word, for vocabularies that work word by word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def ids_by_word(texts: pa.Array, ids_of: Callable[[list[str]], list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenated ids of ``texts`` and, for each text, where its ids end.

    ``texts`` holds no nulls. It is split at every space, and ``ids_of`` gets the
    distinct parts and returns the 32-bit ids of each. The second result begins
    with 0, so text ``i`` has ``ids[ends[i]:ends[i + 1]]``.
    """
    parts = pc.split_pattern(texts, " ")
    distinct = parts.flatten().dictionary_encode()
    codes = distinct.indices.to_numpy()
    found = ids_of(distinct.dictionary.to_pylist())
    sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
    starts = np.cumsum(sizes) - sizes
    own = sizes[codes]
    ends = np.concatenate([[0], np.cumsum(own)])
    at = np.repeat(starts[codes] - ends[:-1], own) + np.arange(ends[-1])
    ids = np.frombuffer(b"".join(found), dtype="<i4")[at]
    offsets = parts.offsets.to_numpy()
    return ids, ends[offsets - offsets[0]]


def groups(texts: pa.Array, chars: int) -> list[pa.Array]:
    """Consecutive slices of a string array with about ``chars`` bytes each."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    if not len(sizes):
        return []
    cuts = np.flatnonzero(np.diff(sizes // chars)) + 1
    return [texts.slice(a, b - a) for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)])]
