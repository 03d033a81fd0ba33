"""Word shingles of whole texts as sorted 64-bit hashes, for use inside Arrow-batched tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

from recordweave.llm.worker_tables import kept


class WordHashes(dict):
    """64-bit hashes by word; hashes are computed once and forgotten together when many words are known."""

    most = 300_000

    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def hashed_words(text: str | None) -> np.ndarray:
    """The words of ``text`` (runs without ASCII white space, A-Z in lower case) as 64-bit hashes."""
    known = kept(WordHashes)
    if len(known) > known.most:
        known.clear()
    words = (text or "").encode("utf-8", "replace").lower().split()
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of every run of ``words`` words; a shorter text is one run, a blank one none."""
    hashes = hashed_words(text)
    size = min(words, len(hashes))
    if not size:
        return hashes
    runs = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        runs = mixed(runs + hashes[i:len(hashes) - size + 1 + i])
    return np.unique(runs)


def texts_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """``(id, text)`` of every row, one text in Python at a time."""
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            yield key, text.as_py()
