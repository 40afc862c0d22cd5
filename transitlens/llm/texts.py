"""Helpers shared by the text operators that run Python on Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_CHARS = 2_000_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def blocks(texts: pa.Array, chars: int = BLOCK_CHARS) -> Iterator[list[str]]:
    """The texts of an Arrow batch in lists of about ``chars`` characters (null: empty).

    The words of one list are held at a time, so a batch of long texts needs
    little more memory than a batch of short ones.
    """
    block, size = [], 0
    for text in texts:
        block.append(text.as_py() or "")
        size += len(block[-1])
        if size >= chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def list_array(values: np.ndarray, lengths: list[int]) -> pa.Array:
    """An Arrow list array whose rows take ``lengths`` values each, in order."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


class WordCache(dict):
    """What was computed for a word or fragment, kept for later batches.

    It is emptied when it holds ``most`` entries, so memory stays bounded; the
    frequent words are back after one batch.
    """

    def __init__(self, compute, most: int = 500_000):
        super().__init__()
        self.compute, self.most = compute, most

    def fill(self, rows: list[list]) -> None:
        """Make sure that every word of ``rows`` has an entry."""
        if len(self) > self.most:
            self.clear()
        missing = list(set().union(*rows).difference(self))
        if missing:
            self.update(zip(missing, self.compute(missing), strict=True))
