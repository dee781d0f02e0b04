"""Executor-side word splitting. Words are byte sequences delimited by ASCII whitespace, as in ``bytes.split``."""

from collections.abc import Iterator

import numpy as np

BLOCK_WORDS = 16_384


def find_word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word."""
    data = np.frombuffer(text, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    bounds = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return bounds[::2], bounds[1::2]


def iter_word_blocks(
    text: bytes, window_size: int
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield a text's words in bounded-size blocks, each with the index of its first word.

    Blocks overlap so that every window of ``window_size`` words is in exactly one. A shorter text is a single block.
    """
    if len(text) <= 2 * BLOCK_WORDS:
        yield 0, text.split()
        return
    starts = np.append(find_word_bounds(text)[0], len(text))
    word_count = len(starts) - 1
    for word_offset in range(0, max(1, word_count - window_size + 1), BLOCK_WORDS):
        yield word_offset, text[
            starts[word_offset] : starts[
                min(word_count, word_offset + BLOCK_WORDS + window_size - 1)
            ]
        ].split()
