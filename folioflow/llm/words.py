"""Texts as places in a table of distinct marked words.

A marked word is a stretch of text from the spaces before it to its end. Where
no token can cross from one marked word into the next, each distinct one is
worked on once and its result is joined back by position. The table belongs
to one block of text in one task: a table of the whole corpus would have to
shuffle every word of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .common import text_buffer

SPACE = 0x20


class WordTable(NamedTuple):
    """Distinct marked words, the word at every position of every text, and where each text's positions begin."""

    words: pa.Array
    places: np.ndarray
    begins: np.ndarray


def after_visible(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each place ``at`` is none of Unicode's white space."""
    one, two, three = (data[np.maximum(at - i, 0)] for i in (1, 2, 3))
    ascii_space = (one == SPACE) | ((one >= 0x09) & (one <= 0x0D)) | ((one >= 0x1C) & (one <= 0x1F))
    two_bytes = (two == 0xC2) & ((one == 0x85) | (one == 0xA0))
    blanks = (three == 0xE2) & (((two == 0x80) & (((one >= 0x80) & (one <= 0x8A)) | (one == 0xA8) | (one == 0xA9) | (one == 0xAF))) | ((two == 0x81) & (one == 0x9F)))
    return ~(ascii_space | two_bytes | blanks | ((three == 0xE3) & (two == 0x80) & (one == 0x80)) | ((three == 0xE1) & (two == 0x9A) & (one == 0x80)))


def after_unmarked(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each place ``at`` is neither a space nor U+2581, which marks one."""
    one, two, three = (data[np.maximum(at - i, 0)] for i in (1, 2, 3))
    return (one != SPACE) & ~((three == 0xE2) & (two == 0x96) & (one == 0x81))


def marked_words(texts: pa.Array, *may_end: Callable[[np.ndarray, np.ndarray], np.ndarray], prefix: bool = False) -> WordTable:
    """Cut ``texts`` before each space at which all rules ``may_end`` let a word end.

    ``prefix`` puts a space before every text. Null and empty texts have no words.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    if prefix:
        marked = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string()))
        texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, marked)
    data, offsets = text_buffer(texts)
    cut = np.flatnonzero(data == SPACE)
    for rule in may_end:
        cut = cut[rule(data, cut)]
    begins = np.zeros(len(data), bool)
    begins[cut] = begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts, len(data)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data)))
    table = words.dictionary_encode()
    return WordTable(table.dictionary, table.indices.to_numpy(), np.searchsorted(starts, offsets))


def joined_back(results: Iterable, table: WordTable, dtype=np.int32) -> tuple[np.ndarray, np.ndarray]:
    """The values of each distinct word's list in ``results`` at every position of the texts, and where each text's begin."""
    results = list(results)
    sizes = np.fromiter(map(len, results), np.int64, len(results))
    return repeated(np.fromiter(chain.from_iterable(results), dtype, int(sizes.sum())), sizes, table)


def repeated(flat: np.ndarray, sizes: np.ndarray, table: WordTable) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`joined_back`, from all lists in one array and their lengths."""
    own = sizes[table.places]
    ends = np.concatenate([[0], np.cumsum(own)])
    first = (np.cumsum(sizes) - sizes)[table.places]
    index = np.arange(ends[-1]) + np.repeat(first - ends[:-1], own)
    return flat[index], ends[table.begins]


def joined_bytes(lists: pa.Array, entries: pa.Array) -> tuple[memoryview, list[int], list[int]]:
    """The bytes of all id lists one after another, by the ``entries`` of a vocabulary, and where each list's begin and end."""
    found = entries.take(lists.flatten())
    places = np.concatenate([[0], np.cumsum(pc.binary_length(found).to_numpy(zero_copy_only=False))])
    ends = places[np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))].tolist()
    return memoryview(found.buffers()[2] or b""), [0, *ends[:-1]], ends
