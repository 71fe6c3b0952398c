"""Byte-level BPE as a lazily determinised finite-state transducer.

The merges compile into an automaton that reads one byte after another and
follows every token that may have begun at any earlier byte. The sets of
places it can be in are its deterministic states; each is built when a text
first reaches it and kept. A state knows which tokens may end at this byte.
Exactly one of them continues the encoding of what came before it: the one
that no merge would join with its left neighbour. Tokens on which all
continuations agree are emitted, so the lookahead never exceeds the longest
token plus one block.

The distinct pieces of a block of texts go through the automaton side by side,
one byte of each at a time, in arrays.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from .common import blocks, text_buffer
from .words import WordTable, after_visible, joined_bytes, marked_words, repeated

# How texts are split before encoding; each match is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPLIT = regex.compile(SPLIT_PATTERN)
_PLAIN = r"\A ?([A-Za-zÀ-ÖØ-öø-ſ]+|[0-9]+)\z"  # words that it surely leaves whole

MAX_KEPT = 100_000  # pieces and pairs of neighbours kept; beyond that they are worked out anew
_SLOTS = 20  # bits of a slot's number in a table of answers
_LONG = 64  # bytes; a longer piece is encoded on its own
_TOGETHER = 1 << 15  # shorter pieces encoded side by side
_CHUNK = 4096
_DECODED = 1 << 16  # bytes decoded at once


class _Kept(dict):
    """A dict that fills itself; when it is full, only what has been used since the last time stays."""

    def __init__(self, make):
        self.make, self.older = make, {}

    def __missing__(self, key):
        if len(self) >= MAX_KEPT:
            self.older = dict(self)
            self.clear()
        value = self[key] = self.older.pop(key) if key in self.older else self.make(key)
        return value


class _Answers:
    """A function of whole numbers from 0, applied to arrays.

    Each number has one slot, which keeps the answer given there last; the
    others are worked out one by one. So memory stays the same however many are asked.
    """

    def __init__(self, make):
        self.make = make
        self.asked = np.full(1 << _SLOTS, -1, np.int64)
        self.given = np.zeros(1 << _SLOTS, np.int32)

    @staticmethod
    def _slots(numbers: np.ndarray) -> np.ndarray:
        return (numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOTS)

    def __call__(self, numbers: np.ndarray) -> np.ndarray:
        slots = self._slots(numbers)
        answers = self.given[slots]
        missing = np.flatnonzero(self.asked[slots] != numbers)
        if len(missing):
            new, places = np.unique(numbers[missing], return_inverse=True)
            found = np.fromiter(map(self.make, new.tolist()), np.int32, len(new))
            answers[missing] = found[places]
            slots, first = np.unique(self._slots(new), return_index=True)
            self.asked[slots], self.given[slots] = new[first], found[first]
        return answers


def utf8_parts(parts: Iterable[bytes]) -> Iterator[str]:
    """The text of consecutive parts of its bytes; a character cut between two parts waits for its last byte."""
    reader = codecs.getincrementaldecoder("utf-8")("replace")
    for part in parts:
        yield reader.decode(part)
    yield reader.decode(b"", final=True)


def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from the content of a rank file: a base64 token and its rank in each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


class Transducer:
    """Encodes pieces of text by ``ranks``; every single byte must be a token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.next: dict[tuple[int, int], int] = {}  # the prefix tree: node and byte to node
        self.ends: dict[int, int] = {}  # nodes that are whole tokens
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self.next.setdefault((node, byte), len(self.next) + 1)
            self.ends[node] = rank
        self.seams = _Kept(self._seam)
        self.fits = _Kept(self._fits)
        self.pieces = _Kept(self._piece)
        self.all_steps = _Answers(lambda at: self._step(at >> 8, at & 0xFF))
        self.all_fits = _Answers(self._fits)
        self.steps: dict[int, int] = {}  # state * 256 + byte to the next state; a state is a tree node, its longest place
        self.back = {0: 0}  # the next longest place of a state: the node of its longest proper suffix
        self.depth = {0: 0}
        self.tokens_at: dict[int, list[tuple[int, int]]] = {0: []}  # tokens ending in a state and their lengths, longest first
        self.longest = np.zeros(len(self.next) + 1, np.int32)  # the node of the longest of these tokens
        self.shorter = np.zeros(len(self.next) + 1, np.int32)  # from such a node to that of the next one
        self.token = np.full(len(self.next) + 1, -1, np.int32)  # a node's own token
        self.token[list(self.ends)] = list(self.ends.values())
        self.size = np.zeros(max(self.tokens) + 1, np.int32)  # of each token in bytes
        self.size[list(self.tokens)] = list(map(len, self.tokens.values()))

    def _seam(self, at: tuple[int, int]) -> list[tuple[bytes, int]]:
        """Parts that touch one side of a token (0 left, 1 right) as its merges run, each with the rank that takes it up.

        A token that its own merges do not yield has none.
        """
        token, side = at
        whole = self.tokens[token]
        parts = [whole[i : i + 1] for i in range(len(whole))]
        seam = []
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                return []
            if i == (len(parts) - 2 if side else 0):
                seam.append((parts[-1] if side else parts[0], rank))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [*seam, (whole, 1 << 60)]

    def _fits(self, pair: int) -> bool:
        """Whether no merge ever joins two neighbours: merges run in order of rank, leftmost first."""
        first, second = (pair >> 32) - 1, pair & 0xFFFFFFFF
        right = self.seams[second, 0]
        if first < 0 or not right:
            return bool(right)
        ranks = self.ranks
        for a, a_taken in self.seams[first, 1]:
            for b, b_taken in right:
                rank = ranks.get(a + b)
                if rank is not None and rank < a_taken and rank <= b_taken:
                    return False
        return True

    def _step(self, state: int, byte: int) -> int:
        """The state after one more byte; builds it if no text has reached it before."""
        at = state << 8 | byte
        if at not in self.steps:
            node = self.next.get((state, byte))
            if node is None:
                node = self._step(self.back[state], byte) if state else 0
            elif node not in self.back:
                self.back[node] = back = self._step(self.back[state], byte) if state else 0
                self.depth[node] = self.depth[state] + 1
                own = [(self.ends[node], self.depth[node])] if node in self.ends else []
                self.tokens_at[node] = own + self.tokens_at[back]
                self.longest[node] = node if own else self.longest[back]
                self.shorter[node] = self.longest[back]
            self.steps[at] = node
        return self.steps[at]

    def _piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        if data in self.ranks:
            return (self.ranks[data],)
        out: list[int] = []
        state, last, size = 0, [-1], [0]  # the last token of each prefix that may still matter, and its length
        steps, tokens_at, fits = self.steps, self.tokens_at, self.fits
        for byte in data:
            following = steps.get(state << 8 | byte)
            state = self._step(state, byte) if following is None else following
            for token, length in tokens_at[state]:
                if fits[last[-length] + 1 << 32 | token]:
                    break
            last.append(token)
            size.append(length)
            if len(last) > _CHUNK:
                last, size = self._emit(last, size, self.depth[state], out)
        self._emit(last, size, 0, out)
        return tuple(out)

    def _emit(self, last: list[int], size: list[int], depth: int, out: list[int]) -> tuple[list[int], list[int]]:
        """Move the tokens that every continuation shares to ``out``; a later token begins at most ``depth`` bytes back."""
        ends = set(range(len(last) - 1 - depth, len(last)))
        while len(ends) > 1:
            ends.add((end := max(ends)) - size[end])
            ends.remove(end)
        shared = end = ends.pop()
        sure = []
        while end:
            sure.append(last[end])
            end -= size[end]
        out += reversed(sure)
        return last[shared:], [0, *size[shared + 1 :]]

    def _short_pieces(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of many pieces of ``data`` and their numbers; all pieces go through the automaton side by side.

        The longest pieces come first, so those that still have bytes are always the first ones.
        """
        rows = np.arange(len(sizes)) * (_LONG + 1)
        last = np.full(len(sizes) * (_LONG + 1), -1, np.int32)  # as in _piece: the last token of each prefix
        state = np.zeros(len(sizes), np.int64)
        for done in range(1, int(sizes[0]) + 1 if len(sizes) else 0):
            active = int(np.searchsorted(-sizes, -done, "right"))
            state[:active] = self.all_steps(state[:active] << 8 | data[starts[:active] + done - 1])
            left, node = np.arange(active), self.longest[state[:active]]
            while len(left):
                token = self.token[node]
                before = last[rows[left] + done - self.size[token]].astype(np.int64)
                fit = self.all_fits(before + 1 << 32 | token) > 0
                last[rows[left[fit]] + done] = token[fit]
                left, node = left[~fit], self.shorter[node[~fit]]
        whole = np.flatnonzero((self.token[state] >= 0) & (self.size[self.token[state]] == sizes))
        last[rows[whole] + sizes[whole]] = self.token[state[whole]]  # a piece that is a token stays one, whatever its merges yield

        backwards, counts, left, end = [], np.zeros(len(sizes), np.int64), np.arange(len(sizes)), sizes.copy()
        while len(left):
            token = last[rows[left] + end[left]]
            backwards.append((left, token))
            counts[left] += 1
            end[left] -= self.size[token]
            left = left[end[left] > 0]
        ids, ends = np.zeros(int(counts.sum()), np.int32), np.cumsum(counts)
        for i, (left, token) in enumerate(backwards):
            ids[ends[left] - 1 - i] = token
        return ids, counts

    def encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all ``pieces``, none of them empty, one piece after another, and the number of each piece's."""
        data, offsets = text_buffer(pieces)
        sizes = np.diff(offsets)
        order = np.argsort(-sizes, kind="stable")
        long = int((sizes > _LONG).sum())
        own = [self._piece(pieces[i].as_py()) for i in order[:long].tolist()]
        parts = [(np.fromiter(chain.from_iterable(own), np.int32), np.fromiter(map(len, own), np.int64, long))]
        for i in range(long, len(order), _TOGETHER):
            some = order[i : i + _TOGETHER]
            parts.append(self._short_pieces(data, offsets[some], sizes[some]))
        ids, counts = (np.concatenate(column) for column in zip(*parts))
        places = np.empty(len(order), np.int64)
        places[order] = np.arange(len(order))
        return repeated(ids, counts, WordTable(pieces, places, np.arange(len(order) + 1)))[0], counts[places]

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`encode_pieces`, for words that the split pattern may cut further; each distinct piece is encoded once."""
        plain = pc.match_substring_regex(words, _PLAIN).to_numpy(zero_copy_only=False)
        found = list(map(_SPLIT.findall, words.filter(pa.array(~plain)).to_pylist()))
        counts = np.ones(len(words), np.int64)
        counts[~plain] = np.fromiter(map(len, found), np.int64, len(found))
        both = pa.concat_arrays([words.filter(pa.array(plain)), pa.array(chain.from_iterable(found), pa.large_string())])
        pieces = both.dictionary_encode()
        places = np.empty(len(both), np.int64)
        places[np.argsort(~np.repeat(plain, counts), kind="stable")] = pieces.indices.to_numpy()
        begins = np.concatenate([[0], np.cumsum(counts)])
        ids, begins = repeated(*self.encode_pieces(pieces.dictionary), WordTable(pieces.dictionary, places, begins))
        return ids, np.diff(begins)

    def encode(self, text: str) -> Iterator[int]:
        """The ids of ``text``."""
        return chain.from_iterable(map(self.pieces.__getitem__, _SPLIT.findall(text)))

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """The text of ``ids`` in parts."""
        ids = iter(ids)
        return utf8_parts(iter(lambda: b"".join(map(self.tokens.__getitem__, islice(ids, _CHUNK))), b""))

    @cached_property
    def token_bytes(self) -> pa.Array:
        """Each id's bytes."""
        return pa.array([self.tokens.get(i) for i in range(max(self.tokens) + 1)], pa.large_binary())


@lru_cache(maxsize=2)
def transducer(vocabulary: bytes) -> Transducer:
    """The transducer of a rank file's content; each Python worker builds it once and keeps what it has learnt."""
    return Transducer(read_ranks(vocabulary))


def token_column(vocabulary: bytes, text: str = "text") -> Column:
    """The token ids of ``text`` (array of int). Null and empty texts have no tokens; special tokens are plain text."""

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        encode = transducer(vocabulary).encode_words
        ids, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for part in blocks(texts):
            table = marked_words(texts[part], after_visible)  # the split pattern always begins a piece there
            found, begins = repeated(*encode(table.words), table)
            ids.append(found), sizes.append(np.diff(begins))
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(ids))

    return encoded(F.col(text))


def text_column(vocabulary: bytes, ids: str = "ids") -> Column:
    """The text that the token ids in ``ids`` stand for; bytes that are no valid UTF-8 become U+FFFD."""

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        text, begins, ends = joined_bytes(lists, transducer(vocabulary).token_bytes)
        steps = [range(a, b, _DECODED) for a, b in zip(begins, ends)]
        return pa.array(["".join(utf8_parts(text[i : min(i + _DECODED, own.stop)] for i in own)) for own in steps], pa.string())

    return decoded(F.col(ids))
