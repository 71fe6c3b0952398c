"""Pieces of a SentencePiece model, encoded and decoded through a table of distinct marked words.

In the models this is for, a space becomes the marker U+2581 and no piece has
a marker behind another character. So no piece crosses from one marked word
into the next, and the pieces of a text are those of its words in order.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from .common import blocks
from .words import after_unmarked, joined_back, joined_bytes, marked_words

MARK = "▁"


@lru_cache(maxsize=2)
def processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The segmenter of a model file's content; a model whose pieces may cross words is an error."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    if any(MARK in pieces.id_to_piece(i).lstrip(MARK) for i in range(pieces.get_piece_size())):
        raise ValueError("the model has pieces that cross from one word into the next")
    if pieces.encode("a  b ", out_type=str)[0] != f"{MARK}a" or pieces.decode(pieces.encode("a  b ")) != "a  b ":
        raise ValueError("the model does not keep a text's spaces")
    return pieces


@lru_cache(maxsize=2)
def piece_bytes(model: bytes) -> pa.Array:
    """Each piece's bytes with its markers as spaces; a byte that no text has for ids that stand for none."""
    pieces, entries = processor(model), []
    for i in range(pieces.get_piece_size()):
        name = pieces.id_to_piece(i)
        plain = b"\xff" if pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i) else name.replace(MARK, " ").encode()
        entries.append(bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else plain)
    return pa.array(entries, pa.large_binary())


def word_pieces(model: bytes, words: list[str]) -> list[list[int]]:
    """The pieces of marked words; the segmenter puts the first marker there itself."""
    pieces = processor(model)
    alone = [pieces.piece_to_id(MARK)]
    return [ids or alone for ids in pieces.encode([w[1:] for w in words], num_threads=1)]


def piece_column(model: bytes, text: str = "text") -> Column:
    """The piece ids of ``text`` (array of int), without begin or end ids. Null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        ids, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for part in blocks(texts):
            table = marked_words(texts[part], after_unmarked, prefix=True)
            found, begins = joined_back(word_pieces(model, table.words.to_pylist()), table)
            ids.append(found), sizes.append(np.diff(begins))
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(ids))

    return encoded(F.col(text))


def piece_text_column(model: bytes, ids: str = "ids") -> Column:
    """The text that the piece ids in ``ids`` stand for; a null list stands for an empty text."""

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        text, begins, ends = joined_bytes(lists, piece_bytes(model))
        out = []
        for i, (a, b) in enumerate(zip(begins, ends)):
            try:
                out.append(str(text[a:b], "utf-8").removeprefix(" "))
            except UnicodeDecodeError:  # bytes cut apart, or ids that stand for no text
                out.append(processor(model).decode(lists[i].values.tolist()))
        return pa.array(out, pa.string())

    return decoded(F.col(ids))
