"""Bounded-space online packing of tokenised documents into fixed-length windows.

Each task reads its documents once, in order, and keeps a fixed number of open
windows.  A piece goes to the open window that it fills best; when none has
room, the fullest window is closed.  What is open at the end of every task is
packed again, longest piece first, by a few merging tasks.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import bisect_left, insort
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import write_table
from .arrays import WHITE, hash_spans, text_parts

_PART_BYTES = 32 << 20
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: First bytes of characters that are not white space; E1 to E3 and C2 begin some that are.
_INK = np.zeros(256, bool)
_INK[0x21:0x7F] = True
_INK[0xC3:0xF8] = True
_INK[0xE1:0xE4] = False

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=2)
def load_encoder(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a ``tokenizers`` JSON file as a rank encoder.

    In such a vocabulary an id is also the merge's rank, so both give the same ids.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in content.get("added_tokens", ())}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode(data: np.ndarray, offsets: np.ndarray, encoder: tiktoken.Encoding) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts one after the other, and where each text's begin.

    Of the white space before a visible character, the last one never shares a
    token with what precedes it.  So texts are cut before it where it is a space
    or line feed, and every distinct cut is encoded once.  A special token that a
    text spells out ends the text before it, with all of its white space.
    """
    if not data.size:
        return np.zeros(0, np.uint32), np.zeros(offsets.size, np.int64)
    cut = np.zeros(data.size + 1, bool)
    ink = _INK[data[1:]]
    ink[offsets[(offsets > 0) & (offsets < data.size)] - 1] = False  # the next text's first character
    cut[:-2] = ((data[:-1] == 32) | (data[:-1] == 10)) & ink
    raw = data.tobytes()
    if encoder.special_tokens_set:
        special = re.compile(b"|".join(re.escape(t.encode()) for t in sorted(encoder.special_tokens_set, key=len, reverse=True)))
        for found in special.finditer(raw):
            start, end = found.span()
            if start and np.searchsorted(offsets, start, "right") == np.searchsorted(offsets, end, "left"):  # within one text
                cut[start - 1:start + 1] = cut[start - 1] and not WHITE[data[start - 1]], True
    cut[offsets] = True
    at = np.flatnonzero(cut)
    code, kinds = pd.factorize(hash_spans(data, at[:-1], at[1:]))
    example = np.empty(len(kinds), np.int64)
    example[code[::-1]] = np.arange(code.size)[::-1]
    encode_one = encoder.encode
    ids = [encode_one(raw[a:b].decode("utf-8", "replace"), allowed_special="all")
           for a, b in zip(at[example].tolist(), at[example + 1].tolist())]
    count = np.fromiter(map(len, ids), np.int64, len(ids))
    flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(count.sum()))
    size = count[code]
    end = np.cumsum(size)
    shift = (np.cumsum(count) - count)[code] - (end - size)
    tokens = flat[np.repeat(shift, size) + np.arange(end[-1])]
    return tokens, np.concatenate([[0], end])[np.searchsorted(at, offsets)]


class Windows:
    """Open windows of one task, by free room; closed ones are handed to ``close``."""

    def __init__(self, length: int, most_open: int, close):
        self.length, self.most_open, self.close = length, most_open, close
        self.room: list[tuple[int, int]] = []
        self.pieces: dict[int, list] = {}
        self.made = 0

    def add(self, size: int, piece) -> None:
        i = bisect_left(self.room, (size, -1))
        if i < len(self.room):
            room, window = self.room.pop(i)
        else:
            if len(self.room) >= self.most_open:
                _, full = self.room.pop(0)
                self.close(full, self.pieces.pop(full))
            room, window = self.length, self.made
            self.made += 1
            self.pieces[window] = []
        self.pieces[window].append((piece, self.length - room))
        if room == size:
            self.close(window, self.pieces.pop(window))
        else:
            insort(self.room, (room - size, window))


def pack_documents(
    documents: DataFrame, tokenizer_path: str, length: int = 1024, end_id: int = 0, open_windows: int = 64,
    merged_tasks: int = 256, keep_ids: bool = True,
) -> DataFrame:
    """Pieces of documents (``doc_id``, ``text``) and their places in windows of ``length`` tokens.

    A document is its tokens and then ``end_id``; one longer than a window is
    cut into full windows and a rest.  A null or empty text is ``end_id``
    alone, and every row is packed, repeated ids too.  With ``keep_ids`` each
    piece carries its ids as little-endian unsigned 32-bit integers in ``ids``.
    Leftovers of up to ``merged_tasks`` reading tasks are merged together.
    """
    schema = PIECE + (", ids binary" if keep_ids else "")

    def pack(batches):
        encoder, task = load_encoder(tokenizer_path), TaskContext.get().partitionId()
        done: list[tuple] = []

        def close(window, pieces, key=task << 32):
            done.extend((*piece[:5], key | window, offset, *piece[5:]) for piece, offset in pieces)

        windows = Windows(length, open_windows, close)
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for first, end, data, offsets in text_parts(batch.column("text"), _PART_BYTES):
                tokens, bounds = encode(data, offsets, encoder)
                tokens = np.insert(tokens, bounds[1:], end_id).astype("<u4")
                bounds = (bounds + np.arange(bounds.size)).tolist()
                view = memoryview(tokens).cast("B")
                for doc_id, a, b in zip(ids[first:end], bounds, bounds[1:]):
                    for start in range(a, b, length):
                        stop = min(start + length, b)
                        own = view[4 * start:4 * stop]
                        piece = (doc_id, start - a, stop - start, zlib.crc32(own), b - a)
                        windows.add(stop - start, (*piece, bytes(own)) if keep_ids else piece)
            if done:
                yield _pieces(done, False, keep_ids)
                done.clear()
        for window, pieces in windows.pieces.items():
            close(window, pieces)
        if done:
            yield _pieces(done, True, keep_ids)

    def merge(key, rows):
        done: list[tuple] = []

        def close(window, pieces):
            done.extend(((1 << 62) | (int(key[0]) << 32) | window, offset, i) for i, offset in pieces)

        windows = Windows(length, len(rows) + 1, close)
        for i in np.argsort(-rows["length"].to_numpy(), kind="stable"):
            windows.add(int(rows["length"].iat[i]), i)
        for window, pieces in windows.pieces.items():
            close(window, pieces)
        rows = rows.iloc[[row[2] for row in done]].copy()
        rows["sequence_id"], rows["offset"] = [row[0] for row in done], [row[1] for row in done]
        return rows.drop(columns=["left"])

    spark = documents.sparkSession
    placed, _ = write_table(documents.select("doc_id", "text").mapInArrow(pack, schema + ", left boolean"), spark, "packed")
    group = F.shiftright("sequence_id", 32) / merged_tasks
    merged = placed.where("left").groupBy(group.cast("long").alias("group")).applyInPandas(merge, schema)
    return placed.where("not left").drop("left").unionByName(merged)


def _pieces(rows: list[tuple], left: bool, keep_ids: bool) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * keep_ids
    types = [pa.int64()] * 7 + [pa.binary()] * keep_ids
    columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
    return pa.RecordBatch.from_arrays([*columns, pa.array([left] * len(rows))], [*names, "left"])
