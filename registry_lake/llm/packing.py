"""Tokenize documents and pack them into training sequences with little padding.

Overlong documents are first cut into full windows. The remainders are packed by
best-fit decreasing: longest piece first, each into the open sequence with the
least room that still takes it. A segment tree over the remaining capacities
finds that sequence in a few steps. Large inputs are packed in independent
groups, whose few part-filled last sequences are the only extra padding.
"""

from __future__ import annotations

import math
import re
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from registry_lake.llm.tables import ship_package
from registry_lake.llm.text_arrays import text_slices

GROUP_DOCUMENTS = 10_000
_CACHED_WORDS = 600_000

_LETTERS_FIRST = re.compile(rb"([A-Za-z\x80-\xff]+)([^A-Za-z0-9'\x80-\xff]*)")
_SHOWN = {*range(33, 127), *range(161, 173), *range(174, 256)}
#: Byte-level vocabularies write bytes without a visible character as characters from 256 on.
_BYTE_CHARS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _SHOWN)}


class _WordIds(dict):
    """Ids by word, as little-endian unsigned 32-bit numbers; a new word is encoded when first looked up.

    Latin letters and the punctuation after them are separate for the tokenizer,
    so they are looked up apart.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__({b"": b""})
        self._tokenizer, self._model = tokenizer, tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        parts = _LETTERS_FIRST.fullmatch(word)
        letters = parts[1].decode() if parts else ""
        # Other scripts have rules for case and composed letters, which are left to the tokenizer.
        if not letters or not letters.isascii() and not (letters.isalpha() and max(letters) < "\u0130"):
            ids = self._tokenizer.encode(word.decode(), add_special_tokens=False).ids
            found = struct.pack(f"<{len(ids)}I", *ids)
        elif parts[2] or not letters.islower():
            found = self[letters.lower().encode()] + self[parts[2]]
        else:
            shown = letters if letters.isascii() else word.decode("latin-1").translate(_BYTE_CHARS)
            ids = [token.id for token in self._model.tokenize(shown)]
            found = struct.pack(f"<{len(ids)}I", *ids)
        self[word] = found
        return found


def _words(text: bytes) -> list[bytes]:
    # Before a combining mark (lead bytes CC and CD), case decides which letters are composed.
    return (text if b"\xcc" in text or b"\xcd" in text else text.lower()).split()


class WordEncoder:
    """Token ids of texts, for tokenizers that lower-case and treat white space only as a separator.

    Such a tokenizer gives every word the same ids wherever it stands, so each
    distinct word is encoded once and then looked up. The names of special tokens,
    as written in the tokenizer's file, become those tokens wherever they occur.
    """

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        added = self._tokenizer.get_added_tokens_decoder().items()
        self._special = {token.content.encode(): struct.pack("<I", i) for i, token in added if token.special}
        names = sorted(self._special, key=len, reverse=True)
        self._special_names = re.compile(b"(" + b"|".join(map(re.escape, names)) + b")") if names else None
        self._tokenizer.encode_special_tokens = True  # what lies between them is ordinary text
        self._ids = _WordIds(self._tokenizer)

    def _encode(self, text: bytes) -> bytes:
        if self._special_names is None or not self._special_names.search(text):
            return b"".join(map(self._ids.__getitem__, _words(text)))
        parts = self._special_names.split(text)
        return b"".join(self._special[part] if i % 2 else b"".join(map(self._ids.__getitem__, _words(part))) for i, part in enumerate(parts))

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        found = [self._encode(text) for text in texts]
        if len(self._ids) > _CACHED_WORDS:  # frequent words are among the latest
            latest = _WordIds(self._tokenizer)
            latest.update((word, self._ids[word]) for word in set(chain.from_iterable(map(_words, texts))))
            self._ids = latest
        return found


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """This process's encoder: later tasks find the words of earlier ones."""
    return WordEncoder(tokenizer_file)


def token_pieces(
    df: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 2, capacity: int = 4096
) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: id, start, length, doc_tokens and token_ids.

    Every document ends with ``end_id``, so an empty or null text has one token.
    ``token_ids`` holds little-endian unsigned 32-bit numbers.
    """
    ship_package(df.sparkSession)
    schema = T.StructType([
        df.schema[id_col], T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("token_ids", T.BinaryType()),
    ])
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for part, texts in text_slices(batches, text_col):
            rows, starts, totals, ids = [], [], [], []
            for row, tokens in enumerate(encoder.encode(texts)):
                tokens += end
                for at in range(0, len(tokens), 4 * capacity):
                    rows.append(row)
                    starts.append(at // 4)
                    totals.append(len(tokens) // 4)
                    ids.append(tokens[at: at + 4 * capacity])
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                 pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(totals, pa.int64()), pa.array(ids, pa.binary())],
                names=schema.names,
            )

    return df.select(id_col, text_col).mapInArrow(pieces, schema)


class RoomTree:
    """A segment tree over remaining capacities: which open sequence has the least room of at least ``n``."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int) -> None:
        self._open[room].append(sequence)
        self._change(room, 1)

    def take(self, n: int) -> tuple[int, int] | None:
        """Remove the tightest sequence with room for ``n`` tokens and return it with its room."""
        node = n + self._leaves
        if not self._count[node]:
            while node > 1 and (node & 1 or not self._count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._count[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._change(room, -1)
        return self._open[room].pop(), room

    def _change(self, room: int, by: int) -> None:
        node = room + self._leaves
        while node:
            self._count[node] += by
            node >>= 1


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Sequence number and offset of every piece; ``lengths`` must not increase."""
    tree, sequences, offsets, opened = RoomTree(capacity), [], [], 0
    for n in lengths:
        found = tree.take(n)
        if found is None:
            found, opened = (opened, capacity), opened + 1
        sequence, room = found
        sequences.append(sequence)
        offsets.append(capacity - room)
        if room > n:
            tree.add(room - n, sequence)
    return sequences, offsets


def pack_pieces(pieces: DataFrame, documents: int, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece.

    ``pieces`` needs the column ``length`` with 1 to ``capacity``; all other columns
    are carried along, but existing ones named ``sequence_id`` or ``offset`` are
    replaced. ``documents`` is about how many documents they come from and sets the
    number of groups. Ties are packed in the order of the other columns.
    """
    ship_package(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    groups = max(1, math.ceil(documents / GROUP_DOCUMENTS))
    names = pieces.columns
    keys = [c for c in names if not isinstance(pieces.schema[c].dataType, (T.BinaryType, T.ArrayType, T.MapType))]
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        number = int(group["_group"].iloc[0])
        order = [c for c in keys if c != "length"]
        group = group.sort_values(["length", *order], ascending=[False, *[True] * len(order)], kind="stable")
        sequences, offsets = best_fit_decreasing(group["length"].tolist(), capacity)
        return group[names].assign(sequence_id=np.array(sequences, dtype=np.int64) + (number << 32), offset=offsets)

    return pieces.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(groups))).groupBy("_group").applyInPandas(pack, schema)
