"""Find benchmark passages in documents, also with a few characters changed.

With an error budget of k edits, an item is cut into k + 1 pieces: at least one
of them must occur unchanged. One Aho-Corasick pass finds all pieces in a
document, and Myers' bit-parallel edit distance verifies the item around each hit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.llm.tables import ship_package
from registry_lake.llm.text_arrays import NON_WORD, text_slices

ITEMS_PER_PASS = 20_000
#: An item is looked for if it has so many words or, as some scripts have no spaces, so many bytes (nine Chinese characters).
MIN_WORDS, MIN_BYTES = 5, 25
_PLAIN = bytes.maketrans(NON_WORD + bytes(range(65, 91)), b" " * len(NON_WORD) + bytes(range(97, 123)))


class Match(NamedTuple):
    item: int
    distance: int
    end: int


def plain(text: bytes) -> str:
    """The text's letters and digits, A-Z lower-cased, words divided by one space; one character per UTF-8 byte."""
    return b" ".join(text.translate(_PLAIN).split()).decode("latin-1")


def edit_distance_within(pattern_bits: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """Smallest edit distance between the pattern and any part of ``text``, and where that part ends."""
    ones = (1 << length) - 1
    top = 1 << (length - 1)
    plus, minus, score = ones, 0, length
    best, end = length, 0
    for i, char in enumerate(text, 1):
        equal = pattern_bits.get(char, 0)
        across = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | ~(across | plus), plus & across
        if up & top:
            score += 1
        elif down & top:
            score -= 1
        up, down = up << 1, down << 1
        vertical = equal | minus
        plus, minus = (down | ~(vertical | up)) & ones, up & vertical & ones
        if score < best:
            best, end = score, i
    return best, end


class ItemFinder:
    """Finds the given plain items in plain texts with up to ``rate`` edits per character."""

    def __init__(self, items: Sequence[str], rate: float):
        import ahocorasick

        self._items, self._budget = items, [int(len(item) * rate) for item in items]
        self._bits: dict[int, dict[str, int]] = {}
        pieces: dict[str, list[tuple[int, int]]] = {}
        for i, (item, budget) in enumerate(zip(items, self._budget)):
            cuts = [len(item) * k // (budget + 1) for k in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(item[a:b], []).append((i, b))
        self._pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self._pieces.add_word(piece, places)
        self._pieces.make_automaton()

    def _masks(self, i: int) -> dict[str, int]:
        if i not in self._bits:
            bits: dict[str, int] = {}
            for at, char in enumerate(self._items[i]):
                bits[char] = bits.get(char, 0) | 1 << at
            self._bits[i] = bits
        return self._bits[i]

    def find(self, text: str) -> list[Match]:
        """The best match of every item that the text holds."""
        starts: dict[int, set[int]] = {}
        for last, places in self._pieces.iter(text):
            for i, end in places:
                starts.setdefault(i, set()).add(last + 1 - end)
        found = []
        for i, own in starts.items():
            budget, length, best, covered = self._budget[i], len(self._items[i]), None, -1
            for start in sorted(own):
                if start + length + budget <= covered:
                    continue
                low, covered = max(0, start - budget), start + length + 2 * budget
                distance, end = edit_distance_within(self._masks(i), length, text[low:covered])
                if distance <= budget and (best is None or distance < best.distance):
                    best = Match(i, distance, low + end)
                    if not distance:
                        break
            if best:
                found.append(best)
        return found


def find_items(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
    rate: float = 0.05,
) -> DataFrame:
    """One row per document and item it holds: both ids, ``distance``, ``item_length`` and ``last_word``.

    If both id columns have the same name, the item's gets ``item_`` before it.

    Case, punctuation and white space don't count. An item is found when at most
    ``rate`` edits per character of it turn it into a part of the document.
    ``last_word`` is the number of the passage's last word in the document. Items
    with fewer than five words and 25 bytes are too common to mean anything and are
    left out, as are null texts. Repeated items and documents are each reported. Items are
    looked for in blocks of ``ITEMS_PER_PASS``, so their number has no limit.
    """
    ship_package(docs.sparkSession)
    blocks = max(1, math.ceil(items.count() / ITEMS_PER_PASS))
    item_name = f"item_{item_col}" if item_col == id_col else item_col
    schema = docs.select(id_col).schema.add(item_name, items.schema[item_col].dataType)
    for name in ("distance", "item_length", "last_word"):
        schema = schema.add(name, "integer")
    item_type = pa.schema(items.limit(0).select(item_col).toArrow().schema).field(0).type
    found = None
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64(item_col, item_text_col), F.lit(blocks)) == block) if blocks > 1 else items
        listed = [(r[0], plain((r[1] or "").encode())) for r in own.select(item_col, item_text_col).collect()]
        listed = [(i, text) for i, text in listed if text.count(" ") >= MIN_WORDS - 1 or len(text) >= MIN_BYTES]

        def search(batches: Iterator[pa.RecordBatch], listed=listed) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder([text for _, text in listed], rate) if listed else None
            for batch, texts in text_slices(batches, "_text"):
                rows, matches, words = [], [], []
                for row, text in enumerate(texts if finder else []):
                    text = plain(text)
                    for match in finder.find(text):
                        rows.append(row)
                        matches.append(match)
                        words.append(text.count(" ", 0, match.end))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(rows, pa.int64())), pa.array([listed[m.item][0] for m in matches], item_type),
                    pa.array([m.distance for m in matches], pa.int32()), pa.array([len(listed[m.item][1]) for m in matches], pa.int32()),
                    pa.array(words, pa.int32()),
                ], names=schema.names)

        part = docs.select(id_col, F.col(text_col).alias("_text")).mapInArrow(search, schema)
        found = part if found is None else found.union(part)
    return found
