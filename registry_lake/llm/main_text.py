"""Extract a page's main text with a linear-chain conditional random field.

A page is a chain of leaf blocks in page order. Each block is described by its
ancestors' tags and class words and by the shape of its text; the chain knows
that main text comes in runs. The field is trained by gradient steps on labelled
pages and decoded with Viterbi.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.llm.page_layouts import labelled_page
from registry_lake.llm.tables import ship_package

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<svg\b[^>]*/>|<(script|style|noscript|template|svg|title|iframe|select|textarea)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>", re.S | re.I,
)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr br img".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when one of the same kind begins.
_SELF_CLOSING = frozenset("p li dt dd tr td th option".split())


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]
    linked: int


class Field(NamedTuple):
    """Weights of the main label against the other one: by feature, of staying in a label, of beginning as main."""

    weights: dict[str, float]
    stay: float
    start: float


def blocks_of(page: str) -> list[Block]:
    """Text blocks in page order, character references decoded and white space made one space."""
    blocks: list[Block] = []
    path: list[str] = []
    inline = {"a": 0}
    pieces: list[str] = []
    linked = 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append(Block(text, tuple(path), linked))
        pieces.clear()
        linked = 0

    def pop(to: int) -> None:
        close()
        del path[to:]

    at = 0
    for token in _TOKEN.finditer(page):
        text, at = page[at: token.start()], token.end()
        if text:
            pieces.append(html.unescape(text))
            linked += len(text) if inline["a"] else 0
        name = (token[3] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            if name == "a":
                inline["a"] = 0 if token[2] else 1
            elif name == "br":
                pieces.append(" ")
            continue
        inline["a"] = 0
        if token[2]:
            found = next((i for i in range(len(path) - 1, -1, -1) if path[i].split(" ", 1)[0] == name), None)
            pop(found) if found is not None else close()
        else:
            close()
            last = path[-1].split(" ", 1)[0] if path else ""
            if last == "p" or (last == name and name in _SELF_CLOSING):
                path.pop()
            if name not in _VOID:
                path.append(" ".join([name, *(g.lower() for m in _NAMES.findall(token[4]) for g in m if g)]))
    if page[at:]:
        pieces.append(html.unescape(page[at:]))
    close()
    return blocks


def _path_features(path: tuple[str, ...]) -> list[str]:
    out = set()
    for depth, entry in enumerate(reversed(path)):
        tag, *names = entry.split()
        out.add(f"in:{tag}")
        if not depth:
            out.add(f"tag:{tag}")
        for name in names:
            out.update(f"name:{part}" for part in re.split(r"[-_:]+", name) if part)
    return sorted(out)


def _text_features(block: Block) -> list[str]:
    size, linked = len(block.text), block.linked / max(1, len(block.text))
    out = [f"size:{min(6, int(math.log2(size + 1) / 1.5))}", f"links:{min(2, int(linked * 2.5))}"]
    if block.text[-1] in ".!?:;\"”»":
        out.append("ends")
    if "©" in block.text:
        out.append("copyright")
    return out


def _decode(scores: list[float], field: Field) -> list[bool]:
    """The likeliest labels of a chain, by Viterbi."""
    main, other, back = field.start + scores[0], 0.0, []
    for score in scores[1:]:
        stay = field.stay
        back.append((main + stay >= other, main >= other + stay))
        main, other = score + max(main + stay, other), max(main, other + stay)
    labels = [main >= other]
    for from_main, to_other in reversed(back):
        labels.append(from_main if labels[-1] else to_other)
    return labels[::-1]


def _marginals(scores: np.ndarray, stay: float, start: float) -> tuple[np.ndarray, float]:
    """Probability of the main label per block, and the expected number of unchanged neighbours."""
    n = len(scores)
    step = np.array([[stay, 0.0], [0.0, stay]])
    node = np.stack([np.zeros(n), scores], axis=1)
    forward, backward = np.zeros((n, 2)), np.zeros((n, 2))
    forward[0] = node[0] + [0.0, start]
    for i in range(1, n):
        forward[i] = node[i] + np.logaddexp(forward[i - 1][0] + step[0], forward[i - 1][1] + step[1])
        j = n - 1 - i
        ahead = node[j + 1] + backward[j + 1]
        backward[j] = np.logaddexp(step[:, 0] + ahead[0], step[:, 1] + ahead[1])
    total = np.logaddexp(*forward[-1])
    both = sum(np.exp(forward[i - 1][k] + stay + node[i][k] + backward[i][k] - total) for i in range(1, n) for k in (0, 1))
    return np.exp(forward[:, 1] + backward[:, 1] - total), float(both)


def train_field(pages: Iterable[list[tuple[str, int | None]]], epochs: int = 6, rate: float = 0.3, shrink: float = 1e-4) -> Field:
    """Maximise the likelihood of labelled pages; a page is a list of pieces with the label of their text."""
    chains = []
    for pieces in pages:
        # Private-use characters carry the labels through the parser.
        found = blocks_of("".join(x if label is None else x + "\ue000\ue001"[label] for x, label in pieces))
        labels = np.array([b.text[-1] == "\ue001" for b in found], dtype=float)
        own = [b._replace(text=b.text.replace("\ue000", "").replace("\ue001", "") or " ") for b in found]
        if own:
            chains.append(([_path_features(b.path) + _text_features(b) for b in own], labels))
    names = {f: i for i, f in enumerate(sorted({f for chain, _ in chains for block in chain for f in block}))}
    weights, squares = np.zeros(len(names) + 2), np.full(len(names) + 2, 1e-6)
    chains = [([np.array([names[f] for f in block]) for block in chain], labels) for chain, labels in chains]
    for _ in range(epochs):
        for chain, labels in chains:
            scores = np.array([weights[f].sum() for f in chain])
            likely, both = _marginals(scores, weights[-2], weights[-1])
            gradient = -shrink * weights
            for f, d in zip(chain, labels - likely):
                gradient[f] += d
            gradient[-2] += float((labels[1:] == labels[:-1]).sum()) - both
            gradient[-1] += labels[0] - likely[0]
            squares += gradient * gradient
            weights += rate * gradient / np.sqrt(squares)
    return Field({f: float(weights[i]) for f, i in names.items()}, float(weights[-2]), float(weights[-1]))


class Extractor:
    """Main text of pages; scores of ancestor paths are remembered, as pages of a site share them."""

    def __init__(self, field: Field):
        self._field, self._paths = field, {}

    def text(self, page: str) -> str:
        blocks = blocks_of(page)
        if not blocks:
            return ""
        weights, scores = self._field.weights, []
        for block in blocks:
            known = self._paths.get(block.path)
            if known is None:
                if len(self._paths) > 50_000:
                    self._paths.clear()
                known = self._paths[block.path] = sum(weights.get(f, 0.0) for f in _path_features(block.path))
            scores.append(known + sum(weights.get(f, 0.0) for f in _text_features(block)))
        return "\n".join(b.text for b, main in zip(blocks, _decode(scores, self._field)) if main)


def default_field(pages: int = 600) -> Field:
    """The field trained on made-up layouts (see :mod:`registry_lake.llm.page_layouts`)."""
    rng = random.Random(17)
    return train_field(labelled_page(rng) for _ in range(pages))


def extract_main_text(df: DataFrame, field: Field | None = None, html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of every page: its blocks in page order, joined by line breaks.

    Null and empty pages, and pages without main text, get an empty text. Repeated
    rows are all kept. A column of ``df`` named ``text`` is replaced.
    """
    ship_package(df.sparkSession)
    field = field or default_field()

    @F.pandas_udf("string")
    def main_text(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        extractor = Extractor(field)
        for pages in parts:
            yield pd.Series([extractor.text(page) if page else "" for page in pages], dtype=object)

    return df.withColumn("text", main_text(F.col(html_col)))
