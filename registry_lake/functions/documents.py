"""Reading whole JSON documents in Arrow batches.

Comparing documents needs their canonical text, and most uses need few of their fields.
Python's JSON reader gives both in a quarter of the time that a variant of the whole
document takes. Only the hash and the fields asked for go back to Spark.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from registry_lake.functions.columns import col_of
from registry_lake.functions.json import NUMBER_MARK


#: Asks for a hash of every top-level value, by key, among the fields of a document.
FIELD_HASHES = "_field_hashes"


def document_decoder(check_keys: bool = True) -> Callable[[], Callable[[bytes], object]]:
    """Makes, in a task, a function that reads exactly one JSON value; other text raises a ``ValueError``.

    Numbers that a variant would change are marked strings, as :func:`mark_numbers` has
    them. Without ``check_keys`` the last value of a repeated key counts, which is read
    faster. The functions are defined in here so that they reach executors on which this
    package is not installed.
    """
    mark = NUMBER_MARK

    def whole(number: str) -> int | str:
        return int(number) if len(number.lstrip("-")) < 19 else mark + number

    def members(pairs: list[tuple[str, object]]) -> dict[str, object]:
        found = dict(pairs)
        if len(found) < len(pairs):
            raise ValueError("repeated key")
        return found

    def constant(name: str) -> None:
        raise ValueError(name)

    def make() -> Callable[[bytes], object]:
        decoder = json.JSONDecoder(object_pairs_hook=members if check_keys else None, parse_float=lambda n: mark + n, parse_int=whole, parse_constant=constant)

        def read(text: bytes) -> object:
            try:
                return decoder.decode(text.decode("utf-8", "replace"))
            except RecursionError:
                raise ValueError("nested too deeply") from None

        return read

    return make


def _reader(keys: Sequence[str]) -> Callable[[pd.Series], pd.DataFrame]:
    make_decoder, make_checker, all_fields = document_decoder(check_keys=False), document_decoder(), FIELD_HASHES
    dump = json.JSONEncoder(ensure_ascii=False, sort_keys=True, separators=(",", ":"), check_circular=False).encode

    def number_value(match: re.Match) -> str:
        """One spelling for equal numbers, the same as :func:`canonical_json` gives them."""
        parts = re.match(r"(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE]\+?(-?[0-9]+))?$", match[1])
        if parts is None:
            return match[0]
        sign, start, fraction, exponent = parts.groups("")
        digits = (start + fraction).lstrip("0")
        short = digits.rstrip("0")
        value = f"{sign}{short}e{int(exponent or 0) - len(fraction) + len(digits) - len(short)}" if short else "0"
        return f'"\\u0001{"f" if fraction or exponent else "i"}{value}"'

    def canonical(value: object) -> bytes:
        text = dump(value)
        if "\\u0001" in text:
            text = re.sub(r'"\\u0001([^"]*)"', number_value, text)
        return text.encode("utf-8", "replace")

    def read(texts: pd.Series) -> pd.DataFrame:
        decode, check, rows = make_decoder(), make_checker(), []
        for text in texts:
            try:
                document = None if text is None else decode(text)
                if isinstance(document, dict):
                    found = canonical(document)
                    # A repeated key would be lost together with its colon; an escaped colon could make up for that one.
                    if found.count(b":") != text.count(b":") or b"\\u003" in text:
                        check(text)
            except ValueError:
                document = None
            if not isinstance(document, dict):
                rows.append((None, None))
                continue
            fields = {key: document[key] for key in keys if key in document}
            if all_fields in keys:
                fields[all_fields] = {key: hashlib.md5(canonical(value)).hexdigest() for key, value in document.items()}
            rows.append((hashlib.sha256(found).hexdigest(), dump(fields).encode("utf-8", "replace").decode()))
        return pd.DataFrame(rows, columns=["hash", "fields"], dtype=object)

    return read


def read_document(text: Column | str, keys: Sequence[str] = ()) -> Column:
    """``hash`` of a JSON object's canonical text and, as JSON text, its top-level ``fields`` named by ``keys``.

    Both are NULL if ``text`` is anything but one JSON object. Numbers in ``fields`` are
    marked already, so ``parse_json`` reads it.
    """
    return F.pandas_udf(_reader(keys), "hash string, fields string")(col_of(text).cast("binary"))
