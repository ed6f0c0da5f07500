"""JSON document access on Spark's ``VariantType``.

Documents are parsed once into a variant; fields are then read by path. A
missing path, a JSON null or a path through a non-object gives NULL, as text
lookups in the registry's SQL do.

A variant keeps only numbers that fit its own types: ``1.0`` becomes 1, ``1e3`` becomes
1000.0, and long numbers lose digits. Numbers with a fraction, an exponent or 19 digits and
more are therefore marked before parsing and kept as text, exactly as written. The
readers here take the mark off again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.functions.columns import col_of

# JSON white space before the first token of a document.
_LEADING_OBJECT = r"^[ \t\r\n]*\{"

# JSON string literals, including escaped quotes; the unrolled possessive form
# keeps Java's matcher from recursing once per character on long strings.
STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'

# Characters that give a JSON text its structure once strings are blanked.
_STRUCTURE = "{}[]:,\""


#: Starts a string that stands for a number. JSON text can hold this character only as an escape.
NUMBER_MARK = "\u0001"
_ESCAPED_MARK = "\\u0001"
_EXACT_NUMBER = r"-?(?:[0-9]{19,}|[0-9]+(?=[.eE]))(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_LONG_NUMBER = r"\s*+-?(?:[0-9]++[.eE]|[0-9]{19})"
#: Finds every text with such a number outside its strings, and some others. It starts with a
#: set of characters, which Java's matcher skips to several times as fast as to alternatives.
_MAY_HOLD_ONE = rf'["\[,](?:(?<=")\s*+:|(?<!")){_LONG_NUMBER}'


def _computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _rewritten(text: Column, pattern: str, match: Callable[[Column], Column], gap: Callable[[Column], Column]) -> Column:
    """``text`` with each match of ``pattern`` and each stretch between two of them replaced."""
    gaps = F.transform(F.split(text, pattern, -1), gap)
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), match)
    return F.array_join(F.zip_with(gaps, found, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def mark_numbers(text: Column) -> Column:
    """JSON text in which numbers that a variant would change are marked strings."""
    marked = _rewritten(text, STRING_LITERAL, lambda s: s, lambda s: F.regexp_replace(s, _EXACT_NUMBER, f'"\\{_ESCAPED_MARK}$0"'))
    return F.when(text.rlike(_MAY_HOLD_ONE) | text.rlike(f"^{_LONG_NUMBER}"), marked).otherwise(text)


def unmark_numbers(json: Column) -> Column:
    """JSON text with marked strings turned back into the numbers they stand for."""
    return _computed_once(json, lambda text: F.when(
        text.contains(_ESCAPED_MARK), F.regexp_replace(text, r'"\\u0001([^"]*)"', "$1")
    ).otherwise(text))


def parse_document(text: Column | str) -> Column:
    """Strict parse: malformed text fails the job."""
    return F.parse_json(mark_numbers(col_of(text)))


def try_parse_document(text: Column | str) -> Column:
    """Lenient parse: malformed text gives NULL."""
    return F.try_parse_json(mark_numbers(col_of(text)))


def _signature(text: Column) -> Column:
    """Counts of each structural character and of bare scalar tokens, strings blanked."""
    blanked = F.regexp_replace(text, STRING_LITERAL, '""')
    skeleton = F.regexp_replace(blanked, r'[^{}\[\]:,"]', "")
    counts = [
        F.length(skeleton) - F.length(F.replace(skeleton, F.lit(ch), F.lit(""))) for ch in _STRUCTURE
    ]
    return F.array(*counts, F.regexp_count(blanked, F.lit(r'[^\s{}\[\]:,"]+')))


def _count(text: Column, ch: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(ch), F.lit("")))


def is_single_value(text: Column | str, parsed: Column) -> Column:
    """True when ``text`` holds exactly one JSON value and nothing after it.

    Spark's parser stops after the first complete value and ignores the rest of
    the text, so a second document or trailing junk would pass unnoticed. A
    text with nothing extra has the same structure counts as its own canonical
    re-serialisation; anything after the first value changes at least one.
    """
    t = col_of(text)
    return parsed.isNotNull() & (_signature(mark_numbers(t)) == _signature(F.to_json(parsed)))


def json_object_check(text: Column | str, parsed: Column, canon: Column) -> Column:
    """True when ``text`` is exactly one valid JSON object; ``canon`` is ``to_json(parsed)``.

    Cheap exact test: the text must start with ``{`` and end with ``}`` (JSON
    white space aside), and hold no more ``}`` than its canonical form. Trailing
    content after the object either fails the end test or adds a ``}``. Only a
    text that spells a brace as a ``\\u007d`` escape needs the full structure test.
    """
    t = col_of(text)
    framed = t.rlike(_LEADING_OBJECT) & F.rtrim(t, F.lit(" \t\r\n")).endswith("}")
    not_more = _count(t, "}") <= _count(canon, "}")
    exact = F.when(t.contains("\\u007"), is_single_value(t, parsed)).otherwise(F.lit(True))
    return parsed.isNotNull() & framed & not_more & exact


def is_json_object(text: Column | str, parsed: Column) -> Column:
    """True when ``text`` is exactly one valid JSON object."""
    return json_object_check(text, parsed, F.to_json(parsed))


def text_at(v: Column, path: str) -> Column:
    """Value at ``path`` as text: strings unchanged, numbers and booleans as written."""
    return F.ltrim(F.try_variant_get(v, path, "string"), F.lit(NUMBER_MARK))


def bool_at(v: Column, path: str) -> Column:
    """Value at ``path`` read as a boolean; unreadable text fails the job."""
    return F.variant_get(v, path, "string").cast("boolean")


def timestamp_at(v: Column, path: str) -> Column:
    """ISO text at ``path`` as ``timestamp_ntz`` (sub-microsecond digits dropped).

    Unreadable text fails the job.
    """
    return F.variant_get(v, path, "string").cast("timestamp_ntz")


def bigint_at(v: Column, path: str) -> Column:
    """Number at ``path`` as a bigint, without its fraction; NULL if absent, null or not a number."""
    return F.coalesce(F.try_variant_get(v, path, "bigint"), text_at(v, path).try_cast("decimal(38,6)").try_cast("bigint"))


def value_at(v: Column, path: str) -> Column:
    """Sub-document at ``path`` as a variant (NULL if absent)."""
    return F.try_variant_get(v, path, "variant")


def array_at(v: Column, path: str) -> Column:
    """Elements at ``path`` when it holds an array; NULL for anything else."""
    return F.try_variant_get(v, path, "array<variant>")


def elements_at(v: Column, path: str) -> Column:
    """Like :func:`array_at` but an empty array instead of NULL."""
    return F.coalesce(array_at(v, path), F.array().cast("array<variant>"))


def json_type(v: Column) -> Column:
    """Kind of a JSON value: object, array, string, number, boolean or null (NULL if absent)."""
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when((s == "STRING") & ~F.try_variant_get(v, "$", "string").startswith(NUMBER_MARK), "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .otherwise("number")
    )


def flatten(df: DataFrame, v: str, spec: dict[str, tuple[str, str]], keep: list[str] | None = None) -> DataFrame:
    """Turn JSON paths of variant column ``v`` into named typed columns.

    ``spec`` maps each output name to ``(path, type)``; ``type`` is ``string``,
    ``boolean`` (text such as ``TRUE``), ``timestamp`` (ISO text, no zone),
    ``bigint`` or ``variant``. Text that cannot be read as its type fails the job.
    """
    readers = {"string": text_at, "boolean": bool_at, "timestamp": timestamp_at,
               "bigint": bigint_at, "variant": value_at}
    cols = [readers[t](F.col(v), path).alias(name) for name, (path, t) in spec.items()]
    return df.select(*(keep or []), *cols)


def _number_value(marked: Column) -> Column:
    """One text for all spellings of a marked number: its digits without outer zeros, and a power of ten.

    A number with a fraction or exponent stays apart from a whole one, as ``1.0`` and ``1``
    have different types.
    """
    number = F.regexp_replace(marked, r'^"\\u0001|"$', "")
    fraction = F.regexp_extract(number, r"\.([0-9]+)", 1)
    digits = F.ltrim(F.concat(F.regexp_extract(number, "^-?([0-9]+)", 1), fraction), F.lit("0"))
    short = F.rtrim(digits, F.lit("0"))
    exponent = F.coalesce(F.regexp_extract(number, r"[eE]\+?(-?[0-9]+)", 1).try_cast("decimal(38,0)"), F.lit(0))
    power = exponent - F.length(fraction) + F.length(digits) - F.length(short)
    sign = F.when(number.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    value = F.when(short == "", F.lit("0")).otherwise(F.concat(sign, short, F.lit("e"), power.cast("string")))
    return F.concat(F.lit(f'"{_ESCAPED_MARK}'), F.when(number.rlike("[.eE]"), F.lit("f")).otherwise(F.lit("i")), value, F.lit('"'))


def canonical_json(v: Column) -> Column:
    """Compact JSON with object keys sorted; equal JSON values, and only they, give equal text.

    The text is for comparing: marked numbers stay marked, in one spelling each.
    """
    return _computed_once(F.to_json(v), lambda json: F.when(
        json.contains(_ESCAPED_MARK), _rewritten(json, r'"\\u0001[^"]*"', _number_value, lambda s: s)
    ).otherwise(json))


def content_hash(v: Column) -> Column:
    """Lowercase hex SHA-256 of the canonical JSON text."""
    return F.sha2(canonical_json(v), 256)


def hash_of_canonical(canon: Column) -> Column:
    return F.sha2(canon, 256)
