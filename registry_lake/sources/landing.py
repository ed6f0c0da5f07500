"""Export files in a landing folder: probe, split into records, reject bad files.

The input is a file listing with contents (``path``, ``modification_time``,
``length``, ``content``), which :func:`read_landing_folder` produces from a real
folder with Spark's ``binaryFile`` source. An export is one JSON object whose
``coveredEntities`` key holds an array; each element is one record.

Every element is parsed into a variant of its own, so Spark's limit of 128 MiB
for one variant holds for a record and not for a file. Truncated text, a second
document after the first, or JSON Lines do not pass as an export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.functions.json import bigint_at, is_json_object, mark_numbers, try_parse_document, unmark_numbers
from registry_lake.operators.relational import computed_once

ARRAY_KEY = "coveredEntities"

#: JSON as the standard has it; text that cannot be read goes to ``_bad``.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "_bad"}


def read_landing_folder(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """List a folder (recursively) as ``path, modification_time, length, content``."""
    df = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
          .option("recursiveFileLookup", "true").load(path))
    return df.select(
        "path", F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"), "length", "content"
    )


def decoded_text(content: Column) -> Column:
    """File bytes as UTF-8 text with one leading byte-order mark removed."""
    text = F.make_valid_utf8(content.cast("string"))
    return F.when(text.startswith("\ufeff"), F.substring(text, 2, 2**31 - 1)).otherwise(text)


def _inside(before: str, text: Column, after: str, fields: str) -> Column:
    return F.from_json(F.concat(F.lit(before), text, F.lit(after)), f"{fields}, _bad string", _STRICT)


def is_single_document(text: Column) -> Column:
    """True when ``text`` is one JSON value with nothing after it.

    Spark's parser ignores what follows the first value. Text that goes on after
    its value cannot be valid both as a field's value and as an array's only
    element: what continues or closes an object breaks an array.
    """
    return _inside('{"file":', text, "}", "none int")["_bad"].isNull() & _inside('{"file":[', text, "]}", "none int")["_bad"].isNull()


def envelope(files: DataFrame) -> DataFrame:
    """Each file with its decoded text and its record array (NULL if not an export)."""
    df = files.select("path", "modification_time", decoded_text(F.col("content")).alias("_text"))
    text = F.col("_text")
    records = F.from_json(mark_numbers(text), f"{ARRAY_KEY} array<variant>, _bad string", _STRICT)[ARRAY_KEY]
    is_object = text.rlike(r"^[ \t\r\n]*\{")
    return computed_once(df.withColumn("_records", F.when(is_object & is_single_document(text), records)))


def rejection_reason(text: Column, records: Column) -> Column:
    return F.when(records.isNull(), (
        F.when(F.length(F.trim(text)) == 0, F.lit("empty file"))
        .when(~is_single_document(text), F.lit("not a single JSON document (truncated, JSON Lines or not JSON)"))
        .when(~text.rlike(r"^[ \t\r\n]*\{"), F.lit("root is not a JSON object"))
        .otherwise(F.lit(f"no {ARRAY_KEY} array"))
    ))


def export_envelope_scan(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split valid exports into ``path, pos, element, ce_id``; also return rejected files.

    Returns ``(records, rejected)`` where ``rejected`` has ``path`` and ``reason``.
    """
    env = envelope(files)
    records = env.filter(F.col("_records").isNotNull()).select(
        "path", F.posexplode("_records").alias("pos", "_e")
    ).select(
        "path", F.col("pos").cast("int").alias("pos"), unmark_numbers(F.to_json("_e")).alias("element"),
        bigint_at(F.col("_e"), "$.ceId").alias("ce_id"),
    )
    rejected = env.select(
        "path", rejection_reason(F.col("_text"), F.col("_records")).alias("reason")
    ).filter(F.col("reason").isNotNull())
    return records, rejected


def landing_records(files: DataFrame) -> DataFrame:
    """Load records of every file: envelope elements, else JSON Lines, else none.

    Columns: ``source`` (path), ``run_ts`` (modification time), ``pos``, ``doc``,
    ``file_ok`` (false for a file that is neither form). A JSON Lines file is
    accepted only when every non-blank line is a JSON object; a file of the
    wrong form gets one placeholder row with ``file_ok`` false so its load fails.
    Each file is read and classified in one projection, with no branches.
    """
    env = envelope(files)
    from_env = F.transform(F.col("_records"), lambda e, i: F.struct(i.cast("bigint").alias("pos"),
                                                                    unmark_numbers(F.to_json(e)).alias("doc")))
    split = F.split(F.regexp_replace("_text", "\r\n", "\n"), "\n")
    lines = F.filter(
        F.transform(split, lambda ln, i: F.struct(i.cast("bigint").alias("pos"), ln.alias("doc"))),
        lambda x: F.length(F.trim(x["doc"])) > 0,
    )
    lines_ok = (F.size(lines) > 0) & F.forall(lines, lambda x: is_json_object(x["doc"], try_parse_document(x["doc"])))
    placeholder = F.array(F.struct(F.lit(-1).cast("bigint").alias("pos"), F.lit(None).cast("string").alias("doc")))
    is_env = F.col("_records").isNotNull()
    recs = F.when(is_env, from_env).when(lines_ok, lines).otherwise(placeholder)
    return env.select(
        F.col("path").alias("source"), F.col("modification_time").alias("run_ts"),
        (is_env | lines_ok).alias("file_ok"), F.inline(recs),
    ).select("source", "run_ts", "pos", "doc", "file_ok")


def probe_files(files: DataFrame, head_bytes: int = 1000) -> DataFrame:
    """Size in MiB and a quick shape check of each file's first ``head_bytes`` bytes."""
    head = F.make_valid_utf8(F.substring("content", 1, head_bytes).cast("string"))

    def count(ch: str) -> Column:
        return (F.length("_head") - F.length(F.replace("_head", F.lit(ch), F.lit("")))).cast("int")

    df = files.select("path", "length", head.alias("_head"))
    return df.select(
        "path",
        (F.col("length") / F.lit(1048576.0)).alias("size_mib"),
        F.col("_head").rlike(r"^[ \t\r\n]*\{").alias("starts_with_brace"),
        F.col("_head").contains("\n").alias("has_newline"),
        count("{").alias("open_braces"),
        count("}").alias("close_braces"),
        count("[").alias("open_brackets"),
        count("]").alias("close_brackets"),
    )
