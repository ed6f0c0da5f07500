"""Structure profile of JSON records: every leaf path, the value types seen, counts and samples.

Each task reads its documents, walks their leaves (an object's key extends the path, an
array's element keeps it) and reduces them to one count per path and type and the lowest
few values per path. Only these summaries are shuffled, however many different values a
path has.
"""

from __future__ import annotations

from bisect import insort
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.functions.documents import document_decoder
from registry_lake.functions.json import NUMBER_MARK, is_json_object, try_parse_document

#: Gives ``(path, type, sample)`` of every leaf in a frame.
Leaves = Callable[[pd.DataFrame], Iterable[tuple[str, str, str | None]]]


def document_leaves() -> Leaves:
    """Reads leaves from the JSON objects in the column ``doc``; other text has none.

    Types have Python's names. Strings are sampled unchanged, numbers as written,
    booleans as True or False, and nulls not at all. The functions are defined in here
    so that they reach executors on which this package is not installed.
    """

    make_decoder, mark = document_decoder(), NUMBER_MARK

    def leaf(path: str, value: object) -> tuple[str, str, str | None]:
        if isinstance(value, str) and value.startswith(mark):
            return path, "float" if any(c in value for c in ".eE") else "int", value.lstrip(mark)
        return path, type(value).__name__, None if value is None else str(value)

    def leaves(frame: pd.DataFrame) -> Iterator[tuple[str, str, str | None]]:
        decode = make_decoder()
        for text in frame["doc"]:
            try:
                document = None if text is None else decode(text)
            except ValueError:
                continue
            nodes = list(document.items()) if isinstance(document, dict) else []
            while nodes:
                path, value = nodes.pop()
                if isinstance(value, dict):
                    nodes += [(f"{path}.{key}", child) for key, child in value.items()]
                elif isinstance(value, list):
                    nodes += [(path, child) for child in value]
                else:
                    yield leaf(path, value)

    return leaves


def path_summaries(leaf_rows: DataFrame, max_samples: int, leaves: Leaves | None = None) -> DataFrame:
    """What each task knows of its leaves: rows of ``path``, ``type`` and ``sample``, or what ``leaves`` finds in them.

    The result has two kinds of row: ``path, type, n`` with a count, and
    ``path, sample`` with one of the task's lowest different values at that path.
    """

    def summarise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, lowest = Counter(), defaultdict(list)
        for frame in frames:
            found = frame[["path", "type", "sample"]].itertuples(index=False, name=None) if leaves is None else leaves(frame)
            for path, kind, sample in found:
                counts[path, kind] += 1
                held = lowest[path]
                if sample is not None and (len(held) < max_samples or sample < held[-1]) and sample not in held:
                    insort(held, sample)
                    del held[max_samples:]
        valid = lambda text: text.encode("utf-8", "replace").decode()  # an escape can name half a character
        rows = [(valid(path), kind, n, None) for (path, kind), n in counts.items()]
        rows += [(valid(path), None, 0, valid(sample)) for path, held in lowest.items() for sample in held]
        strings = dict.fromkeys(["path", "type", "sample"], object)
        yield pd.DataFrame(rows, columns=["path", "type", "n", "sample"]).astype({**strings, "n": "int64"})

    return leaf_rows.mapInPandas(summarise, "path string, type string, n long, sample string")


def profile_documents(texts: DataFrame, text: str = "doc", max_samples: int = 3) -> DataFrame:
    """Profile JSON object texts: ``path, types, occurrences, samples`` per leaf path."""
    samples = F.array_sort(F.collect_set("sample"))  # at most max_samples values a task
    return path_summaries(texts.select(F.col(text).cast("binary").alias("doc")), max_samples, document_leaves()).groupBy("path").agg(
        F.array_sort(F.collect_set("type")).alias("types"),
        F.sum("n").alias("occurrences"),
        F.slice(samples, 1, max_samples).alias("samples"),
    )


def json_path_profile(feed: DataFrame) -> DataFrame:
    """Profile of all readable feed records, each (file, position) counted once."""
    return profile_documents(feed.dropDuplicates(["file_name", "pos"]).select("doc"))


def json_path_profile_capped(feed: DataFrame, file_name: str, n: int = 100) -> DataFrame:
    """Profile of the first ``n`` readable records (lowest positions) of one export file."""
    f = feed.filter(F.col("file_name") == file_name).select("pos", "doc").dropDuplicates(["pos"])
    f = f.filter(is_json_object(F.col("doc"), try_parse_document("doc")))
    return profile_documents(f.orderBy("pos").limit(n).select("doc"))


def json_path_groups(profile: DataFrame, max_segments: int = 3, sample_chars: int = 100) -> DataFrame:
    """Group shallow paths by their first field, with joined types and short sample text."""
    segs = F.split("path", r"\.")
    p = profile.filter(F.size(segs) <= max_segments)
    return p.select(
        F.when(F.size(segs) == 1, F.lit("Core Fields")).otherwise(segs[0]).alias("group_name"),
        "path",
        F.array_join("types", ", ").alias("types_text"),
        "occurrences",
        F.substring(F.array_join("samples", " | "), 1, sample_chars).alias("sample_text"),
    ).orderBy("group_name", "path")
