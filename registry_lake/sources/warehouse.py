"""The warehouse folder: model layers, versioned raw tables and the load audit log.

Layout under one root folder::

    staging/NAME  intermediate/NAME  marts/NAME  reports/NAME   model tables
    raw/load_id=N                                             rows that load N inserted or replaced
    base/load_id=N                                            the whole raw table after load N, written now and then
    keys/load_id=N                                            ids and document hashes of that table
    log/kind=audit                                            load audit rows (appended)
    log/kind=commit                                           one commit record per finished load
    log/kind=base                                             where the whole table after a load lies
    log/kind=models                                           where the models built after a load lie

A load writes only its changes. The raw table is the newest base with the newest
later version of each changed entity in place of its row there; a new base is
written after every ``compact_after`` loads, so reading stays cheap. The first base
is the table the warehouse starts from, which is used where it lies.

Parquet has no transactions, so a load writes its changes to a new folder, then
appends one record that is both its final audit row and its commit. Readers take
only committed changes, which publishes a load all at once; a stop before the
commit leaves the previous table current.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registry_lake.functions.documents import read_document
from registry_lake.functions.json import content_hash, try_parse_document
from registry_lake.operators.relational import computed_once
from registry_lake.sources.tables import AUDIT_SCHEMA, RAW_SCHEMA, spread

LAYERS = ("staging", "intermediate", "marts", "reports")

CANONICAL = "canonical_hash"
CHANGES_SCHEMA = T.StructType([*RAW_SCHEMA, T.StructField(CANONICAL, T.StringType()), T.StructField("load_id", T.LongType())])
KEYS_SCHEMA = T.StructType([
    T.StructField("ce_id", T.LongType()), T.StructField(CANONICAL, T.StringType()), T.StructField("is_fixed", T.BooleanType()),
])

# One row per finished load: the commit record that publishes its changes. A source
# is known by its name and its time, so a new file under an old name is a new source.
COMMIT_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("source_time", T.TimestampNTZType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("records_processed", T.LongType()),
    T.StructField("error_message", T.StringType()),
])

# The log folder holds both kinds of row under one schema.
LOG_SCHEMA = T.StructType(list(COMMIT_SCHEMA) + [T.StructField("kind", T.StringType())])


Source = tuple[str, dt.datetime]


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def stored_documents(raw: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Raw rows with their document's canonical hash and its top-level fields named by ``keys`` (``_parsed``).

    Stored text that is not one JSON object is read as far as its first value.
    """
    df = computed_once(raw.withColumn("_read", read_document("data", keys)))
    first = try_parse_document("data")
    return computed_once(df.select(
        *raw.columns, F.coalesce("_read.hash", content_hash(first)).alias(CANONICAL),
        F.coalesce(F.parse_json("_read.fields"), first).alias("_parsed"),
    ))


class Warehouse:
    """A warehouse rooted at one shared folder, written by one loader at a time.

    The last load id, the published loads and the applied sources are read
    from the folder once and then kept up to date as this object writes, so a
    load costs no extra scans of the audit log. A new object (after a restart)
    reads them again.
    """

    def __init__(self, spark: SparkSession, root: str, compact_after: int = 32):
        self.spark = spark
        self.root = root
        self.compact_after = compact_after
        self._max_id: int | None = None
        self._base: tuple[int, str] | None = None
        self._published: list[int] | None = None
        self._applied: set[Source] | None = None
        self._open: dict[Source, tuple[int, dt.datetime]] | None = None
        self.row_counts: dict[tuple[str, str], int] = {}
        self._schemas: dict[tuple[str, str], T.StructType] = {}

    # -- model layers -------------------------------------------------------
    def table_path(self, layer: str, name: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return os.path.join(self.root, layer, name)

    def materialize(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Fully replace a model's table in its layer and return a scan of it.

        The row count is observed while the table is written (no extra job) and
        kept in :attr:`row_counts`.
        """
        path = self.table_path(layer, name)
        obs = Observation(f"{layer}.{name}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        self.row_counts[(layer, name)] = int(obs.get["rows"])
        self._schemas[(layer, name)] = df.schema
        return self.read_model(layer, name)

    def read_model(self, layer: str, name: str) -> DataFrame:
        """Scan a model's table; the schema of a table written here is passed, not inferred."""
        schema = self._schemas.get((layer, name))
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.table_path(layer, name))

    # -- raw versions and audit ----------------------------------------------
    @property
    def log_path(self) -> str:
        return os.path.join(self.root, "log")

    def raw_path(self, load_id: int) -> str:
        return os.path.join(self.root, "raw", f"load_id={load_id}")

    def write_changes(self, changes: DataFrame, load_ids: list[int]) -> None:
        """Write the changes of several loads (with their ``load_id``), each to its own folder, in one job.

        A row without an entity makes sure that a load without changes has a folder too,
        and that nothing is left in it from an interrupted attempt.
        """
        nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in CHANGES_SCHEMA if f.name != "load_id"]
        loads = self.spark.createDataFrame([(n,) for n in load_ids], "load_id long").select(*nothing, "load_id")
        rows = changes.select(*loads.columns).union(loads).hint("rebalance", "load_id")
        writer = rows.write.partitionBy("load_id").mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.parquet(os.path.join(self.root, "raw"))

    def initialize(self, raw: DataFrame | str, history: DataFrame) -> "Warehouse":
        """Start the warehouse from an existing raw table and audit log.

        ``raw`` is the table's path, which is then read where it lies and never
        written to, or a DataFrame, which is stored. Stored hashes may come from an
        older text form, so the hash of each document's canonical JSON text is kept
        beside its id. With it, loads compare documents without parsing them again.
        """
        path = raw
        if isinstance(raw, DataFrame):
            path = self._table_after("base", 0)
            raw.select(*[F.col(f.name).cast(f.dataType) for f in RAW_SCHEMA]).write.mode("overwrite").parquet(path)
        stored = spread(self.spark.read.schema(RAW_SCHEMA).parquet(path))
        self._write_keys(0, stored_documents(stored))
        none = {f.name: F.lit(None).cast(f.dataType).alias(f.name) for f in LOG_SCHEMA}
        known = [F.col(f.name).cast(f.dataType) for f in AUDIT_SCHEMA]
        rows = history.select(*known, none["source"], none["source_time"], none["batch_id"], F.lit("audit").alias("kind"))
        self._write_log(rows.unionByName(self._place_record("base", 0, path)), "overwrite")
        self._max_id, self._base, self._published, self._applied, self._open = None, (0, path), [], set(), {}
        return self

    def _table_after(self, kind: str, load_id: int) -> str:
        return os.path.join(self.root, kind, f"load_id={load_id}")

    def _write_keys(self, load_id: int, table: DataFrame) -> None:
        keys = table.select("ce_id", CANONICAL, F.col("data_hash").isNull().alias("is_fixed"))
        keys.write.mode("overwrite").parquet(self._table_after("keys", load_id))

    def _place_record(self, kind: str, load_id: int, path: str) -> DataFrame:
        return self._record(load_id=load_id, source=path, kind=kind)

    def _record(self, **values: object) -> DataFrame:
        """One log row. Literals start no Python worker, which takes longer than writing the row."""
        texts = {name: value.isoformat() if isinstance(value, dt.datetime) else value for name, value in values.items()}
        return self.spark.range(0, 1, 1, 1).select(*[F.lit(texts.get(f.name)).cast(f.dataType).alias(f.name) for f in LOG_SCHEMA])

    def _write_log(self, rows: DataFrame, mode: str = "append") -> None:
        cols = [f.name for f in LOG_SCHEMA]
        rows.select(*cols).coalesce(1).write.mode(mode).partitionBy("kind").parquet(self.log_path)

    def _log(self, *kinds: str) -> DataFrame:
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path).filter(F.col("kind").isin(*kinds))

    def audit(self) -> DataFrame:
        """All status rows; a finished load's commit record is also its final row."""
        return self._log("audit", "commit").select(*[f.name for f in AUDIT_SCHEMA])

    def applied(self) -> DataFrame:
        return self._log("commit").select(*[f.name for f in COMMIT_SCHEMA])

    def open_loads(self, sources: list[Source], start_time: dt.datetime) -> list[tuple[int, dt.datetime]]:
        """Load number and start time for each source: those of its interrupted load, or new ones."""
        if self._open is None:
            started = self._log("audit").filter("status = 'IN_PROGRESS' and source is not null")
            started = started.join(self.applied().select("load_id"), "load_id", "left_anti")
            # one row per interrupted load
            self._open = {(r["source"], r["source_time"]): (r["load_id"], r["start_time"]) for r in started.collect()}
        opened, started = [], []
        for source in sources:
            if source in self._open:
                opened.append(self._open.pop(source))
                continue
            load_id = self.next_load_id()
            started.append((load_id, *source, None, "IN_PROGRESS", start_time, None, 0, None, "audit"))
            opened.append((load_id, start_time))
            self._max_id = load_id
        if started:
            self._write_log(self.spark.createDataFrame(started, LOG_SCHEMA))
        return opened

    def next_load_id(self) -> int:
        if self._max_id is None:
            top = self.audit().agg(F.max("load_id")).first()[0]
            self._max_id = int(top or 0)
        return self._max_id + 1

    def finish_load(self, load_id: int, source: str, source_time: dt.datetime, batch_id: int | None, status: str,
                    start_time: dt.datetime, records: int, error_message: str | None, more: bool = False) -> None:
        """Append a load's one final record, which publishes its changes and is its last audit row.

        ``more`` says that other loads end right after this one, so a new base can wait for them.
        """
        published = [*self._published_loads(), load_id] if status == "COMPLETED" else self._published_loads()
        self._write_log(self._record(
            load_id=load_id, source=source, source_time=source_time, batch_id=batch_id, status=status, start_time=start_time,
            end_time=utc_now(), records_processed=records, error_message=error_message, kind="commit",
        ))
        self._published = published
        if self._max_id is not None:
            self._max_id = max(self._max_id, load_id)
        if self._applied is not None:
            self._applied.add((source, source_time))
        if not more and len(self._published_changes()) >= self.compact_after:
            self.compact()

    def was_applied(self, source: str, source_time: dt.datetime) -> bool:
        if self._applied is None:
            # one row per finished load: bounded by the number of files ever loaded
            self._applied = {(r[0], r[1]) for r in self.applied().select("source", "source_time").collect()}
        return (source, source_time) in self._applied

    def _published_loads(self) -> list[int]:
        if self._published is None:
            done = self.applied().filter(F.col("status") == "COMPLETED").select("load_id").collect()  # one row per load
            self._published = sorted(r[0] for r in done)
        return self._published

    def current_load_id(self) -> int:
        """The newest load whose changes were published, or 0 if there is none."""
        return max(self._published_loads(), default=0)

    def _newest_base(self) -> tuple[int, str]:
        if self._base is None:
            row = self._log("base").orderBy(F.desc("load_id")).first()
            self._base = (row["load_id"], row["source"])
        return self._base

    def _published_changes(self) -> list[int]:
        """Loads whose changes the newest base doesn't hold yet."""
        return [n for n in self._published_loads() if n > self._newest_base()[0]]

    def _with_changes(self, base: DataFrame, columns: list[Column]) -> DataFrame:
        """``base`` with the newest published version of each entity changed since.

        The changes are few, so only they are grouped; the base is filtered by their ids.
        """
        loads = self._published_changes()
        if not loads:
            return base
        reader = self.spark.read.schema(CHANGES_SCHEMA).option("basePath", os.path.join(self.root, "raw"))
        changes = reader.parquet(*[self.raw_path(n) for n in loads]).filter("ce_id is not null").select("load_id", *columns)
        if len(loads) > 1:
            newest = F.max_by(F.struct(*base.columns), "load_id").alias("_")
            changes = changes.groupBy(F.col("ce_id").alias("_id")).agg(newest).select("_.*")
        return base.join(changes.select("ce_id"), "ce_id", "left_anti").select(*base.columns).union(changes.select(*base.columns))

    def current_raw(self) -> DataFrame:
        """The published raw table."""
        base = self.spark.read.schema(RAW_SCHEMA).parquet(self._newest_base()[1])
        return self._with_changes(base, [F.col(f.name) for f in RAW_SCHEMA])

    def current_keys(self) -> DataFrame:
        """Per entity the hash of its current document, and whether it must stay as it is (``is_fixed``)."""
        base = self.spark.read.schema(KEYS_SCHEMA).parquet(self._table_after("keys", self._newest_base()[0]))
        return self._with_changes(base, [F.col("ce_id"), F.col(CANONICAL), F.col("data_hash").isNull().alias("is_fixed")])

    def compact(self) -> None:
        """Write the whole raw table as the new base. The changes stay, as the record of what each load did."""
        load_id = self.current_load_id()
        path = self._table_after("base", load_id)
        self.current_raw().write.mode("overwrite").parquet(path)
        self.current_keys().write.mode("overwrite").parquet(self._table_after("keys", load_id))
        self._write_log(self._place_record("base", load_id, path))
        self._base = (load_id, path)

    # -- models published together -------------------------------------------
    def published_models(self) -> tuple[int, str] | None:
        """The load after which the published models were built, and their folder; None before the first build."""
        row = self._log("models").orderBy(F.desc("load_id")).first()
        return None if row is None else (row["load_id"], row["source"])

    def publish_models(self, load_id: int, path: str) -> None:
        """Make the models under ``path`` the published ones, all at once."""
        self._write_log(self._place_record("models", load_id, path))
