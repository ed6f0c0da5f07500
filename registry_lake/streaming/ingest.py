"""Structured Streaming over export drops: incremental loads and a quarantine of bad records.

An export is dropped as any number of Parquet part files with the feed's columns
(``file_name``, ``export_date``, ``arrived_at``, ``pos``, ``doc``). When all parts are
there, a notice follows: one row with the export's name, arrival time, folder and
number of rows. :func:`publish_export` writes both.

* :func:`ingest_stream` streams the notices, not the records. Each export then is one
  audited load (:func:`registry_lake.plans.loads.apply_load`) that reads its parts in
  parallel like any table. An export without a notice, or with rows missing, is never
  loaded in part. A replayed micro-batch finds its exports committed and skips them,
  so none is applied or counted twice across stops and restarts.
* :func:`quarantine_stream` streams the parts and appends every record that cannot load
  to a Parquet table through the exactly-once file sink, deduplicated on (file, position)
  in streaming state that holds only the bad records' keys.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registry_lake.plans.feed import classify_records
from registry_lake.plans.loads import LoadResult, apply_load
from registry_lake.plans.marts import fact_provider_participation
from registry_lake.plans.reports import participation_overview_from_fact
from registry_lake.plans.staging import parse_raw
from registry_lake.session import written_once
from registry_lake.sources.tables import FEED_SCHEMA
from registry_lake.sources.warehouse import Warehouse

NOTICE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("parts", T.StringType()),
    T.StructField("rows", T.LongType()),
])


class IncompleteExport(Exception):
    """An export whose notice announces more or fewer rows than its parts hold."""


def publish_export(records: DataFrame, drops_dir: str, file_name: str, arrived_at: dt.datetime) -> None:
    """Drop one export: its rows in as many parts as ``records`` has partitions, then the notice."""
    name = f"{file_name}-{uuid.uuid4().hex[:8]}"
    parts = os.path.join("exports", name)
    written = Observation(name)
    rows = records.select(*[f.name for f in FEED_SCHEMA]).observe(written, F.count(F.lit(1)).alias("rows"))
    rows.write.parquet(os.path.join(drops_dir, parts))
    notice = records.sparkSession.createDataFrame([(file_name, arrived_at, parts, written.get["rows"])], NOTICE_SCHEMA)
    notice.coalesce(1).write.parquet(os.path.join(drops_dir, "notices", name))


def _read_stream(spark: SparkSession, schema: T.StructType, folder: str) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFileAge", "36500d")
    return reader.parquet(folder)


def apply_notices(
    wh: Warehouse,
    notices: DataFrame,
    batch_id: int,
    drops_dir: str,
    on_load: Callable[[Warehouse, LoadResult], None] | None = None,
) -> list[LoadResult]:
    """Apply the announced exports in arrival order, one load each, skipping committed ones."""
    results = []
    for notice in sorted(notices.collect(), key=lambda n: (n["arrived_at"], n["file_name"])):  # one row per export
        name, arrived = notice["file_name"], notice["arrived_at"]
        if wh.was_applied(name, arrived):
            same = (F.col("source") == name) & (F.col("source_time") == F.lit(arrived)) & (F.col("load_id") == wh.current_load_id())
            last = wh.applied().filter(same).first() if on_load is not None else None
            if last is not None:
                on_load(wh, LoadResult(last["load_id"], last["source"], last["status"], last["records_processed"]))
            continue
        records = wh.spark.read.schema(FEED_SCHEMA).parquet(os.path.join(drops_dir, notice["parts"]))
        found = records.count()
        if found != notice["rows"]:
            raise IncompleteExport(f"{name}: {found} of {notice['rows']} rows are there")
        res = apply_load(wh, records.select("pos", "doc"), arrived, name, batch_id)
        results.append(res)
        if on_load is not None and res.status == "COMPLETED":
            on_load(wh, res)
    return results


def ingest_stream(
    spark: SparkSession,
    drops_dir: str,
    wh: Warehouse,
    checkpoint_dir: str | None = None,
    on_load: Callable[[Warehouse, LoadResult], None] | None = None,
    every: str | None = None,
) -> StreamingQuery | None:
    """Apply dropped exports, one load per export.

    By default every export announced so far is applied and the call returns when they
    are done. With ``every`` (for example ``"5 minutes"``) the stream keeps
    running on that processing-time trigger and the running query is returned.
    After a stop, an interrupted load resumes under its number, and ``on_load`` runs
    for a load that was published just before the stop.
    """
    ck = checkpoint_dir or os.path.join(wh.root, "_checkpoints", "ingest")
    writer = (
        _read_stream(spark, NOTICE_SCHEMA, os.path.join(drops_dir, "notices")).writeStream
        .foreachBatch(lambda df, bid: apply_notices(wh, df, bid, drops_dir, on_load))
        .option("checkpointLocation", ck)
    )
    if every is not None:
        return writer.trigger(processingTime=every).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return None


def republish_participation_overview(wh: Warehouse, result: LoadResult) -> None:
    """Rebuild the participation report from the raw table the load just published."""
    # The report reads its rows several times, to count and to sort them.
    fact = written_once(fact_provider_participation(parse_raw(wh.current_raw())), "participation-fact")
    report = participation_overview_from_fact(fact)
    report.write.mode("overwrite").parquet(report_path(wh, result.load_id))


def report_path(wh: Warehouse, load_id: int) -> str:
    return os.path.join(wh.table_path("reports", "participation_overview"), f"load_id={load_id}")


def latest_report(wh: Warehouse) -> DataFrame:
    """The report published by the newest completed load, in report order."""
    df = wh.spark.read.parquet(report_path(wh, wh.current_load_id()))
    return df.orderBy(F.col("mission_alignment_category").asc(), F.col("days_in_program").desc_nulls_first())


def quarantine_stream(spark: SparkSession, drops_dir: str, out_dir: str, checkpoint_dir: str) -> None:
    """Append records that cannot load (file, position, export date, reason, text) to ``out_dir``."""
    bad = classify_records(_read_stream(spark, FEED_SCHEMA, os.path.join(drops_dir, "exports"))).filter(F.col("reason").isNotNull())
    rows = bad.select("file_name", "pos", "export_date", "reason", "doc").dropDuplicates(["file_name", "pos"])
    q = (
        rows.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
