"""Exports that are dropped in parts: each loads once and whole."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from registry_lake.sources.warehouse import Warehouse
from registry_lake.streaming import ingest

DAY = dt.datetime(2025, 3, 3, 5, 0, 0, 123456)


def export(spark, day, ids, parts):
    """A made-up export of one short record per id."""
    doc = F.concat(F.lit('{"ceId": '), F.col("id").cast("string"), F.lit(f', "day": {day}}}'))
    arrived = F.lit(DAY + dt.timedelta(day)).cast("timestamp_ntz")
    rows = spark.createDataFrame([(i,) for i in ids], "id long").repartition(parts)
    return rows.select(F.lit(f"day-{day}").alias("file_name"), F.lit(None).cast("date").alias("export_date"), arrived.alias("arrived_at"), F.col("id").alias("pos"), doc.alias("doc"))


@pytest.fixture
def warehouse(spark, tmp_path):
    raw = spark.createDataFrame([], "_loaded_at timestamp_ntz, ce_id bigint, id_340b string, data string, data_hash string")
    history = spark.createDataFrame([], "load_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, records_processed bigint, status string, error_message string")
    return Warehouse(spark, str(tmp_path / "warehouse")).initialize(raw, history)


def days(wh):
    return {r.ce_id: r._loaded_at for r in wh.current_raw().collect()}


def test_export_in_parts_loads_once_and_whole(spark, tmp_path, warehouse):
    drops = str(tmp_path / "drops")
    # The later export is announced first; the other one's parts are there, but not its notice.
    ingest.publish_export(export(spark, 2, range(40), 8), drops, "day-2", DAY + dt.timedelta(2))
    export(spark, 1, range(60), 4).write.parquet(f"{drops}/exports/unannounced")
    ingest.ingest_stream(spark, drops, warehouse)
    assert days(warehouse) == dict.fromkeys(range(40), DAY + dt.timedelta(2))
    ingest.publish_export(export(spark, 3, range(30, 50), 5), drops, "day-3", DAY + dt.timedelta(3))
    again = Warehouse(spark, warehouse.root)
    ingest.ingest_stream(spark, drops, again)
    assert days(again) == {i: DAY + dt.timedelta(2 if i < 30 else 3) for i in range(50)}
    assert sorted((r.source, r.records_processed) for r in again.applied().collect()) == [("day-2", 40), ("day-3", 20)]


def test_export_with_missing_parts_is_not_applied(spark, tmp_path, warehouse):
    drops = tmp_path / "drops"
    ingest.publish_export(export(spark, 1, range(20), 4), str(drops), "day-1", DAY)
    part = next((drops / "exports").glob("*/part-*.parquet"))
    held = part.read_bytes()
    part.unlink()
    with pytest.raises(StreamingQueryException, match="of 20 rows are there"):
        ingest.ingest_stream(spark, str(drops), warehouse)
    assert days(warehouse) == {}
    part.write_bytes(held)
    part.with_name(f".{part.name}.crc").unlink(missing_ok=True)
    ingest.ingest_stream(spark, str(drops), Warehouse(spark, warehouse.root))
    assert len(days(Warehouse(spark, warehouse.root))) == 20
