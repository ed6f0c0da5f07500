"""Load every export file in a landing folder, one audited load per file in modification order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.plans.loads import LoadResult, apply_loads
from registry_lake.sources.landing import landing_records
from registry_lake.sources.warehouse import Warehouse


def load_landing_files(wh: Warehouse, files: DataFrame) -> list[LoadResult]:
    """Apply each file (envelope or JSON Lines) in order of modification time, then path.

    Only the listing (path and time, one row per file) reaches the driver. All new
    files are split into records and compared in common jobs, and then published one
    after another. A file already applied by an earlier run is skipped, so a rerun
    after a stop goes on where it ended. A file that was replaced by a newer one
    under the same name is loaded again.
    """
    listing = files.select("path", "modification_time").distinct().orderBy("modification_time", "path").collect()
    new = [(path, time) for path, time in listing if not wh.was_applied(path, time)]
    if not new:
        return []
    wanted = wh.spark.createDataFrame(new, "path string, modification_time timestamp_ntz")
    return apply_loads(wh, landing_records(files.join(F.broadcast(wanted), wanted.columns, "left_semi")), new)
