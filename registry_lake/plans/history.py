"""What changed from load to load: entity versions, changed fields, pharmacy contracts and participation.

All of these replay the loads at once (:func:`registry_lake.plans.loads.replay_events`)
and look at each entity's versions in order. Only the fields a history needs leave the
parsed documents; nothing keeps a full state per load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from registry_lake.functions.columns import END_OF_TIME, ts_lit
from registry_lake.functions.documents import FIELD_HASHES
from registry_lake.functions.json import elements_at, text_at
from registry_lake.plans.loads import Fields, feed_records, replay_events


def _in_order() -> WindowSpec:
    """An entity's versions from the first load to the last."""
    return Window.partitionBy("ce_id").orderBy("rank")


def _text(path: str):
    return lambda parsed, text: text_at(parsed, path)


def entity_versions(raw: DataFrame, feed: DataFrame, fields: Fields, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """One row per change of an entity's stored document, with its number and the time of the next one.

    Also returns the loaded files (``source``, ``run_ts``, ``rank``).
    """
    ev, files = replay_events(raw, feed_records(feed), fields, keys)
    versions = ev.filter("is_version").withColumns({
        "version_sequence": F.row_number().over(_in_order()).cast("bigint"), "next_at": F.lead("loaded_at").over(_in_order()),
        "is_current": F.lead(F.lit(1)).over(_in_order()).isNull(),
    })
    return versions, files.filter("loadable").select("source", "run_ts", "rank")


def entity_version_history(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Type-2 history: one dated version per change of each entity's stored document."""
    versions, _ = entity_versions(raw, feed, {
        "registry_id": _text("$.id340B"), "entity_name": _text("$.name"), "participating": _text("$.participating"), "edited": _text("$.editDate"),
    }, ["id340B", "name", "participating", "editDate"])
    return versions.select(
        "ce_id", "version_sequence", F.col("loaded_at").alias("valid_from"), F.coalesce("next_at", ts_lit(END_OF_TIME)).alias("valid_to"),
        "is_current", F.col("registry_id").alias("id_340b"), "entity_name", F.col("participating").cast("boolean").alias("is_participating"),
        F.col("edited").cast("timestamp_ntz").alias("source_edited_at"),
    )


def _field_hashes(parsed: Column, text: Column) -> Column:
    """Top-level keys with a hash of each value's canonical JSON; a key that holds null stays."""
    hashes = F.try_variant_get(parsed, f"$.{FIELD_HASHES}", "map<string,string>")
    return F.transform_values(F.coalesce(hashes, F.create_map().cast("map<string,string>")), lambda _, h: F.unhex(h))


def entity_change_fields(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Per load and replaced document, the top-level fields whose values differ from the stored one.

    Values are compared as JSON values; a missing key differs from one that holds null.
    """
    versions, _ = entity_versions(raw, feed, {"fields": _field_hashes}, [FIELD_HASHES])
    pairs = versions.withColumn("before", F.lag("fields").over(_in_order())).filter("status = 'changed'")
    differs = lambda k: ~F.try_element_at("fields", k).eqNullSafe(F.try_element_at("before", k))
    changed = F.filter(F.array_union(F.map_keys("fields"), F.map_keys("before")), differs)
    return pairs.select(F.col("source").alias("file_name"), "ce_id", "loaded_at", F.array_sort(changed).alias("changed_fields"))


def _contracts(parsed: Column, text: Column) -> Column:
    item = lambda p: F.struct(
        text_at(p, "$.pharmacyId").alias("pharmacy_id"), text_at(p, "$.contractId").alias("contract_id"),
        text_at(p, "$.beginDate").alias("begin"), text_at(p, "$.certifiedDecertifiedDate").alias("certified"),
    )
    return F.filter(F.transform(elements_at(parsed, "$.contractPharmacies"), item), lambda c: c["pharmacy_id"].isNotNull())


def pharmacy_contract_history(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Per contract of an entity with a pharmacy: the versions in which it appears, disappears or changes its dates.

    A contract listed repeatedly in one version counts once, with the latest of each date.
    Each contract's versions are compared with one another, so an entity with very many
    contracts is spread over many tasks.
    """
    versions, _ = entity_versions(raw, feed, {"contracts": _contracts}, ["contractPharmacies"])
    dates = ["begin_date", "certified_decertified_date"]
    listed = versions.select("ce_id", "version_sequence", "loaded_at", "next_at", "is_current", F.inline("contracts")).groupBy(
        "ce_id", "pharmacy_id", "contract_id", "version_sequence", "loaded_at", "next_at", "is_current"
    ).agg(*[F.max(F.col(text).cast("timestamp_ntz")).alias(name) for text, name in zip(["begin", "certified"], dates)])
    w = Window.partitionBy("ce_id", "pharmacy_id", "contract_id").orderBy("version_sequence")
    number = F.col("version_sequence")
    held_before = F.coalesce(F.lag("version_sequence").over(w) == number - 1, F.lit(False))
    held_after = F.coalesce(F.lead("version_sequence").over(w) == number + 1, F.lit(False))
    same_dates = F.lag(F.struct(*dates)).over(w).eqNullSafe(F.struct(*dates))
    here = F.when(~held_before, "appeared").when(~same_dates, "dates_changed")
    gone = F.when(~held_after & ~F.col("is_current"), "disappeared")
    events = listed.withColumns({"_here": here, "_gone": gone}).select(
        "ce_id", "pharmacy_id", "contract_id", *dates, F.inline(F.array(
            F.struct(number.alias("version_sequence"), F.col("loaded_at"), F.col("_here").alias("event")),
            F.struct((number + 1).alias("version_sequence"), F.col("next_at").alias("loaded_at"), F.col("_gone").alias("event")),
        )),
    )
    return events.filter("event is not null").select("ce_id", "pharmacy_id", "contract_id", "version_sequence", "loaded_at", "event", *dates)


def participation_trend(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Per load and entity type: entities, participating ones, and how many joined and left with that load.

    Every version adds its entity to one type and takes its predecessor from another.
    These changes are summed by load and type; running sums over that small table
    then give the state after each load.
    """
    versions, files = entity_versions(raw, feed, {"type": _text("$.entityType"), "participating": _text("$.participating")}, ["entityType", "participating"])
    active = F.coalesce(F.col("participating").cast("boolean"), F.lit(False))
    moves = versions.select("ce_id", "rank", "type", active.alias("active")).withColumns({
        "old_type": F.lag("type").over(_in_order()), "old_active": F.coalesce(F.lag("active").over(_in_order()), F.lit(False)),
        "known": F.lag(F.lit(True)).over(_in_order()).isNotNull(),
    })
    same_type = F.col("known") & F.col("type").eqNullSafe(F.col("old_type"))
    count = lambda c, name, sign=1: (sign * c.cast("bigint")).alias(name)
    none = F.lit(0).cast("bigint")
    changes = moves.select("rank", F.inline(F.array(
        F.struct(F.col("type").alias("entity_type"), F.lit(1).cast("bigint").alias("total"), count(F.col("active"), "active"),
                 count((F.col("rank") > 0) & F.col("active") & ~(same_type & F.col("old_active")), "joined"), none.alias("left")),
        F.struct(F.col("old_type").alias("entity_type"), count(F.col("known"), "total", -1), count(F.col("old_active"), "active", -1),
                 none.alias("joined"), count(F.col("old_active") & ~(same_type & F.col("active")), "left")),
    )).alias("entity_type", "total", "active", "joined", "left"))
    sums = lambda df: df.groupBy("rank", "entity_type").agg(*[F.sum(c).alias(c) for c in ("total", "active", "joined", "left")])
    by_load = sums(changes)
    # One row per entity type and loaded file, so that a load without changes of a type has its row too.
    steps = by_load.select("entity_type").distinct().join(F.broadcast(files.select("rank")), how="cross")
    steps = steps.select("rank", "entity_type", *[none.alias(c) for c in ("total", "active", "joined", "left")])
    after = Window.partitionBy("entity_type").orderBy("rank")
    state = sums(by_load.union(steps)).withColumns({"all": F.sum("total").over(after), "participating": F.sum("active").over(after)})
    found = state.filter((F.col("all") > 0) | (F.col("all") - F.col("total") > 0)).join(F.broadcast(files), "rank")
    return found.select(
        F.col("source").alias("file_name"), "entity_type", F.col("run_ts").alias("loaded_at"), F.col("all").alias("total_entities"),
        F.col("participating").alias("participating_entities"), F.col("joined").alias("joined_entities"), F.col("left").alias("left_entities"),
    )
