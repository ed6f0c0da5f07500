"""Network views against brute-force Python over the staged rows."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import random

import pytest
from pyspark.sql import functions as F

from registry_lake.operators.graph import connected_components
from registry_lake.plans import marts as M
from registry_lake.plans import networks as N
from registry_lake.plans import staging as S
from registry_lake.sources.tables import read_raw


def test_pharmacy_chain_reach(spark, odd):
    ph = S.stg_pharmacies(S.parse_raw(read_raw(spark, odd)))
    rows = ph.select("pharmacy_id", "ce_id", "state", "begin_date").collect()
    by = defaultdict(list)
    for r in rows:
        by[r.pharmacy_id].append(r)
    total = len(rows)
    want = {}
    for pid, rs in by.items():
        dates = [r.begin_date for r in rs if r.begin_date is not None]
        share = (Decimal(100 * len(rs)) / Decimal(total)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        want[pid] = (len({r.ce_id for r in rs}), len(rs), len({r.state for r in rs if r.state is not None}),
                     min(dates, default=None), max(dates, default=None), share)
    out = N.pharmacy_chain_reach(ph).collect()
    got = {r.pharmacy_id: tuple(r)[1:] for r in out}
    assert got == want
    keys = [(-r.entities, -r.contracts, r.pharmacy_id) for r in out]
    assert keys == sorted(keys)


def test_shared_contacts(spark, odd):
    dc = M.dim_contacts(S.parse_raw(read_raw(spark, odd)))
    want = {r.contact_key for r in dc.collect() if r.is_current and r.entity_count > 1}
    got = [r.contact_key for r in N.shared_contacts(dc).collect()]
    assert set(got) == want and len(got) == len(want) and want


def merged(links):
    """Components by merging sets, as node -> smallest node."""
    group = {}
    for a, b in links:
        one, two = group.setdefault(a, {a}), group.setdefault(b, {b})
        if one is not two:
            one |= two
            group.update(dict.fromkeys(two, one))
    return {node: min(members) for node, members in group.items()}


SHAPES = {
    "chain": [(i, i + 1) for i in range(300)],
    "chain the other way": [(1000 - i, 999 - i) for i in range(150)],
    "hot node": [(5000, i) for i in range(2000)] + [(i, i + 10_000) for i in range(0, 2000, 7)],
    "pairs": [(2 * i, 2 * i + 1) for i in range(200)] + [(3, 3), (3, 2)],
    "random": [(random.Random(i).randrange(400), random.Random(-i).randrange(400)) for i in range(1, 300)],
}


@pytest.mark.parametrize("shape", SHAPES)
def test_connected_components(spark, shape):
    links = SHAPES[shape][:]
    random.Random(1).shuffle(links)
    df = spark.createDataFrame([*links, (None, 1)], "a long, b long")
    assert {r.node: r.component for r in connected_components(df, "a", "b").collect()} == merged(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").collect() == []


def test_provider_networks(spark, odd):
    docs = S.parse_raw(read_raw(spark, odd))
    contacts = S.stg_contacts(docs)
    rows = contacts.select("ce_id", M.contact_key().alias("person")).collect()
    entities = {r.ce_id for r in docs.select("ce_id").collect()}
    home = merged([(str(r.ce_id).zfill(12), "p" + r.person) for r in rows])
    home = {e: int(home.get(str(e).zfill(12), str(e))) for e in entities}
    want = {}
    for e, network in home.items():
        members = {x for x, n in home.items() if n == network}
        want[e] = (network, len(members), len({r.person for r in rows if r.ce_id in members}))
    got = N.provider_networks(docs, contacts).collect()
    assert {r.ce_id: (r.network_id, r.network_entities, r.network_people) for r in got} == want and len(got) == len(want)
    assert any(n > 2 for _, n, _ in want.values())


def test_networks_of_one_very_busy_person(spark):
    # Made-up contacts: one person serves a third of all entities, and some entities have none.
    names = F.when(F.col("id") % 3 == 0, F.lit("Busy, Person")).otherwise(F.concat(F.lit("p"), F.floor(F.col("id") / 2)))
    contacts = spark.range(900).select(F.col("id").alias("ce_id"), names.alias("contact_name"), F.lit("555").alias("phone_number"))
    got = {r.ce_id: tuple(r)[1:] for r in N.provider_networks(spark.range(1000).toDF("ce_id"), contacts).collect()}
    assert got[3] == got[897] and got[3][:2] == (0, 300) and got[950] == (950, 1, 0)
