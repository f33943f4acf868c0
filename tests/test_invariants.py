"""Properties that must hold on the landed tables, whatever their contents."""

import math
import os

import pytest
from pyspark.sql import functions as F

from balancete.operators import analytics, warehouse
from balancete.operators.common import carrier_balances
from balancete.operators.ledger import consolidate_ledger
from balancete.operators.quality import validate_split
from balancete.operators.registry import dedupe_registry, enrich_with_registry
from balancete.sources.tables import Tables
from balancete.workspace import new_folder


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return Tables(spark, path)


def test_enrichment_keeps_rows_and_split_is_a_partition(tables):
    consolidated = consolidate_ledger(tables.filing_lines())
    enriched = enrich_with_registry(consolidated, dedupe_registry(tables.carrier_registry()))
    validated = validate_split(enriched)
    n = consolidated.count()
    assert enriched.count() == n
    counts = validated.groupBy("is_clean").count().collect()
    assert sum(r["count"] for r in counts) == n
    assert validated.filter(F.col("is_clean") != (F.col("validation_errors") == "")).count() == 0


def test_dimension_load_is_idempotent(tables):
    dim, registry = tables.carrier_dim(), tables.carrier_registry()
    once = warehouse.load_dimension(dim, registry)
    twice = warehouse.load_dimension(once, registry)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == once.select("reg_ans").distinct().count()
    assert dim.select(*warehouse.DIM_COLUMNS).exceptAll(once).count() == 0


def test_fact_ids_unique_and_repeatable(tables):
    dim = warehouse.load_dimension(tables.carrier_dim(), tables.carrier_registry())
    first = warehouse.load_fact(consolidate_ledger(tables.filing_lines()), dim).rows
    second = warehouse.load_fact(consolidate_ledger(tables.filing_lines()), dim).rows
    assert first.count() == first.select("id").distinct().count()
    assert sorted(first.collect()) == sorted(second.collect())


def test_warehouse_load_twice_equals_once(spark, tables):
    wh = warehouse.Warehouse(spark, new_folder(spark, "test-warehouse"))
    wh.create_if_absent(tables.carrier_dim(), tables.expense_facts())
    once = sorted(warehouse.warehouse_load(wh, tables.filing_lines(), tables.carrier_registry()).collect())
    twice = sorted(warehouse.warehouse_load(wh, tables.filing_lines(), tables.carrier_registry()).collect())
    assert once == twice
    ids = [r.id for r in once]
    assert len(ids) == len(set(ids))


def test_purge_removes_carriers_from_both_tables(spark, tables):
    wh = warehouse.Warehouse(spark, new_folder(spark, "test-purge"))
    wh.create_if_absent(tables.carrier_dim(), tables.expense_facts())
    victims = wh.dim().orderBy("reg_ans").limit(2).select("reg_ans")
    names = [r.reg_ans for r in victims.collect()]
    purged = warehouse.purge_carriers(wh, victims, new_folder(spark, "test-purged"))
    assert purged.facts().filter(F.col("reg_ans").isin(names)).count() == 0
    assert purged.dim().filter(F.col("reg_ans").isin(names)).count() == 0
    expected = wh.facts().filter(~F.col("reg_ans").isin(names)).count()
    assert purged.facts().count() == expected


def test_approximate_answers_within_their_bounds(tables):
    facts = tables.expense_facts()
    exact = {r.data_trimestre: r.n for r in analytics.carrier_period_ytd(facts).groupBy("data_trimestre")
             .agg(F.count("*").alias("n")).collect()}
    for r in analytics.approx_distinct_carriers(facts).collect():
        assert abs(r.carriers_estimate - exact[r.data_trimestre]) <= 0.05 * exact[r.data_trimestre]
    values = {}
    for r in analytics.carrier_period_ytd(facts).collect():
        values.setdefault(r.data_trimestre, []).append(float(r.ytd))
    for r in analytics.approx_ytd_quantiles(facts).collect():
        ordered = sorted(values[r.data_trimestre])
        n = len(ordered)
        assert r.n == n
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1), (p, got)


def test_ids_do_not_depend_on_partitions(spark):
    from balancete.operators.warehouse import assign_ids

    rows = spark.range(5000).selectExpr("id % 700 AS a", "id % 11 AS b")
    one, other = ({(r.id, r.a, r.b) for r in assign_ids(rows.repartition(n), ["a", "b"], 7).collect()} for n in (1, 9))
    assert one == other and {i for i, *_ in one} == set(range(7, 5007))


def test_reports_over_stored_balances(tables):
    facts, dim = tables.expense_facts(), tables.carrier_dim()
    balances = carrier_balances(facts)
    for report in (analytics.top_growth, analytics.top_states, analytics.avg_per_carrier_by_state, analytics.above_market_carriers, analytics.market_statistics):
        assert sorted(map(str, report(facts, dim).collect())) == sorted(map(str, report(balances, dim).collect())), report.__name__


def test_checked_tax_ids_give_the_same_split(tables):
    lines = consolidate_ledger(tables.filing_lines()), dedupe_registry(tables.carrier_registry())
    one, other = (validate_split(enrich_with_registry(*lines, check_tax_ids=checked)) for checked in (False, True))
    assert one.columns == other.columns and one.exceptAll(other).count() == other.exceptAll(one).count() == 0
