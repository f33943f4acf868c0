"""Small hand-built inputs with known answers (names and values are made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from balancete.operators import analytics, audits, lookups, summary
from balancete.operators.ledger import consolidate_ledger, ledger_restatements
from balancete.operators.quality import validate_split
from balancete.operators.registry import dedupe_registry, enrich_with_registry, registry_changes

NEEDLE = "Despesas com Eventos / Sinistros"
LINE_SCHEMA = "data string, reg_ans string, cd_conta_contabil string, descricao string, vl_saldo_final string"


def test_consolidation_drops_zero_and_copies_keeps_reversals(spark):
    lines = spark.createDataFrame(
        [
            ("2024-07-01", "310042", "41", f"{NEEDLE} / exames", "7.310,45"),
            ("01/07/2024", "310042\t", "41", f"{NEEDLE} / exames  ", "7.310,45"),
            ("2024-07-01", "310042", "41", f"{NEEDLE} / consultas", "7.310,45"),
            ("2024-10-01", "310777", "4111", NEEDLE.upper(), "-88,09"),
            ("2024-10-01", "310777", "4111", NEEDLE, "0,00"),
            ("2024-10-01", "310778", "4111", "Receita financeira", "3,00"),
            (None, "310779", "4111", NEEDLE, None),
        ],
        LINE_SCHEMA,
    )
    rows = sorted((r.carrier_id, str(r.amount), r.year, r.quarter) for r in consolidate_ledger(lines).collect())
    assert rows == [
        ("310042", "7310.45", 2024, 3),
        ("310042", "7310.45", 2024, 3),
        ("310777", "-88.09", 2024, 4),
        ("310779", "None", None, None),
    ]


REGISTRY_SCHEMA = "registro_operadora string, cnpj string, razao_social string, modalidade string, uf string, file_row bigint"


def test_enrichment_keeps_every_line_and_fills_unknowns(spark):
    lines = spark.createDataFrame([("2024-07-01", c, "41", NEEDLE, "9,9") for c in ("310042", "310777", "310999", None)], LINE_SCHEMA)
    registry = spark.createDataFrame(
        [
            (" 310042", "471935000237.0", "Vale do Ipê Planos", "Cooperativa", "", 7),
            ("310042", "1", "Renamed later", "Other", "AC", 9),
            ("310777", None, "", None, "TO", 8),
        ],
        REGISTRY_SCHEMA,
    )
    enriched = enrich_with_registry(consolidate_ledger(lines), dedupe_registry(registry)).collect()
    got = {r.carrier_id: (r.tax_id, r.legal_name, r.state, r.modality) for r in enriched}
    assert got == {
        "310042": ("00471935000237", "Vale do Ipê Planos", "ND", "Cooperativa"),
        "310777": (None, None, "TO", "DESCONHECIDO"),
        "310999": (None, None, "ND", "DESCONHECIDO"),
        None: (None, None, "ND", "DESCONHECIDO"),
    }


def test_validation_reasons(spark):
    tax_id, name, value = "Invalid CNPJ; ", "Missing Razao Social; ", "Non-Positive Value; "
    cases = [
        ("53281640000345", "Serra Azul", "0.01", ""),
        ("53281640000346", "Serra Azul", "12.00", tax_id),
        ("77777777777777", None, "-1.00", tax_id + name + value),
        ("471935000237", " ", "3.00", ""),
        (None, "", None, tax_id + name + value),
        ("53281640000345", "Serra Azul", "0.00", value),
    ]
    rows = [(i, t, n, Decimal(a) if a else None) for i, (t, n, a, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, "i int, tax_id string, legal_name string, amount decimal(18,2)")
    assert [r.validation_errors for r in validate_split(df).orderBy("i").collect()] == [errors for *_, errors in cases]


def test_carrier_summary_uses_one_latest_date(spark):
    q3, q4 = "2024-07-01", "2024-10-01"
    lines = [(q3, "310042", "20,00"), (q4, "310042", "1,00"), (q4, "310042", "4,00"), (q4, "310042", "-50,00"), (q3, "310777", "900,00"), ("2025-01-01", "310999", "5,00")]
    ledger = consolidate_ledger(spark.createDataFrame([(d, c, "41", NEEDLE, a) for d, c, a in lines], LINE_SCHEMA))
    registry = spark.createDataFrame(
        [("310042", "53281640000345", "Serra Azul", "Cooperativa", "TO", 1), ("310777", "00471935000237", "Vale do Ipê", "Cooperativa", "AC", 2)], REGISTRY_SCHEMA
    )
    expected = [("310042", Decimal("5.00"), 2.12, 2, Decimal("2.50"))]
    clean = summary.clean_ledger(spark.createDataFrame([(d, c, "41", NEEDLE, a) for d, c, a in lines], LINE_SCHEMA), registry)
    for result in (summary.summarise_ledger(ledger, registry), summary.carrier_summary(clean)):
        assert [(r.carrier_id, r.total, round(r.std_dev, 2), r.active_quarters, r.avg_per_quarter) for r in result.collect()] == expected


def _small_warehouse(spark):
    dim = spark.createDataFrame(
        [
            ("000001", "11222333000181", "ALFA SAÚDE", "SP", "Medicina de Grupo"),
            ("000002", "04439627000102", "BETA", "SP", "Seguradora"),
            ("000003", None, "GAMA", "RJ", "Odontologia"),
            ("000004", "11222333000181", "DELTA", "MG", None),
        ],
        "reg_ans string, cnpj string, razao_social string, uf string, modalidade string",
    )
    q1, q2, q3 = dt.date(2025, 1, 1), dt.date(2025, 4, 1), dt.date(2025, 7, 1)
    cells = [
        ("000001", "411111061", [100, 250, 450]), ("000001", "411", [100, 250, 450]),
        ("000002", "411111061", [400, 700, 900]), ("000002", "411112051", [None, None, -50]),
        ("000003", "411111061", [50, None, 80]), ("000004", "411111061", [-10, 20, 30]),
        ("999999", "411111061", [None, None, 700]),
    ]
    rows = []
    for carrier, account, values in cells:
        for period, v in zip([q1, q2, q3], values):
            if v is not None:
                rows.append((len(rows) + 1, period, carrier, account, Decimal(v)))
    facts = spark.createDataFrame(
        rows, "id bigint, data_trimestre date, reg_ans string, conta_contabil string, vl_saldo_final decimal(18,2)")
    return facts, dim


def test_small_warehouse_answers(spark):
    facts, dim = _small_warehouse(spark)
    assert audits.orphan_facts(facts, dim).first().orphan_rows == 1
    loaded = facts.join(dim.select("reg_ans"), "reg_ans", "left_semi")
    assert loaded.count() == 15

    growth = [(r.reg_ans, r.first_q_val, r.last_q_val, r.growth_pct) for r in analytics.top_growth(loaded, dim).collect()]
    assert growth == [("000001", Decimal("100.00"), Decimal("200.00"), Decimal("100.000000")),
                      ("000002", Decimal("400.00"), Decimal("150.00"), Decimal("-62.500000"))]
    assert [(r.uf, r.total_expenses) for r in analytics.top_states(loaded, dim).collect()] == [
        ("SP", Decimal("1300.00")), ("RJ", Decimal("80.00")), ("MG", Decimal("30.00"))]
    assert [(r.uf, float(r.avg_per_carrier)) for r in analytics.avg_per_carrier_by_state(loaded, dim).collect()] == [
        ("SP", 650.0), ("RJ", 80.0), ("MG", 30.0)]
    means = {r.data_trimestre.month: float(r.avg_market_expense) for r in analytics.market_average(loaded).collect()}
    assert means == {1: 135.0, 4: 323.333333, 7: 352.5}
    above = [(r.reg_ans, r.quarters_above_avg) for r in analytics.above_market_carriers(loaded, dim).collect()]
    assert above == [("000002", 3)]
    kpis = analytics.market_kpis(loaded).first()
    assert (kpis.total_expenses, kpis.average_expenses) == (Decimal("1410.00"), Decimal("352.50"))
    profile = {r.scope: r for r in audits.ledger_profile(loaded).collect()}
    assert (profile["all"].carriers, profile["all"].periods, profile["all"].total_value) == (4, 3, Decimal("3720.00"))
    assert profile["leaf"].total_value == Decimal("2920.00")
    assert (profile["all"].min_value, profile["all"].max_value) == (Decimal("-50.00"), Decimal("900.00"))
    levels = [(r.account_level, r.row_count, r.total_value) for r in audits.account_level_profile(loaded).collect()]
    assert levels == [(3, 3, Decimal("800.00")), (9, 12, Decimal("2920.00"))]
    assert [r.reg_ans for r in lookups.search_carriers(dim, "saude").collect()] == ["000001"]


def test_state_totals_add_up_to_market_total(spark):
    facts, dim = _small_warehouse(spark)
    loaded = facts.join(dim.select("reg_ans"), "reg_ans", "left_semi")
    states = analytics.expenses_by_state(loaded, dim).agg(F.sum("total_expenses")).first()[0]
    assert states == analytics.market_kpis(loaded).first().total_expenses


def test_market_statistics_record(spark):
    facts, dim = _small_warehouse(spark)
    rec = analytics.market_statistics(facts, dim).first()
    assert rec.total_expenses == Decimal("2110.00")
    assert [t.reg_ans for t in rec.top_5_operators] == ["000002", "000001", "000003", "000004"]
    assert [s.uf for s in rec.expenses_by_uf] == ["SP", "RJ", "MG"]
    empty = analytics.market_statistics(facts.limit(0), dim).first()
    assert (empty.total_expenses, empty.average_expenses, empty.top_5_operators, empty.expenses_by_uf) == (
        Decimal("0.00"), Decimal("0.00"), [], [])


def test_carrier_page_totals_and_bounds(spark):
    _, dim = _small_warehouse(spark)
    page = lookups.carrier_page(dim, None, page=2, limit=3).collect()
    assert [(r.reg_ans, r.total, r.total_pages) for r in page] == [("000004", 4, 2)]
    assert lookups.carrier_page(dim, "zzz", page=1, limit=3).count() == 0
    with pytest.raises(ValueError):
        lookups.carrier_page(dim, None, page=0)
    with pytest.raises(ValueError):
        lookups.carrier_page(dim, None, limit=101)


def test_deep_pages_read_only_their_own_range(spark):
    ids = F.lpad(F.col("id").cast("string"), 6, "0").alias("reg_ans")
    dim = spark.range(1_000_000).select(ids, *(F.lit("x").alias(c) for c in lookups.DIM_COLUMNS[1:]))
    page = lookups.carrier_page(dim, None, page=100_000, limit=10)
    assert [(int(r.reg_ans), r.total, r.total_pages) for r in page.collect()] == [(i, 1_000_000, 100_000) for i in range(999_990, 1_000_000)]
    assert lookups.carrier_page(dim, None, page=100_001, limit=10).count() == 0
    # Sparse ids of several lengths: a page spans many ranges, and pages follow each other without gaps.
    sparse = dim.where("pmod(hash(reg_ans), 9973) = 0").withColumn("reg_ans", F.expr("CASE WHEN reg_ans % 2 = 0 THEN reg_ans ELSE substring(reg_ans, 1, 2) || reg_ans END"))
    expected = sorted(r.reg_ans for r in sparse.collect())
    found = [r.reg_ans for page in range(1, len(expected) // 40 + 2) for r in lookups.carrier_page(sparse, None, page, 40).collect()]
    assert len(expected) > 80 and found == expected


def test_lookup_prefers_smallest_carrier_id(spark):
    _, dim = _small_warehouse(spark)
    ids = lookups.tax_id_frame(spark, ["11222333000181", "00000000000000"])
    rows = lookups.lookup_carrier(dim, ids).collect()
    assert [(r.tax_id, r.reg_ans) for r in rows] == [("11222333000181", "000001")]


def test_restatements_compare_first_and_latest_filing(spark):
    may, july = dt.datetime(2025, 5, 2), dt.datetime(2025, 7, 9)
    rows = [
        ("1T2025.zip", 4, may, "2025-01-01", "310042", "41", NEEDLE, "100,00"),
        ("1T2025.zip", 5, may, "2025-01-01", "310042", "41", f"{NEEDLE} x", "7,00"),
        ("2T2025.zip", 1, july, "01/01/2025", " 310042", "41", f" {NEEDLE.upper()}", "130,50"),
        ("2T2025.zip", 1, july, "01/01/2025", " 310042", "41", f" {NEEDLE.upper()}", "130,50"),
        ("2T2025.zip", 2, july, "2025-01-01", "310042", "41", f"{NEEDLE} x", "N/D"),
        ("2T2025.zip", 3, july, "2025-04-01", "310042", "41", NEEDLE, "1,00"),
    ]
    lines = spark.createDataFrame(rows, "source_file string, row_in_file bigint, landed_at timestamp, " + LINE_SCHEMA)
    assert [tuple(r) for r in ledger_restatements(lines).collect()] == [
        ("310042", dt.date(2025, 1, 1), "41", 1, Decimal("100.00"), Decimal("130.50"), Decimal("30.50"), july)
    ]


def test_registry_changes_against_the_first_line(spark):
    schema = "registro_operadora string, razao_social string, uf string, modalidade string, file_row bigint"
    first = spark.createDataFrame([("310042", "Serra Azul", "", "Cooperativa", 1), (" 310042", "SERRA AZUL", None, "Cooperativa", 2)], schema)
    later = spark.createDataFrame([("310042", "Serra Azul", "TO", None, 5), ("310777", "New", "AC", "X", 6)], schema)
    got = sorted(tuple(r) for r in registry_changes({"carrier_registry": first, "registry_relistings": later}).collect())
    assert got == [
        ("310042", "carrier_registry", 2, "razao_social", "Serra Azul", "SERRA AZUL"),
        ("310042", "registry_relistings", 5, "modalidade", "Cooperativa", None),
        ("310042", "registry_relistings", 5, "uf", None, "TO"),
    ]


def test_single_quarters_by_state(spark):
    facts, dim = _small_warehouse(spark)
    got = {(r.uf, r.data_trimestre.month): (r.quarter_expense, r.carriers, r.carriers_unknown) for r in analytics.carrier_quarter_expense_by_state(facts, dim).collect()}
    assert got["SP", 4] == (Decimal("450.00"), 2, 0) and got["SP", 7] == (Decimal("350.00"), 2, 0)
    assert got["RJ", 7] == (None, 0, 1)


def test_parents_meet_their_leaves_in_one_aggregation(spark):
    day = dt.date(2024, 3, 31)
    rows = [("1", day, "41", 5), ("1", day, "41", 1), ("1", day, "411100001", 4), ("1", day, "419900001", 3), ("1", day, "42", 2), (None, day, "41", 9), (None, day, "411100001", 9)]
    facts = spark.createDataFrame([(*row[:3], Decimal(row[3])) for row in rows], "reg_ans string, data_trimestre date, conta_contabil string, vl_saldo_final decimal(18,2)")
    got = analytics.hierarchy_reconciliation(facts)
    assert {(r.reg_ans, r.conta_contabil, int(r.parent_total), int(r.leaf_total), int(r.difference)) for r in got.collect()} == {("1", "41", 6, 7, -1), ("1", "42", 2, 0, 2), (None, "41", 9, 0, 9)}
    # A join would hold sorted copies of both sides in each task.
    assert "Join" not in got._jdf.queryExecution().executedPlan().toString()
