"""Registry files, groups of carriers, dimension syncs and forecasts on small cases. All carriers are made up for this test."""

import datetime as dt
import os

from pyspark.sql import functions as F

from balancete.operators.analytics import forecast_quarter_expense
from balancete.operators.warehouse import dimension_changes, replaced_values
from balancete.sources.registry_files import economic_groups, file_status, first_records, read_registry_files

HEADER = "REGISTRO_OPERADORA;CNPJ;Razao_Social;Modalidade;UF;Endereco_eletronico\r\n"
# Valid tax ids of two companies; the first two belong to branches of one.
BRANCH_1, BRANCH_2, OTHER = "11222333000181", "11222333000262", "11444777000161"


def files(spark):
    contents = {
        "b.csv": (HEADER + f' 001 ;{BRANCH_1};"Saúde; ""Um""\r\nLtda";Médica;SP;\r\n\r\n002;x;;"";RJ;A@x.example\r\n').encode(),
        "a.csv": (HEADER + f"003;{OTHER};São João;;MG; a@X.example \r\n ;1;no id;;;\r\n").encode("latin-1"),
        "c.csv": ("\ufeffUF;Razao_Social;CNPJ;Modalidade;REGISTRO_OPERADORA\n" + f"BA;Later;{BRANCH_2};M;003\nBA;New;{OTHER[:-1]}9;M;004\n").encode(),
        "d.csv": b"REGISTRO_OPERADORA;CNPJ\n005;1\n",
        "e.csv": b"",
        "f.csv": None,
    }
    return spark.createDataFrame([(p, bytearray(c) if c is not None else None) for p, c in contents.items()], "path string, content binary")


def test_first_record_of_each_carrier(spark):
    records = read_registry_files(files(spark))
    assert sorted(tuple(r) for r in first_records(records).collect()) == [
        ("001", BRANCH_1, 'Saúde; "Um"\r\nLtda', "Médica", "SP", "b.csv"),
        ("002", "x", None, None, "RJ", "b.csv"),
        ("003", OTHER, "São João", None, "MG", "a.csv"),
        ("004", OTHER[:-1] + "9", "New", "M", "BA", "c.csv"),
    ]
    status = dict(tuple(r) for r in file_status(records).collect())
    assert [status[p] for p in ("a.csv", "b.csv", "c.csv")] == ["2 records"] * 3
    assert status["d.csv"] == "no column Razao_Social, Modalidade, UF" and status["e.csv"].startswith("no column") and status["f.csv"] == "no content"


def test_only_line_feeds_end_records(spark):
    content = (HEADER + 'x1;1;one\rname;"a\rb";SP;\r\nx2;2;"both\r\nends";M;RJ;\nx3;3;last;M;AC;').encode()
    records = read_registry_files(spark.createDataFrame([("a.csv", bytearray(content))], "path string, content binary"))
    assert sorted(tuple(r)[:5] for r in first_records(records).collect()) == [
        ("x1", "1", "one\rname", "a\rb", "SP"), ("x2", "2", "both\r\nends", "M", "RJ"), ("x3", "3", "last", "M", "AC")
    ]


def test_groups_reach_over_companies_and_contacts(spark):
    # 001 shares a company with a later record of 003, which shares a contact with 002; 004's tax id is invalid.
    rows = economic_groups(read_registry_files(files(spark))).collect()
    assert sorted(tuple(r) for r in rows) == [("001", "001", 3), ("002", "001", 3), ("003", "001", 3), ("004", "004", 1)]


def test_dimension_sync(spark):
    dim = spark.createDataFrame(
        [("1", "11222333000181", "Old name", "SP", "M"), ("2", None, "Gone", None, None), ("3", None, "Same", "RJ", "M")],
        "reg_ans string, cnpj string, razao_social string, uf string, modalidade string",
    )
    registry = spark.createDataFrame(
        [(" 1", None, "New name", "", "SP", 1), ("3", "", "Same", "M", "RJ", 2), ("4", "123", "Added", None, "BA", 3), ("1", None, "Later", "", "MG", 4)],
        "registro_operadora string, cnpj string, razao_social string, modalidade string, uf string, file_row bigint",
    )
    changes = dimension_changes(dim, registry)
    synced = changes.select("now.*", "change")
    expected = [
        ("1", "11222333000181", "New name", "SP", "M", "updated"),
        ("2", None, "Gone", None, None, "left"),
        ("3", None, "Same", "RJ", "M", "same"),
        ("4", "00000000000123", "Added", "BA", None, "new"),
    ]
    assert sorted(tuple(r) for r in synced.collect()) == expected
    assert [tuple(r) for r in replaced_values(changes).collect()] == [("1", "razao_social", "Old name", "New name")]
    again = dimension_changes(synced.drop("change"), registry).select("now.*", "change").collect()
    assert sorted(tuple(r)[:5] for r in again) == [row[:5] for row in expected]
    assert {r.change for r in again} == {"left", "same"}


def test_forecasts_do_not_know_their_quarter(spark, data_dir):
    facts = spark.read.parquet(os.path.join(data_dir, "sf0.01", "expense_facts.parquet"))
    rows = forecast_quarter_expense(facts).collect()
    latest = min(r.data_trimestre for r in rows)
    assert {r.data_trimestre for r in rows if r.actual is None} == {dt.date(latest.year + latest.month // 10, (latest.month + 2) % 12 + 1, 1)}
    changed = facts.withColumn("vl_saldo_final", F.when(F.col("data_trimestre") == latest, F.col("vl_saldo_final") * 3 + 7).otherwise(F.col("vl_saldo_final")).cast("decimal(18,2)"))
    before, after = ({r.reg_ans: r.forecast for r in found if r.data_trimestre == latest} for found in (rows, forecast_quarter_expense(changed).collect()))
    assert before == after and len(before) > 10
