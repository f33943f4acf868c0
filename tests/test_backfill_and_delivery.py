"""Backfill from archives and registry files, and delivered files with their totals (all contents are made up)."""

import io
import zipfile
from decimal import Decimal
from pathlib import Path

from balancete.operators.ledger import consolidate_ledger
from balancete.plans.backfill import backfill_warehouse
from balancete.plans.delivery import run_deliver_report_files
from balancete.sources.tables import Tables

NEEDLE = "Despesas com Eventos / Sinistros"
HEADER = "DATA;REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL\n"
REGISTRY = "REGISTRO_OPERADORA;CNPJ;Razao_Social;Modalidade;UF\n"


def _zip(*lines, member="a.csv"):
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", compression=zipfile.ZIP_DEFLATED) as zf:
        zf.writestr(member, HEADER + "".join(f"{line}\n" for line in lines))
    return packed.getvalue()


def _line(date, carrier, amount, account="411111061", note=""):
    return f"{date};{carrier};{account};{NEEDLE}{note};0,00;{amount}"


FIRST = _zip(
    _line("2018-01-01", "000042", "10,00"), _line("2018-01-01", " 000042 ", "10,00"), _line("2018-01-01", "000042", "10,00", note=" x"),
    _line("01/04/2018", "000042", "0,00"), _line("", "000042", "5,00"), _line("2018-04-01", "999999", "7,00"), _line("2018-04-01", "000043", ""), "2018-04-01;000042;1;Outra;1,00;2,00",
)
SECOND = _zip(_line("2018-01-01", "000042", "10,00"), _line("2018-01-01", "000043", "-1.234,50"), _line("2019-01-01", "999999", "3,00"))
DAMAGED = bytearray(_zip(*(_line("2018-01-01", "000042", f"{i},00") for i in range(3000))))
DAMAGED[200:230] = bytes(30)


def _load(spark, root, archives, registries):
    # Two archives share a file name.
    archives = [(f"landing/{i}/lote.zip", bytes(content)) for i, content in enumerate(archives)]
    files = [(f"registry-{i}.csv", (REGISTRY + text).encode()) for i, text in enumerate(registries)]
    schema = "path string, content binary"
    load = backfill_warehouse(spark, spark.createDataFrame(archives, schema), spark.createDataFrame(files, schema), str(root))
    return load, sorted(map(tuple, load.facts().collect()))


def _values(rows):
    return sorted((str(r[1]), r[2], r[4]) for r in rows)


def _files(root):
    return {str(p): p.stat().st_mtime_ns for p in Path(root).rglob("*")}


def test_backfill_takes_only_what_is_new(spark, tmp_path):
    carriers = ["000042;191;A;M;SP\n000043;;B;M;RJ\n", "000042;191;later;M;SP\n"]
    load, rows = _load(spark, tmp_path / "one", [FIRST, DAMAGED], carriers)
    assert _values(rows) == [("2018-01-01", "000042", Decimal("10.00"))] * 2
    assert len({row[0] for row in rows}) == 2
    assert {r.path: r.status for r in load.log().collect()} == {
        "landing/0/lote.zip": "ok", "landing/1/lote.zip": "member cannot be unpacked", "registry-0.csv": "2 records", "registry-1.csv": "1 records"
    }
    rejects = spark.read.parquet(load.warehouse.rejects_path).collect()
    assert sorted((r.carrier_id, r.reject_reason) for r in rejects) == [("000042", "missing period"), ("000043", "missing amount")]
    assert sorted((r.reg_ans, r.razao_social) for r in load.warehouse.dim().collect()) == [("000042", "A"), ("000043", "B")]

    before = _files(tmp_path / "one")
    assert _load(spark, tmp_path / "one", [FIRST, DAMAGED], carriers)[1] == rows
    assert _files(tmp_path / "one") == before

    # More archives, then more carriers: as if all had been loaded at once.
    _, more = _load(spark, tmp_path / "one", [FIRST, DAMAGED, SECOND], carriers)
    assert more == _load(spark, tmp_path / "two", [FIRST, DAMAGED, SECOND], carriers)[1]
    assert _values(more) == [("2018-01-01", "000042", Decimal("10.00"))] * 2 + [("2018-01-01", "000043", Decimal("-1234.50"))]
    _, most = _load(spark, tmp_path / "one", [FIRST, DAMAGED, SECOND], [*carriers, "999999;;C;M;SP\n"])
    assert _values(most) == _values(more) + [("2018-04-01", "999999", Decimal("7.00")), ("2019-01-01", "999999", Decimal("3.00"))]


def test_delivered_files_agree_with_each_other_and_with_the_ledger(spark, data_dir):
    tables = f"{data_dir}/odd"
    for _ in range(2):  # the second run replaces the first one's files
        totals = {r.dataset: r for r in run_deliver_report_files(spark, tables).collect()}
        ledger = consolidate_ledger(Tables(spark, tables).filing_lines()).selectExpr("count(*)", "count(DISTINCT nullif(carrier_id, ''))", "sum(amount)").first()
        assert tuple(totals["consolidated"])[1:] == tuple(totals["enriched"])[1:] == tuple(ledger)
        for column in ("rows", "total_amount"):
            assert totals["clean"][column] + totals["quarantine"][column] == totals["enriched"][column]
        assert totals["summary"]["rows"] > 0
