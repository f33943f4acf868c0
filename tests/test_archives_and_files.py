"""Archive decoding, listing pages and file sinks on archives built by the test (contents are made up)."""

import glob
import io
import zipfile
from decimal import Decimal

from balancete.sinks.files import read_zipped_csv_text, write_zipped_csv
from balancete.sources.archives import archive_members, archive_outcomes, ingest_archives
from balancete.sources.manifest import filing_manifest, latest_filings

HEADER = '"DATA";"REG_ANS";"CD_CONTA_CONTABIL";"DESCRICAO";"VL_SALDO_INICIAL";"VL_SALDO_FINAL"\n'
NEEDLE = "Despesas com Eventos / Sinistros"


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def _archives(spark):
    good = (HEADER
            + f'2025-01-01;000001;411111061;"{NEEDLE} - A; B";"1.234,56";"2.000,00"\n'
            + f'2025-01-01;000002;411111061;"Outra ""coisa""";0,00;10,00\n'
            + f'01/01/2025;000003;411111061;"  {NEEDLE.upper()} ";abc;\n')
    rows = [
        ("landing/2025/1T2025.zip", _zip([("LEIAME.txt", "leia"), ("1T2025.csv", good), ("extra.csv", HEADER)])),
        ("landing/2025/bad.zip", b"this is not a zip"),
        ("landing/2025/2T2025.zip", _zip([("2T2025.xlsx", "binary")])),
        ("landing/2025/3T2025.zip", _zip([("3T2025.csv", good.encode("latin-1", "replace").replace(b"\xea", b"\xe9"))])),
        ("landing/2024/4T2024.zip", _zip([("4T2024.csv", "DATA;REG_ANS;VALOR\n2024-10-01;1;5\n")])),
        ("landing/2024/3T2024.zip", _zip([("3T2024.csv", HEADER)])),
        ("landing/2024/1T2024.zip", _zip([("docs/", ""), ("1T2024.CSV", good.replace("Sinistros", "Sinistros"))])),
    ]
    latin = _zip([("2T2024.csv", ("DESCRICAO;VL_SALDO_FINAL\n" + NEEDLE + " - Internação;5,00\n").encode("latin-1"))])
    rows.append(("landing/2024/2T2024.zip", latin))
    return spark.createDataFrame(rows, "path string, content binary")


def test_members_in_directory_order_and_unreadable_ignored(spark):
    got = sorted((r.path, r.position, r.member) for r in archive_members(_archives(spark)).collect())
    assert ("landing/2025/1T2025.zip", 1, "LEIAME.txt") in got
    assert ("landing/2025/1T2025.zip", 3, "extra.csv") in got
    assert ("landing/2024/1T2024.zip", 1, "docs/") in got
    assert not [g for g in got if g[0].endswith("bad.zip")]


def test_ingestion_status_and_lines(spark):
    lines, status = ingest_archives(_archives(spark))
    reasons = {r.source_file: r.status for r in status.collect()}
    assert reasons == {
        "1T2025.zip": "ok",
        "bad.zip": "not a readable ZIP",
        "2T2025.zip": "data member is .xlsx",
        "3T2025.zip": "ok",
        "4T2024.zip": "no DESCRICAO column",
        "3T2024.zip": "no data lines",
        "1T2024.zip": "ok",
        "2T2024.zip": "member is not valid UTF-8",
    }
    got = {(r.source_file, r.line_no): r for r in lines.collect()}
    first = got[("1T2025.zip", 1)]
    assert first.descricao == f"{NEEDLE} - A; B"
    assert (first.vl_saldo_inicial, first.vl_saldo_final) == (Decimal("1234.56"), Decimal("2000.00"))
    third = got[("1T2025.zip", 3)]
    assert (third.descricao, third.vl_saldo_inicial, third.vl_saldo_final) == (NEEDLE.upper(), Decimal("0.00"), None)
    assert ("1T2025.zip", 2) not in got


PAGES = [
    ("https://files.example.org/dados/contabeis/", 200,
     '<a href="/dados/">Parent Directory</a><a href="2024/">2024/</a><a>no link</a><a href="">empty</a>'
     '<a href="2025/">2025/</a><a href="tmp/">tmp/</a><a href="20250/">x</a>'),
    ("https://files.example.org/dados/contabeis/2024/", 200,
     '<a href="../">Parent Directory</a><a href="4-trimestre-2024.zip">4</a><a href="3T2024.ZIP"><b>3</b></a>'
     '<a href="dicionario.pdf">d</a><a href="Q1_2024.zip">q</a>'),
    ("https://files.example.org/dados/contabeis/2025/", 200,
     '<a href="1T2025.zip">1</a><a href="2T2025.zip">2</a><a href=\'2T2025_retificado.zip\'>2r</a>'),
    ("https://files.example.org/dados/contabeis/2017/", 404, None),
]


def test_manifest_and_latest_files(spark):
    pages = spark.createDataFrame(PAGES, "page_url string, http_status int, html string")
    manifest = filing_manifest(pages)
    got = sorted((r.year, r.quarter, r.filename) for r in manifest.collect())
    assert got == [(2024, 3, "3T2024.ZIP"), (2024, 4, "4-trimestre-2024.zip"), (2025, 1, "1T2025.zip"),
                   (2025, 2, "2T2025.zip"), (2025, 2, "2T2025_retificado.zip")]
    latest = [(r.rank, r.filename) for r in latest_filings(manifest).collect()]
    assert latest == [(1, "2T2025.zip"), (2, "2T2025_retificado.zip"), (3, "1T2025.zip")]


def test_zipped_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame(
        [("000515", Decimal("1234.5"), "a;b \"q\""), ("000001", None, "  spaced  ")],
        "carrier_id string, total decimal(28,2), note string",
    ).orderBy("carrier_id")
    write_zipped_csv(df, str(tmp_path / "out"), "summary.csv", order=df.columns)
    files = glob.glob(str(tmp_path / "out" / "*.zip"))
    assert len(files) == 1
    text = read_zipped_csv_text(files[0])
    assert text.splitlines() == [
        "carrier_id;total;note",
        "000001;;  spaced  ",
        '000515;1234.50;"a;b ""q"""',
    ]


def _patched(data, old, new):
    """The archive with one header value changed in both of its places."""
    return data.replace(b"PK\x03\x04" + old, b"PK\x03\x04" + new).replace(b"PK\x01\x02\x14\x03" + old, b"PK\x01\x02\x14\x03" + new)


def test_failing_archives_never_stop_the_others(spark):
    # Deliberately corrupted archives, made for this test.
    line = f"2025-01-01;310042;41;{NEEDLE};1,00;2,00\n"
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", compression=zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("a.csv", HEADER + line * 3000)
    damaged = bytearray(packed.getvalue())
    damaged[120:140] = bytes(20)
    plain = _zip([("a.csv", HEADER + line)])
    rows = [
        ("x/good.zip", _zip([("a.csv", HEADER + line + "\n\n" + line)])),
        ("x/quote.zip", _zip([("a.csv", HEADER + line + '2025-01-01;310042;41;"' + "never closed; " * 20_000)])),
        ("x/damaged.zip", bytes(damaged)),
        ("x/encrypted.zip", _patched(plain, b"\x14\x00\x00\x00", b"\x14\x00\x01\x00")),
        ("x/method.zip", _patched(plain, b"\x14\x00\x00\x00\x00\x00", b"\x14\x00\x00\x00\x63\x00")),
        ("x/null.zip", None),
        ("x/columns.zip", _zip([("a.csv", "DATA;REG_ANS\n")])),
        ("x/empty.zip", _zip([("a.csv", "")])),
    ]
    archives = spark.createDataFrame(rows, "path string, content binary")
    lines, status = ingest_archives(archives)
    unreadable = "member cannot be unpacked"
    assert {r.source_file: r.status for r in status.collect()} == {
        "good.zip": "ok", "quote.zip": "ok", "damaged.zip": unreadable, "encrypted.zip": unreadable, "method.zip": unreadable, "null.zip": "not a readable ZIP",
        "columns.zip": "no DESCRICAO column", "empty.zip": "no data lines",
    }
    assert sorted((r.source_file, r.line_no) for r in lines.collect()) == [("good.zip", 1), ("good.zip", 2), ("quote.zip", 1)]
    outcomes = archive_outcomes(archives.selectExpr("'x' AS listing", "*")).collect()
    assert {r.path[2:]: (r.member, r.outcome, r.data_lines, r.kept_lines) for r in outcomes} == {
        "good.zip": ("a.csv", "ok", 2, 2), "quote.zip": ("a.csv", "ok", 2, 1), "null.zip": (None, "not_zip", 0, 0),
        "columns.zip": ("a.csv", "no_description", 0, 0), "empty.zip": ("a.csv", "no_lines", 0, 0),
        **{name: ("a.csv", "unreadable", 0, 0) for name in ("damaged.zip", "encrypted.zip", "method.zip")},
    }
