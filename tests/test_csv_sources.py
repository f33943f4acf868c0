"""CSV sources on files written by the test (registry lines are made up)."""

from balancete.sources.csv_files import scan_registry, select_available, union_filings

HEADER = "REGISTRO_OPERADORA;CNPJ;Razao_Social;Nome_Fantasia;Modalidade;UF\n"


def test_registry_reads_each_file_in_its_encoding(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes((HEADER + '000001;07310042000178;"SAÚDE; UM";x;Médica;SP\n').encode("utf-8"))
    (tmp_path / "b.csv").write_bytes((HEADER + "000002;123;Associação Dois;y;Odontológica;RJ\n").encode("latin-1"))
    rows = sorted(tuple(r) for r in scan_registry(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")]).collect())
    assert rows == [
        ("000001", "07310042000178", "SAÚDE; UM", "Médica", "SP"),
        ("000002", "123", "Associação Dois", "Odontológica", "RJ"),
    ]


def test_union_and_select_available(spark):
    a = spark.createDataFrame([("1", "x")], "REG_ANS string, DESCRICAO string")
    b = spark.createDataFrame([("2", "5,00")], "REG_ANS string, VL_SALDO_FINAL string")
    u = union_filings([a, b])
    assert sorted(tuple(r) for r in u.collect()) == [("1", "x", None), ("2", None, "5,00")]
    assert select_available(u, ["VL_SALDO_FINAL", "MISSING", "REG_ANS"]).columns == ["VL_SALDO_FINAL", "REG_ANS"]
