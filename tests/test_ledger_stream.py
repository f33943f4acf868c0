"""The consolidated ledger as a stream: equal to the batch result, however the lines arrive (lines are made up)."""

import random

from balancete.operators.ledger import consolidate_ledger
from balancete.sources.tables import Tables
from balancete.streaming.filings import append_new_lines, read_deduplicated, stream_dedupe_filings


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_batches_and_restarts_give_the_batch_result(spark, data_dir, tmp_path):
    lines = Tables(spark, f"{data_dir}/odd").filing_lines()
    landing, out, progress = (f"{tmp_path}/{name}" for name in ("landing", "out", "progress"))
    for part in range(3):
        # Every third line lands again with the next submission.
        lines.where(f"pmod(hash(source_file, row_in_file), 3) = {part} OR row_in_file % 3 = 0").write.parquet(f"{landing}/{part}")
        stream_dedupe_filings(spark, landing, out, progress, lines.schema).awaitTermination()
    expected = rows_of(consolidate_ledger(lines))
    assert expected and rows_of(read_deduplicated(spark, out)) == expected
    assert not (tmp_path / "progress" / "state").exists()


def test_a_replayed_batch_replaces_its_own_lines(spark, tmp_path):
    rng = random.Random(3)
    schema = "carrier_id string, period date, account string, amount decimal(18,2), description string"
    values = [(rng.choice(["1", "2", None]), None, rng.choice(["a", None]), None, str(rng.randrange(9))) for _ in range(120)]
    write, out = append_new_lines(f"{tmp_path}/out"), f"{tmp_path}/out"
    for number, start in enumerate((0, 40, 40, 80, 80)):
        batch = spark.createDataFrame(values[start : start + 40], schema)
        write(batch, start // 40)
        assert read_deduplicated(spark, out).count() == len(set(values[: start + 40])), number
