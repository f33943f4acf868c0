"""Raw ledger lines to the consolidated claims-expense ledger.

Lines arrive as text exactly as filed. The report keeps the claims-expense accounts
(matched by their description), parses Brazilian-formatted balances and the
period, drops zero balances and removes lines filed more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balancete.functions.amounts import MONEY, parse_locale_amount
from balancete.functions.dates import parse_period, period_label
from balancete.functions.quarters import detect_quarter, first_year, quarter_start
from balancete.functions.text import strip_ws
from balancete.operators.common import TOTAL, leaf_rows
from balancete.sinks.files import write_zipped_csv
from balancete.sources.tables import Tables
from balancete.workspace import lasting_folder, materialize, new_folder

# Description of the claims-expense accounts ("expenses with claims / events").
CLAIMS_NEEDLE = "Despesas com Eventos / Sinistros"

# Name of the ledger inside its ZIP archives, as its readers expect it.
CONSOLIDATED_MEMBER = "consolidado_despesas.csv"

# Columns that identify one filed line for de-duplication.
DEDUP_KEYS = ["carrier_id", "period", "account", "amount", "description"]

CONSOLIDATED_COLUMNS = ["period", "carrier_id", "account", "tax_id", "legal_name", "quarter", "year", "amount"]


def filter_description(lines: DataFrame, needle: str = CLAIMS_NEEDLE) -> DataFrame:
    """Lines whose stripped description contains ``needle`` (literal, any case).

    The description comes out stripped of surrounding Unicode whitespace; NULL
    descriptions never match; repeated lines stay repeated.
    """
    stripped = strip_ws("descricao")
    kept = lines.withColumn("descricao", stripped)
    return kept.filter(F.lower(F.col("descricao")).contains(needle.lower()))


def parse_locale_amounts(lines: DataFrame) -> DataFrame:
    """Opening and closing balance texts of every line as decimal(18,2)."""
    return lines.select(
        "source_file",
        "row_in_file",
        parse_locale_amount("vl_saldo_inicial").alias("opening_amount"),
        parse_locale_amount("vl_saldo_final").alias("amount"),
    )


def parse_filing_dates(lines: DataFrame) -> DataFrame:
    """Period date of every line, with year, quarter and a '2025Q3' label."""
    period = parse_period("data")
    return lines.select("source_file", "row_in_file", period.alias("period")).select(
        "source_file",
        "row_in_file",
        "period",
        F.year("period").alias("year"),
        F.quarter("period").alias("quarter"),
        period_label("period").alias("label"),
    )


def matched_ledger(lines: DataFrame, needle: str = CLAIMS_NEEDLE) -> DataFrame:
    """Claims-expense lines with parsed amount and period, before any row is dropped."""
    matched = filter_description(lines, needle)
    return matched.select(
        parse_period("data").alias("period"),
        strip_ws("reg_ans").alias("carrier_id"),
        F.col("cd_conta_contabil").alias("account"),
        F.col("descricao").alias("description"),
        parse_locale_amount("vl_saldo_final").alias("amount"),
    )


def nonzero_ledger(lines: DataFrame, needle: str = CLAIMS_NEEDLE) -> DataFrame:
    """Matched lines without zero balances; negatives (reversals) and NULLs stay."""
    return matched_ledger(lines, needle).filter(~F.col("amount").eqNullSafe(F.lit(0).cast(MONEY)))


def consolidate_matched(matched: DataFrame) -> DataFrame:
    """Zero-free, de-duplicated consolidated ledger from matched, parsed lines.

    ``matched`` has period, carrier_id, account, description and amount. A line
    is a copy when all five are equal (NULLs equal). ``dropDuplicates`` is a hash
    aggregate with map-side combine, so copies are removed before the shuffle.
    The description is dropped afterwards, so output rows may look identical and
    all are kept.
    """
    nonzero = matched.filter(~F.col("amount").eqNullSafe(F.lit(0).cast(MONEY)))
    deduped = nonzero.dropDuplicates(DEDUP_KEYS)
    return deduped.select(
        "period",
        "carrier_id",
        "account",
        F.lit(None).cast("string").alias("tax_id"),
        F.lit(None).cast("string").alias("legal_name"),
        F.quarter("period").alias("quarter"),
        F.year("period").alias("year"),
        "amount",
    )


def consolidate_ledger(lines: DataFrame, needle: str = CLAIMS_NEEDLE) -> DataFrame:
    """The consolidated ledger of raw lines: matched, parsed, dated, zero-free, de-duplicated."""
    return consolidate_matched(matched_ledger(lines, needle))


def duplicate_report(lines: DataFrame, needle: str = CLAIMS_NEEDLE) -> DataFrame:
    """Groups of consolidated-ledger lines filed at least twice, with their copy count."""
    return (
        nonzero_ledger(lines, needle)
        .groupBy(*DEDUP_KEYS)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def late_filing_rows(lines: DataFrame) -> DataFrame:
    """Lines that restate an earlier quarter inside a later quarter's file.

    The file's own quarter comes from its name: the first four-digit run is the
    year and the quarter follows the archive-name rule.
    """
    name = F.col("source_file")
    file_period = quarter_start(first_year(name), detect_quarter(name))
    with_periods = lines.select(
        "source_file",
        "row_in_file",
        "landed_at",
        strip_ws("reg_ans").alias("carrier_id"),
        "cd_conta_contabil",
        parse_period("data").alias("period"),
        file_period.alias("file_period"),
    )
    return with_periods.filter(F.col("period") < F.col("file_period"))


def _filed_items(lines: DataFrame, needle: str) -> DataFrame:
    """Readable claims-expense lines with the item they state and the order of their arrival.

    An item is one description of a carrier, period and account, in any case.
    """
    filed = filter_description(lines, needle).select(
        strip_ws("reg_ans").alias("carrier_id"),
        parse_period("data").alias("period"),
        F.col("cd_conta_contabil").alias("account"),
        parse_locale_amount("vl_saldo_final", junk=None).alias("amount"),
        F.col("descricao").alias("description"),
        F.sha2(F.lower("descricao"), 256).alias("item"),
        F.struct("landed_at", "source_file", "row_in_file").alias("arrival"),
    )
    return filed.dropna(subset=["carrier_id", "period", "account", "amount"])


def ledger_restatements(lines: DataFrame, needle: str = CLAIMS_NEEDLE) -> DataFrame:
    """How far later filings moved each year-to-date balance from what was first filed.

    An item is restated if it arrived at two or more times. Zero balances count; lines with an
    unreadable balance don't.
    """
    items = (
        _filed_items(lines, needle)
        .groupBy("carrier_id", "period", "account", "item")
        .agg(
            F.min_by("amount", "arrival").alias("first"),
            F.max_by("amount", "arrival").alias("latest"),
            F.min("arrival.landed_at").alias("first_at"),
            F.max("arrival.landed_at").alias("last_at"),
        )
        .filter(F.col("first_at") < F.col("last_at"))
    )
    totals = items.groupBy("carrier_id", "period", "account").agg(
        F.count("*").alias("restated_items"),
        F.sum("first").cast(TOTAL).alias("first_balance"),
        F.sum("latest").cast(TOTAL).alias("latest_balance"),
        F.max("last_at").alias("last_landed_at"),
    )
    difference = (F.col("latest_balance") - F.col("first_balance")).cast("decimal(29,2)")
    return totals.select(
        "carrier_id", "period", "account", "restated_items", "first_balance", "latest_balance", difference.alias("difference"), "last_landed_at"
    )


def current_ledger(lines: DataFrame, needle: str = CLAIMS_NEEDLE) -> DataFrame:
    """The newest version of every claims-expense line, without those whose balance became zero.

    ``versions`` is how often the line arrived at different times. Which version is the newest
    depends on its arrival only, never on the order of the input or on copies in it.
    """
    newest = F.max(F.struct("arrival", "amount", "description")).alias("last")
    items = _filed_items(lines, needle).groupBy("carrier_id", "period", "account", "item").agg(
        newest, F.count_distinct("arrival.landed_at").alias("versions")
    )
    return items.filter(F.col("last.amount") != 0).select(
        "carrier_id", "period", "account", "last.description", "last.amount", "last.arrival.landed_at", "last.arrival.source_file", "versions"
    )


def expense_development(lines: DataFrame, needle: str = CLAIMS_NEEDLE) -> DataFrame:
    """How each period's total over leaf accounts grew and was corrected, as known at the end of every quarter since.

    An item counts with its newest line of those that had landed by then. Rows run from the quarter in which a period's first
    line landed to that of the newest line of any period; ``change`` is the difference to the row before.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / 86_400).cast("int"))
    item = ["carrier_id", "period", "account", "item"]
    filed = leaf_rows(_filed_items(lines, needle), "account").withColumn("landed_at", F.col("arrival.landed_at"))
    # A row per item and quarter with landings, so that windows see few rows of any item.
    versions = filed.groupBy(*item, F.trunc(day, "quarter").alias("known_at")).agg(F.max(F.struct("arrival", "amount")).alias("last"))
    before = F.lag("last.amount").over(Window.partitionBy(*item).orderBy("known_at"))
    steps = versions.select("period", "known_at", F.col("last.amount").alias("amount"), before.alias("before"))
    moves = steps.groupBy("period", "known_at").agg(
        F.sum(F.col("amount") - F.coalesce("before", F.lit(0))).alias("step"), F.count_if(F.col("before").isNull()).alias("added")
    )
    # From here on there is a row per period and quarter at most.
    in_order = Window.partitionBy("period").orderBy("known_at")
    newest = F.max("known_at").over(Window.partitionBy())
    until = F.coalesce(F.add_months(F.lead("known_at").over(in_order), -3), newest)
    known = moves.select(
        "period",
        F.sequence("known_at", until, F.expr("INTERVAL 3 MONTHS")).alias("quarters"),
        F.sum("added").over(in_order).alias("items"),
        F.sum("step").over(in_order).cast(TOTAL).alias("total"),
    ).select("period", F.explode("quarters").alias("known_at"), "items", "total")
    change = (F.col("total") - F.lag("total").over(in_order)).cast("decimal(29,2)")
    return known.select("period", "known_at", "items", "total", change.alias("change"))


def misread_balances(lines: DataFrame, needle: str = CLAIMS_NEEDLE) -> DataFrame:
    """Claims-expense lines whose balance text is no number, or has a decimal point where a comma belongs.

    The first count as zero, the second as a hundred times what they say (``plain_amount``).
    """
    text = F.col("vl_saldo_final")
    readable = parse_locale_amount(text, junk=None)
    dotted = text.rlike(r"\A-?[0-9]+\.[0-9]{2}\z") & (readable != 0)
    issue = F.when(text.isNotNull() & readable.isNull(), F.lit("not_a_number")).when(dotted, F.lit("dot_decimal"))
    return filter_description(lines, needle).withColumn("issue", issue).filter(F.col("issue").isNotNull()).select(
        "source_file",
        "row_in_file",
        strip_ws("reg_ans").alias("carrier_id"),
        "vl_saldo_final",
        "issue",
        parse_locale_amount(text).alias("amount"),
        F.when(F.col("issue") == "dot_decimal", text.try_cast(MONEY)).alias("plain_amount"),
    )


def account_catalog(lines: DataFrame) -> DataFrame:
    """Account codes seen in the filings with level, usage and their descriptions.

    The most frequent description is chosen from per-(account, description) counts,
    so no account's descriptions are ever gathered into one list.
    """
    base = lines.filter(F.col("cd_conta_contabil").isNotNull()).select(
        strip_ws("cd_conta_contabil").alias("account"),
        strip_ws("reg_ans").alias("carrier_id"),
        strip_ws("descricao").alias("description"),
    )
    usage = base.groupBy("account").agg(
        F.count("*").alias("rows"),
        F.count_distinct("carrier_id").alias("carriers"),
        F.count_distinct("description").alias("descriptions"),
    )
    top = (
        base.filter(F.col("description").isNotNull())
        .groupBy("account", "description")
        .agg(F.count("*").alias("n"))
        .groupBy("account")
        .agg(F.min_by("description", F.struct((-F.col("n")).alias("m"), F.col("description"))).alias("top_description"))
    )
    level = F.length("account")
    return usage.join(top, "account", "left").select(
        "account",
        level.alias("level"),
        (level == 9).alias("is_leaf"),
        "rows",
        "carriers",
        "descriptions",
        "top_description",
    )


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).filing_lines()


def run_filter_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_description(_lines(spark, tables_dir))


def run_parse_locale_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_locale_amounts(_lines(spark, tables_dir))


def run_parse_filing_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_filing_dates(_lines(spark, tables_dir))


def run_consolidate_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the consolidated ledger, also as zipped CSV, and returns it."""
    ledger = materialize(consolidate_ledger(Tables(spark, tables_dir).filing_lines()), "consolidated-ledger")
    write_zipped_csv(ledger, new_folder(spark, "consolidated-file"), CONSOLIDATED_MEMBER)
    return ledger


def run_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_report(_lines(spark, tables_dir))


def run_late_filing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_filing_rows(_lines(spark, tables_dir))


def run_current_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the current lines partitioned by period, in place of any earlier version, and returns them."""
    current = current_ledger(_lines(spark, tables_dir))
    table = lasting_folder(spark, "current-ledger", tables_dir)
    current.write.mode("overwrite").partitionBy("period").parquet(table)
    return spark.read.schema(current.schema).parquet(table).select(*current.columns)


def run_misread_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return misread_balances(_lines(spark, tables_dir))


def run_account_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_catalog(_lines(spark, tables_dir))


def run_ledger_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_restatements(Tables(spark, tables_dir).filing_lines())


def run_expense_development(spark: SparkSession, tables_dir: str) -> DataFrame:
    return expense_development(_lines(spark, tables_dir))
