"""Secrets in texts, found and linked with column functions and joins only.

Some parts of a credential are telling on their own: an assigned secret, an access key
identifier, a long hexadecimal number. Others are weak: a user or client name, forty
base-64 characters, an address. An interval join brings together the parts of a text
that stand within ``SCOPE`` characters, and weak ones are reported only beside the parts they need.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from balancete.llm.columns import unused
from balancete.sources.tables import read_table
from balancete.workspace import materialize

#: Farthest distance in characters between parts of one credential.
SCOPE = 200
MASK = "[secret]"


@dataclass(frozen=True)
class Part:
    """One kind of span: what it matches, how long a group must be, its role, and the roles it needs nearby."""

    kind: str
    pattern: str
    group: int
    least: int
    role: str
    needs: tuple[str, ...] = ()


PARTS = (
    Part("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12, "secret"),
    Part("access", r"AKIA[A-Z0-9]+", 0, 18, "identifier"),
    # No match of [0-9a-f]+ can be cut short, so asking for 16 at once finds the same spans.
    Part("hex", r"[0-9a-f]{16,}", 0, 16, "secret"),
    Part("identifier", r"""(?i)\b(user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]+)""", 2, 3, "identifier", ("secret",)),
    Part("blob", r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40, "secret", ("identifier",)),
    Part("endpoint", r"""[a-z][a-z0-9+.-]*://[^\s"'<>]+""", 0, 8, "endpoint", ("identifier", "secret")),
)


def text_key(text: Column) -> Column:
    """What names a text: equal texts have equal keys, a null one that of an empty one."""
    text = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(text).alias("hash"), F.crc32(text).alias("sum"), F.char_length(text).alias("length"))


def _matches_of(number: int, part: Part, text: Column) -> Column:
    pieces = (F.split(text, part.pattern), *(F.regexp_extract_all(text, F.lit(part.pattern), F.lit(group)) for group in (0, part.group)))
    gaps, whole, groups = (F.transform(piece, F.char_length) for piece in pieces)
    rows = F.arrays_zip(F.slice(gaps, 1, F.size(whole)).alias("gap"), whole.alias("all"), groups.alias("group"))

    def numbered(row: Column, place: Column) -> Column:
        return F.struct(F.lit(number).alias("part"), place.alias("place"), row["gap"].alias("gap"), row["all"].alias("all"), row["group"].alias("group"))

    none = F.array().cast("array<struct<part:int,place:int,gap:int,all:int,group:int>>")
    return F.when(text.rlike(part.pattern), F.transform(rows, numbered)).otherwise(none)


def _matches(text: Column) -> Column:
    """All matches in a text as (part, place, characters before it since the last match, its length, its group's length)."""
    return F.concat(*(_matches_of(number, part, text) for number, part in enumerate(PARTS)))


def _spans(texts: DataFrame) -> DataFrame:
    """Spans (key, part, start, end) of the matches that are long enough."""
    order = Window.partitionBy("key", "part").orderBy("place")
    passed = F.sum(F.col("gap") + F.col("all")).over(order)
    rows = texts.where(F.size("matches") > 0).dropDuplicates(["key"]).select("key", F.inline("matches"))
    least = F.element_at(F.array(*(F.lit(part.least) for part in PARTS)), F.col("part") + 1)
    return rows.withColumn("end", passed).where(F.col("group") >= least).select("key", "part", (F.col("end") - F.col("all")).alias("start"), "end")


def _linked(spans: DataFrame) -> DataFrame:
    """``spans`` without weak ones whose complements are not within ``SCOPE`` characters."""
    role = F.element_at(F.array(*(F.lit(part.role) for part in PARTS)), F.col("part") + 1)
    weak = [number for number, part in enumerate(PARTS) if part.needs]
    parts = spans.withColumn("role", role)
    # A later part starts in the stretch of SCOPE characters where an earlier one ends, or in the next.
    cell = F.floor(F.col("end") / SCOPE)
    earlier = parts.select("key", F.struct("part", "start", "end").alias("one"), F.col("role").alias("one_role"), F.explode(F.array(cell, cell + 1)).alias("cell"))
    later = parts.select("key", F.struct("part", "start", "end").alias("two"), F.col("role").alias("two_role"), F.floor(F.col("start") / SCOPE).alias("cell"))
    near = earlier.join(later, ["key", "cell"]).where(F.col("two.start").between(F.col("one.end"), F.col("one.end") + SCOPE))
    sides = F.array(F.struct(F.col("one").alias("span"), F.col("two_role").alias("role")), F.struct(F.col("two").alias("span"), F.col("one_role").alias("role")))
    beside = near.select("key", F.inline(sides)).where(F.col("span.part").isin(weak)).groupBy("key", "span").agg(F.collect_set("role").alias("roles"))
    needs = F.element_at(F.array(*(F.array(*map(F.lit, part.needs)).cast("array<string>") for part in PARTS)), F.col("span.part") + 1)
    complete = beside.where(F.size(F.array_except(needs, "roles")) == 0).select("key", "span.*")
    return spans.where(~F.col("part").isin(weak)).unionByName(complete)


def _by_text(documents: DataFrame, text: Column, *columns: str) -> tuple[DataFrame, DataFrame]:
    """Each row's key with the given columns; and the spans of each text."""
    text = F.coalesce(text, F.lit(""))
    texts = materialize(documents.select(*columns, text_key(text).alias("key"), _matches(text).alias("matches")), "secret-matches")
    return texts.drop("matches"), _linked(materialize(_spans(texts), "secret-spans"))


def secret_spans(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and all secret spans of every row of ``documents``.

    ``spans`` holds (start, part, end), in characters with the end exclusive, ordered by start and then
    as in ``PARTS``; ``part`` is the number of the kind there. Matches of one kind never overlap. A
    null or empty text has none. Every row gives one row, repeated ones included; other columns are not read.
    """
    texts, spans = _by_text(documents, F.col(text_column), id_column)
    spans = spans.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "part", "end"))).alias("spans"))
    empty = F.array().cast(spans.schema["spans"].dataType)
    return texts.join(spans, "key", "left").select(id_column, F.coalesce("spans", empty).alias("spans"))


def mask_secrets(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``documents`` with every secret span replaced by ``[secret]``; overlapping spans become one."""
    _, spans = _by_text(documents, F.col(text_column))
    earlier = Window.partitionBy("key").orderBy("start", "part").rowsBetween(Window.unboundedPreceding, -1)
    reached = spans.withColumn("from", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    gap = F.when(F.col("start") >= F.col("from"), F.struct("from", F.col("start").alias("to")))
    gaps = reached.groupBy("key").agg(F.array_sort(F.collect_list(gap)).alias("gaps"), F.max("end").alias("rest"))
    key, found, rest = (unused(documents, name) for name in ("key", "gaps", "rest"))
    text = F.col(text_column)

    def kept(wide: Column) -> Column:
        pieces = F.transform(found, lambda x: _piece(wide, x["from"], x["to"]))
        return F.array_join(F.concat(pieces, F.array(_piece(wide, F.col(rest), F.char_length(text)))), MASK)

    # Four bytes a character, so that a piece is found without reading all before it; in an array, to be made once.
    masked = F.transform(F.array(F.encode(text, "UTF-32")), kept)[0]
    joined = documents.withColumn(key, text_key(text)).join(gaps.toDF(key, found, rest), key, "left")
    return joined.withColumn(text_column, F.when(F.col(found).isNull(), text).otherwise(masked)).select(*documents.columns)


def _piece(wide: Column, start: Column, end: Column) -> Column:
    """Characters of a text that is encoded in UTF-32. The mark of byte order before them keeps one of their own."""
    mark = F.lit(bytearray(b"\0\0\xfe\xff"))
    return F.decode(F.concat(mark, F.substring(wide, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int"))), "UTF-32")


def _listed(spans: Column) -> Column:
    kinds = F.array(*(F.lit(part.kind) for part in PARTS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.element_at(kinds, x["part"] + 1), x["start"], x["end"])), ",")


def _count(number: int) -> Column:
    return F.size(F.filter("spans", lambda x: x["part"] == number)).cast("bigint")


def run_secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secret spans of every document: numbers by kind, a digest of the telling ones, and the list of all."""
    spans = secret_spans(read_table(spark, tables_dir, "documents"))
    counts = [_count(number).alias(f"n_{part.kind}") for number, part in enumerate(PARTS) if not part.needs]
    telling = F.filter("spans", lambda x: x["part"] < len(counts))
    return spans.select("doc_id", *counts, F.sha2(_listed(telling), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
