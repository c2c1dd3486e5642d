"""Finding credentials in texts, alone and in parts.

Some secrets show by themselves (an assigned password, an access key, a long
hexadecimal string).  Other parts of a credential are too common to report
alone: an account name, a bare 40-character key, a host.  These weak parts are
reported only if a complementary part lies in the same scope: a secret beside
an identifier or an endpoint.

One pass over the texts finds all parts with their places.  An interval join
then links the weak ones: the edges of all parts, and the reach of the weak
ones to both sides, are dealt to cells of one scope's width, which can hold only
a few parts each, whatever the length of the text or of a part.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.llm.tables import read_table
from orderscope.operators.staging import stage

#: Characters between two parts of one credential, at most.
SCOPE = 200

#: kind -> (pattern, group whose length counts, least length, role).  The
#: first three are reported alone; spans cover the whole match.
ASSIGNMENT = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
STRONG = {
    "assign": (re.compile(ASSIGNMENT, re.IGNORECASE | re.ASCII), 2, 8, "secret"),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16, "identifier"),
    "hex": (re.compile("[0-9a-f]{32,}"), 0, 32, "secret"),
}
WEAK = {
    "account": (
        re.compile(r"""\b(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?([\w.@-]+)""", re.I | re.A),
        1,
        3,
        "identifier",
    ),
    "key": (re.compile(r"(?<![\w/+.-])(?=[a-z/+]*[A-Z0-9])[A-Za-z0-9/+]{40}(?![\w/+=])", re.A), 0, 40, "secret"),
    "endpoint": (
        re.compile(r"""\bhttps?://[^\s"'<>]+|(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?::\d+)?(?![\d.])""", re.A),
        0,
        7,
        "endpoint",
    ),
}
KINDS = {**STRONG, **WEAK}
_ORDER = {kind: i for i, kind in enumerate(KINDS)}
_SPAN = "struct<start: int, rank: int, end: int, kind: string>"


def find_parts(text: str) -> list[tuple[int, int, int, str]]:
    """(start, order of its kind, end, kind) of all parts; weak ones only where
    no strong part lies."""
    found: list[tuple[int, int, int, str]] = []
    for kinds in (STRONG, WEAK):
        strong = sorted(found)
        starts = [part[0] for part in strong]
        reach = list(accumulate((part[2] for part in strong), max))
        for kind, (pattern, group, least, _) in kinds.items():
            for m in pattern.finditer(text):
                earlier = bisect_left(starts, m.end())
                overlaps = earlier > 0 and reach[earlier - 1] > m.start()
                if m.end(group) - m.start(group) >= least and not overlaps:
                    found.append((m.start(), _ORDER[kind], m.end(), kind))
    return sorted(found)


def locate_parts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``row`` (its number), ``id`` and ``parts`` for every row of ``docs``."""
    id_type = docs.schema[id_col].dataType.simpleString()
    part_type = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("start", "rank", "end", "kind")
        for batch in batches:
            parts = [[dict(zip(names, p)) for p in find_parts(t.as_py() or "")] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(parts, part_type)], ["id", "parts"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(located, f"id {id_type}, parts array<{_SPAN}>")
    return found.withColumn("row", F.monotonically_increasing_id())


def _role(kind: str) -> Column:
    return F.coalesce(*[F.when(F.col(kind) == k, F.lit(role)) for k, (_, _, _, role) in KINDS.items()])


def link_weak_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Weak parts with a complement at most ``scope`` characters away, or lying in
    one another: (row, part)."""
    spans = parts.select("row", F.explode("parts").alias("part")).withColumn("role", _role("part.kind"))

    def sides(*values: Column) -> Column:
        return F.explode(F.array(*[F.struct(F.lit(i).alias("side"), v.alias("at")) for i, v in enumerate(values)]))

    # Others reach a weak part with their start, up to the scope behind its end, or
    # with their end, from the scope ahead of its start on.
    start, end = F.col("part.start"), F.col("part.end")
    reach = sides(F.struct(start.alias("low"), (end + scope).alias("high")), F.struct((start - scope).alias("low"), end.alias("high")))
    low, high = F.col("reach.at.low"), F.col("reach.at.high")
    weak = (
        spans.where(F.col("part.kind").isin(*WEAK))
        .select("row", "part", F.col("role").alias("weak_role"), reach.alias("reach"))
        .select("*", "reach.side", F.explode(F.sequence(F.floor(low / scope), F.floor(high / scope))).alias("cell"))
    )
    others = spans.select("row", "role", F.col("part").alias("other"), sides(start, end).alias("edge")).select(
        "row", "role", "other", F.col("edge.at").alias("at"), "edge.side", F.floor(F.col("edge.at") / scope).alias("cell")
    )
    complementary = (F.col("role") != F.col("weak_role")) & ((F.col("role") == "secret") | (F.col("weak_role") == "secret"))
    linked = weak.join(others, ["row", "side", "cell"]).where(F.col("at").between(low, high) & complementary)
    # Both, as only the outer one of two nested parts is reached by the other.
    both = linked.select("row", F.explode(F.array("part", "other")).alias("part"))
    return both.where(F.col("part.kind").isin(*WEAK)).distinct()


def scan_secrets(docs: DataFrame, scope: int = SCOPE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``found`` (parts reported alone) and ``linked`` (weak parts
    with a complement) for every row, each an array of structs with start, end
    (exclusive) and kind, in characters of the text.

    A null or empty text has none.  Repeated rows are scanned each.  An empty
    table gives no rows.
    """
    parts = stage(locate_parts(docs, id_col, text_col), "credential-parts")
    linked = link_weak_parts(parts, scope).groupBy("row").agg(F.collect_list("part").alias("linked"))
    strong = F.filter("parts", lambda p: p["kind"].isin(*STRONG))
    return parts.join(linked, "row", "left").select(
        F.col("id").alias(id_col),
        strong.alias("found"),
        F.coalesce("linked", F.array().cast(f"array<{_SPAN}>")).alias("linked"),
    )


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span by place, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind, places and a checksum."""
    found = scan_secrets(read_table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, STRONG),
        F.sha2(_listed(F.col("found")), 256).alias("base_sha256"),
        _listed(F.concat("found", "linked")).alias("spans"),
    )
