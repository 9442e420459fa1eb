"""Find credentials, and link the parts of those that come in several.

Some findings speak for themselves: ``password = ...``, access key ids, long
hex keys.  Others are weak: a bare 40-character string, a user name, a web
address.  These count only near their complement: spans are joined to the
other parts within a scope of characters, and a weak secret is reported if an
identifier lies in its scope, a weak identifier if a secret does, an endpoint
if both do.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.text import let
from tabml.sources.tables import read_table

#: kind -> (pattern, group that holds the value, least length of the value), in
#: the order in which findings at the same place are listed.
STRONG: dict[str, tuple[str, int, int]] = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
               r"""([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
WEAK: dict[str, tuple[str, int, int]] = {
    "bare": (r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])"
             r"[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40),
    "user": (r"""((?i:user(?:name)?|login|client_?id|account))["']?\x20*[:=]\x20*["']?"""
             r"""([A-Za-z0-9@_.-]+)""", 2, 3),
    "endpoint": (r"""(?i:https?|jdbc|postgres|mysql|mongodb|redis|s3)(?::[a-z]+)?://[^\s"'<>]+""",
                 0, 8),
}
PATTERNS = STRONG | WEAK
ROLES = {"assign": "secret", "hex": "secret", "bare": "secret", "access": "identifier",
         "user": "identifier", "endpoint": "endpoint"}
SCOPE = 400
#: Items of an array that are worked through together.
PIECE = 256
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """What ``merge`` makes of 0 and all ints of an array up to each of them.

    An array that grows is copied at every step, so the values are merged in
    pieces, each from what those before it came to; time stays near linear."""
    def scan(piece: Column, start: Column) -> Column:
        step = lambda done, x: F.concat(done, F.array(merge(F.element_at(done, -1), x)))
        return F.aggregate(piece, F.array(start), step)

    total = lambda piece: F.aggregate(piece, F.lit(0), merge)
    joined = lambda pieces: F.zip_with(
        pieces, F.slice(scan(F.transform(pieces, total), F.lit(0)), F.lit(1), F.size(pieces)),
        lambda piece, start: F.slice(scan(piece, start), F.lit(2), F.size(piece)))
    return F.flatten(let(in_pieces(values), joined))


def in_pieces(values: Column) -> Column:
    """An array cut into arrays of ``PIECE`` items, the last one shorter."""
    return let(values, lambda whole: F.transform(
        F.sequence(F.lit(0), F.floor(F.greatest(F.size(whole) - 1, F.lit(0)) / PIECE).cast("int")),
        lambda k: F.slice(whole, k * PIECE + 1, F.lit(PIECE))))


def find_spans(text: Column, kind: str) -> Column:
    """The spans of one kind in code points, end exclusive, from left to right.

    Splitting at the matches gives the texts between them; the running length
    of both is each match's place."""
    pattern, group, least = PATTERNS[kind]
    rank = list(PATTERNS).index(kind)
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    span = lambda x: F.struct(
        (x["end"] - x["length"]).alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end"),
        F.lit(kind).alias("kind"))
    ends = lambda lengths: running(F.zip_with(gaps, lengths, lambda g, n: g + F.coalesce(n, F.lit(0))),
                                   lambda x, y: x + y)
    places = let(F.transform(found, F.length), lambda lengths: F.arrays_zip(
        ends(lengths).alias("end"), lengths.alias("length"), F.transform(values, F.length).alias("value")))
    return (F.when(text.rlike(pattern), F.transform(F.filter(places, lambda x: x["value"] >= least), span))
            .otherwise(F.array()).cast(SPANS))


def _linked(parts: DataFrame, scope: int) -> DataFrame:
    """Weak spans whose complement lies in scope, one array per text.

    Spans meet in blocks of ``scope`` characters: each part is listed in every
    block that its scope touches, each weak span in those it covers."""
    blocks = lambda start, end: F.explode(F.sequence(
        F.floor(F.greatest(start, F.lit(0)) / scope), F.floor(end / scope)))
    role = F.element_at(F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair]),
                        F.col("part.kind"))
    spans = parts.select("_text", F.explode("_parts").alias("part")).withColumn("role", role)
    weak = (spans.where(F.col("part.kind").isin(*WEAK))
            .withColumn("block", blocks(F.col("part.start"), F.col("part.end"))).alias("w"))
    near = (spans.select("_text", "role", F.col("part.start").alias("from"), F.col("part.end").alias("to"))
            .withColumn("block", blocks(F.col("from") - scope, F.col("to") + scope)).alias("n"))
    in_scope = ((F.col("w._text") == F.col("n._text")) & (F.col("w.block") == F.col("n.block"))
                & (F.col("from") <= F.col("w.part.end") + scope)
                & (F.col("to") >= F.col("w.part.start") - scope))
    met = (weak.join(near, in_scope).groupBy("w._text", "w.part", "w.role")
           .agg(F.max(F.col("n.role") == "secret").alias("secret"),
                F.max(F.col("n.role") == "identifier").alias("identifier")))
    complete = (F.when(F.col("role") == "secret", F.col("identifier"))
                .when(F.col("role") == "identifier", F.col("secret"))
                .otherwise(F.col("secret") & F.col("identifier")))
    return (met.where(complete).groupBy(F.col("_text").alias("_linked_text"))
            .agg(F.collect_list("part").alias("_linked")))


def scan_secrets(docs: DataFrame, text: str = "text", scope: int = SCOPE) -> DataFrame:
    """Add ``base_spans``, the findings that stand alone, and ``secret_spans``,
    these and the linked weak ones, both ordered by place.

    Null and empty texts have none.  Every row and other column stays, columns
    named like the added ones are replaced.  Links are found once per distinct
    text that has a weak span and another part, so copies of a text cost nothing
    more."""
    body = F.coalesce(F.col(text), F.lit(""))
    spans = lambda kinds: F.array_sort(F.concat(*[find_spans(body, k) for k in kinds]))
    found = docs.withColumns({"base_spans": spans(STRONG), "_weak": spans(WEAK)}).withColumn(
        "_text", F.when((F.size("_weak") > 0) & (F.size("_weak") + F.size("base_spans") > 1),
                        F.sha2(body, 256)))
    parts = (found.where(F.col("_text").isNotNull()).groupBy("_text")
             .agg(F.first(F.concat("base_spans", "_weak")).alias("_parts")))
    linked = F.coalesce(F.col("_linked"), F.array().cast(SPANS))
    joined = (found.where(F.col("_text").isNotNull())
              .join(_linked(parts, scope), F.col("_text") == F.col("_linked_text"), "left")
              .withColumn("secret_spans", F.array_sort(F.concat("base_spans", linked))))
    # Most texts have nothing to link; they stay where they are.
    alone = found.where(F.col("_text").isNull()).withColumn("secret_spans", F.col("base_spans"))
    added = ("_weak", "_text", "_linked", "_linked_text")
    return alone.drop(*added).unionByName(joined.drop(*added))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by a mark."""
    def cut(covered: Column) -> Column:
        """Each mark with the text before it, taken from a short stretch of the whole."""
        covered = F.concat(F.array(F.lit(0)), covered)
        marks = F.filter(F.zip_with(spans, covered, lambda s, done: F.struct(
            done.alias("from"), s["start"].alias("to"))), lambda m: m["to"] >= m["from"])
        kept = lambda piece, stretch: F.array_join(F.transform(piece, lambda m: F.concat(
            F.substring(stretch, m["from"] - piece[0]["from"] + 1, m["to"] - m["from"]), F.lit(mark))), "")
        stretches = F.transform(in_pieces(marks), lambda piece: let(
            F.substring(text, piece[0]["from"] + 1, F.element_at(piece, -1)["to"] - piece[0]["from"]),
            lambda stretch: kept(piece, stretch)))
        return F.concat(F.array_join(stretches, ""),
                        F.substring(text, F.element_at(covered, -1) + 1, F.length(text)))

    ends = running(F.transform(spans, lambda s: s["end"]), lambda x, y: F.greatest(x, y))
    return F.when(F.size(spans) > 0, let(ends, cut)).otherwise(text)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials."""
    scanned = scan_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")
    return scanned.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in STRONG],
        F.sha2(span_list(F.col("base_spans")), 256).alias("base_sha256"),
        span_list(F.col("secret_spans")).alias("spans"))
