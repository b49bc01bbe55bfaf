"""Scanning texts for secrets, each distinct text once for each rule version.

Texts are addressed by their SHA-256.  A ledger folder keeps, for every text
and rule version scanned so far, where secrets were found.  A later scan
reads only texts the ledger lacks, or lacks under a changed rule, and every
document that holds a text gets what was found in it.  All work is done with
built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """What a kind of secret looks like, as a regular expression.

    Matches are taken leftmost first, without overlap.  One counts if its
    group ``secret`` (0: all of it) has ``least`` characters.  ``quick`` is
    found in every text with such a match and spares the others the search.
    """

    kind: str
    version: int
    pattern: str
    quick: str
    secret: int = 0
    least: int = 1


_KEYWORD = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""

# Runs of letters and digits are greedy, so their least length can stand in
# the pattern.  That of an assigned value cannot: a short value still uses up
# its characters.
RULES = (
    Rule("assign", 1, _KEYWORD + "([A-Za-z0-9+/_.=-]+)", _KEYWORD + "[A-Za-z0-9+/_.=-]{12}", 2, 12),
    Rule("access", 1, "AKIA[A-Z0-9]{14,}", "AKIA[A-Z0-9]{14}"),
    Rule("hex", 1, "[0-9a-f]{16,}", "[0-9a-f]{16}"),
)

LEDGER = "blob binary, kind string, version int, start long, end long"


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger's rows: a row per finding, or one without a span where a
    text has none.  A ledger not begun yet is empty."""
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan_new_texts(documents: DataFrame, ledger: DataFrame,
                   rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for the pairs of text and rule version that ``ledger`` lacks.

    Copies of a text are dropped before the shuffle, so however many there
    are, one is scanned.  Null texts count as empty.
    """
    blobs = documents.select(_blob().alias("blob"), _text().alias("text")).dropDuplicates(["blob"])
    done = (ledger.groupBy("blob")
            .agg(F.collect_set(F.concat_ws(":", "kind", "version")).alias("done")))
    blobs = blobs.join(done, "blob", "left")
    searches = F.array(*(F.when(F.coalesce(~F.array_contains("done", f"{r.kind}:{r.version}"),
                                           F.lit(True)), _search(r)) for r in rules))
    found = (blobs.select("blob", F.explode(F.array_compact(searches)).alias("search"))
             .select("blob", "search.kind", "search.version", "search.least",
                     F.posexplode_outer("search.found").alias("nth", "found")))
    # Each match is taken with the text that leads to it, from the match before.
    end = F.sum("found.taken").over(Window.partitionBy("blob", "kind").orderBy("nth"))
    spans = found.withColumn("end", end).withColumn("start", F.col("end") - F.col("found.match"))
    counts = F.col("found.secret") >= F.col("least")
    none = F.col("nth").isNull() | (F.col("nth") == 0)
    return (spans.where(counts | none)
            .select("blob", "kind", "version", F.when(counts, F.col("start")).alias("start"),
                    F.when(counts, F.col("end")).alias("end")))


def secrets_by_document(documents: DataFrame, ledger: DataFrame,
                        rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``spans``, the secrets that the rules found in its text.

    A span is (start, rank of its rule, kind, end), in code points, ``end``
    exclusive; spans are in that order.  Every row of documents gives a row,
    repeated and null ids included.
    """
    spans = _found(ledger, rules)
    nothing = F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>")
    return (documents.select("doc_id", _blob().alias("blob")).join(spans, "blob", "left")
            .select("doc_id", F.coalesce("spans", nothing).alias("spans")))


def _found(ledger: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """The spans of each blob in which the rules' present versions found any."""
    current = F.create_map(*(x for r in rules for x in (F.lit(r.kind), F.lit(r.version))))
    rank = F.create_map(*(x for i, r in enumerate(rules) for x in (F.lit(r.kind), F.lit(i))))
    return (ledger.where(F.col("start").isNotNull() & (current[F.col("kind")] == F.col("version")))
            .groupBy("blob").agg(F.array_sort(F.collect_set(
                F.struct("start", rank[F.col("kind")].alias("rank"), "kind", "end"))).alias("spans")))


def redacted(documents: DataFrame, ledger: DataFrame, mark: str = "[secret]",
             rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents, all columns as they are, with ``mark`` for each secret in ``text``.

    Secrets that overlap get one mark.
    """
    others = [name for name in documents.columns if name.lower() != "text"]
    clean = F.aggregate(
        "spans", F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end")),
        lambda done, span: F.when(span.start < done.end, F.struct(
            done.text.alias("text"), F.greatest(done.end, span.end).alias("end"))).otherwise(F.struct(
                F.concat(done.text, _part(done.end, span.start), F.lit(mark)).alias("text"),
                span.end.alias("end"))),
        lambda done: F.concat(done.text, _part(done.end, F.char_length("text"))))
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(clean)
    # The other columns travel in a struct, where their names can't clash.
    others = F.struct(*(F.col(f"`{name}`") for name in others)).alias("others")
    return (documents.select("text", others, _blob().alias("blob")).join(_found(ledger, rules), "blob", "left")
            .select(*(text.alias(name) if name.lower() == "text" else F.col("others")[name].alias(name)
                      for name in documents.columns)))


def _part(start: Column, end: Column) -> Column:
    return F.substring("text", (start + 1).cast("int"), (end - start).cast("int"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def _blob() -> Column:
    return F.unhex(F.sha2(_text(), 256))


def _search(rule: Rule) -> Column:
    """The rule with the lengths of its matches in ``text``, one after the other."""
    pattern = F.lit(rf"\G(?s:.*?)({rule.pattern})")

    def lengths(group: int) -> Column:
        return F.transform(F.regexp_extract_all("text", pattern, F.lit(group)), F.char_length)

    found = F.arrays_zip(lengths(0).alias("taken"), lengths(1).alias("match"),
                         lengths(1 + rule.secret).alias("secret"))
    return F.struct(F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"),
                    F.lit(rule.least).alias("least"),
                    F.when(F.col("text").rlike(rule.quick), found).alias("found"))
