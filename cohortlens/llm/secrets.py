"""Secrets in texts, and weak candidates that only count next to their complementary parts.

Assignments of secrets, access identifiers and long hexadecimal keys are reported wherever they
stand. Two further kinds are too common to report alone: bare forty-character keys, and addresses of
endpoints. They are reported only if an access identifier stands within ``SCOPE`` characters, since
identifier, key and endpoint together open an account. Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters between the parts of one credential.
SCOPE = 400

#: Kind, pattern, cheap condition that every match needs, measured group and its least length.
#: The first three are reported everywhere, in this order; the others need an access identifier nearby.
KINDS = (
    ("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", "AKIA", 0, 20),
    ("hex", r"[0-9a-f]{24,}", r"[0-9a-f]{24}", 0, 24),
    ("key", r"(?<![A-Za-z0-9/+=])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])", r"[A-Za-z0-9/+]{40}", 0, 40),
    ("endpoint", r"[a-z][a-z0-9+]{1,9}://[^\x00-\x20\x22\x27<>]+", "://", 0, 8),
)
BASE = ("assign", "access", "hex")
SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _lengths(texts: Column) -> Column:
    return F.transform(texts, lambda x: F.length(x))


def _matches(text: Column, pattern: str, needs: str, group: int) -> Column:
    """For each match: characters since the last one, its own length, and that of the group."""
    found = F.arrays_zip(
        _lengths(F.split(text, pattern, -1)).alias("gap"),
        _lengths(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).alias("size"),
        _lengths(F.regexp_extract_all(text, F.lit(pattern), F.lit(group))).alias("part"),
    )
    likely = text.contains(needs) if needs.isalnum() or needs == "://" else text.rlike(needs)
    return F.when(likely, F.filter(found, lambda m: m["size"].isNotNull()))


def find_parts(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """All parts of credentials, weak ones included: keys, rank of the kind, kind, start, end.

    Positions count characters from 0, the end is exclusive. Of matches that don't overlap, found
    from the left, those that are too short are dropped. Texts that repeat with equal keys count once.
    """
    found = [_matches(F.col(text), pattern, needs, group).alias(kind) for kind, pattern, needs, group, _ in KINDS]
    rows = texts.select(*keys, *found).where(F.greatest(*(F.coalesce(F.size(k[0]), F.lit(0)) for k in KINDS)) > 0).dropDuplicates(keys)
    by_kind = F.array(*(F.struct(F.lit(i).alias("rank"), F.lit(k[0]).alias("kind"), F.lit(k[4]).alias("least"), F.col(k[0]).alias("matches")) for i, k in enumerate(KINDS)))
    single = rows.select(*keys, F.inline(by_kind)).select(*keys, "rank", "kind", "least", F.posexplode("matches").alias("place", "m"))
    before = Window.partitionBy(*keys, "rank").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("m.gap") + F.col("m.size")).over(before).cast("int")
    return single.select(*keys, "rank", "kind", "least", "m", end.alias("end")).where(F.col("m.part") >= F.col("least")).select(*keys, "rank", "kind", (F.col("end") - F.col("m.size")).alias("start"), "end")


def _bin(position: Column, scope: int) -> Column:
    return F.floor(position / F.lit(scope)).cast("int")


def link_parts(parts: DataFrame, keys: list[str], scope: int = SCOPE) -> DataFrame:
    """Drop weak candidates without an access identifier within ``scope`` characters.

    Parts reported anyway are entered in every bin of ``scope`` characters that they or their
    surroundings reach, candidates in every bin that they reach themselves, so the interval join is an
    equality join that compares few rows. A candidate that overlaps a part reported anyway is dropped too.
    """
    strong, weak = parts.where(F.col("kind").isin(*BASE)), parts.where(~F.col("kind").isin(*BASE))
    reach = strong.select(
        *keys,
        F.col("kind").alias("other_kind"),
        F.col("start").alias("other_start"),
        F.col("end").alias("other_end"),
        F.explode(F.sequence(_bin(F.greatest(F.col("start") - scope, F.lit(0)), scope), _bin(F.col("end") + scope, scope))).alias("bin"),
    )
    placed = weak.withColumn("bin", F.explode(F.sequence(_bin(F.col("start"), scope), _bin(F.col("end"), scope))))
    same = [placed[k].eqNullSafe(reach[k]) for k in [*keys, "bin"]]
    near = (reach["other_kind"] == "access") & (placed["start"] <= reach["other_end"] + scope) & (placed["end"] >= reach["other_start"] - scope)
    overlaps = (placed["start"] < reach["other_end"]) & (placed["end"] > reach["other_start"])
    met = placed.join(reach, [*same, near | overlaps]).select(*(placed[c] for c in parts.columns), near.alias("near"), overlaps.alias("overlaps"))
    linked = met.groupBy(*parts.columns).agg(F.max("near").alias("near"), F.max("overlaps").alias("overlaps")).where("near and not overlaps")
    return strong.unionByName(linked.select(parts.columns))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", scope: int = SCOPE) -> DataFrame:
    """Add ``secret_spans`` to every row: start, rank of the kind, end and kind, in order of position.

    Null and empty texts, and texts without secrets, get an empty list. All rows and columns stay; a
    column already named ``secret_spans`` is replaced. Rows that repeat an id are told apart by text.
    """
    keys = ["secret_key", "secret_text"]
    docs = docs.drop("secret_spans").withColumns({"secret_key": F.col(key), "secret_text": F.xxhash64(text)})
    parts = link_parts(find_parts(docs, keys, text), keys, scope)
    spans = parts.groupBy(*keys).agg(F.array_sort(F.collect_set(F.struct("start", "rank", "end", "kind"))).cast(SPAN).alias("secret_spans"))
    joined = docs.join(spans, [docs[k].eqNullSafe(spans[k]) for k in keys], "left")
    kept = [docs[c] for c in docs.columns if c not in keys]
    return joined.select(*kept, F.coalesce(spans["secret_spans"], F.array().cast(SPAN)).alias("secret_spans"))


def redact(docs: DataFrame, text: str = "text", spans: str = "secret_spans", mark: str = "[SECRET]") -> DataFrame:
    """Replace every secret by a mark and drop the spans; overlapping secrets get one mark.

    Texts without secrets stay as they are, null texts too.
    """
    apart = F.aggregate(
        spans,
        F.array().cast("array<struct<start:int,end:int>>"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (s["start"] < F.element_at(done, -1)["end"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end")))),
        ).otherwise(F.concat(done, F.array(F.struct(s["start"].alias("start"), s["end"].alias("end"))))),
    )
    starts = F.concat(F.array(F.lit(0)), F.transform("apart", lambda s: s["end"]))
    ends = F.concat(F.transform("apart", lambda s: s["start"]), F.array(F.length(text)))
    pieces = F.zip_with(starts, ends, lambda a, b: F.substring(F.col(text), a + 1, b - a))
    redacted = docs.withColumn("apart", F.when(F.size(spans) > 0, apart))
    return redacted.withColumn(text, F.when(F.col("apart").isNull(), F.col(text)).otherwise(F.array_join(pieces, mark))).drop("apart", spans)
