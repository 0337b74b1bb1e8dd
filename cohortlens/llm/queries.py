"""Runnable jobs on the text tables: each takes (spark, source_dir) and returns a DataFrame.

``source_dir`` holds ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as Parquet. Each job
applies one operator of this package to a whole table and returns a digest of its results, one row
per document (or per found neighbour), that is small enough to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import alignment, bpe, decontamination, language, neighbours, passages, phrases, pieces, quality, records, secrets, similar, toxicity
from cohortlens.llm.sampling import held_out

#: Probability from which a text counts as good, or as toxic.
DECISION = 0.7


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from the languages given for three quarters of them."""
    docs, kept = _read(spark, source_dir, "documents"), held_out(4, 2)
    if docs.isEmpty():
        return docs.select("doc_id", kept.alias("held_out"), F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"))
    model = language.train(docs.where(~kept))
    return language.identify(docs.select("doc_id", "text"), model, score="score").select("doc_id", kept.alias("held_out"), "lang_pred", "score")


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word sequences."""
    return similar.similar_groups(_read(spark, source_dir, "documents"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that repeat ten or more words of a benchmark item, and those items."""
    docs = _read(spark, source_dir, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, _read(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and digest of the text decoded from them."""
    docs = _read(spark, source_dir, "documents").select("doc_id", "text")
    return bpe.token_digests(bpe.encode(docs, decoded="text"))


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and digest of each document's SentencePiece ids, and digest of the text decoded from them."""
    docs = _read(spark, source_dir, "documents").select("doc_id", "text")
    return bpe.token_digests(pieces.encode(docs, decoded="text"), ids="piece_ids")


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of byte-level and SentencePiece tokens that cover the same bytes of each document."""
    found = alignment.token_groups(_read(spark, source_dir, "documents"))
    digest = F.when(F.col("n_first") > 0, F.sha2("groups", 256)).otherwise("")
    return found.withColumn("groups_sha256", digest).drop("groups").withColumnsRenamed({"n_first": "n_a", "n_second": "n_b"})


def token_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place, length and checksum of each document's ids in record files written and read again."""
    found = records.written_and_read(_read(spark, source_dir, "documents"))
    return found.select("doc_id", "start", "n_tokens", F.crc32("token_bytes").alias("ids_crc32"))


def fixed_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words attract each other most."""
    return phrases.find_collocations(_read(spark, source_dir, "documents"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in each document: counts by kind, digest of the certain ones, and all spans."""
    docs = secrets.find_secrets(_read(spark, source_dir, "documents").select("doc_id", "text"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secret_spans", lambda s: s["kind"].isin(*secrets.BASE))
    return docs.select("doc_id", *map(count, secrets.BASE), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secret_spans")).alias("spans"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that repeat 50 or more words of a document with a smaller id."""
    found = passages.remove_repeats(_read(spark, source_dir, "documents").select("doc_id", "text"))
    spaces = r"[\x20\x09-\x0D]+"
    unchanged = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), spaces, " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("kept_text", unchanged), 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learned from three quarters of the labels."""
    docs, labels, kept = _read(spark, source_dir, "documents"), _read(spark, source_dir, "labels"), held_out(4, 2)
    if docs.isEmpty():
        return docs.select("doc_id", kept.alias("held_out"), F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    model = quality.train(docs, labels.where(~kept))
    scored = quality.score(docs.select("doc_id", "text"), model, result="score")
    return scored.select("doc_id", kept.alias("held_out"), "score", (F.col("score") >= DECISION).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest(_read(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each document is toxic, learned from two thirds of the labels."""
    docs, labels, kept = _read(spark, source_dir, "documents"), _read(spark, source_dir, "labels"), held_out(3, 1)
    if docs.isEmpty():
        return docs.select("doc_id", kept.alias("held_out"), F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    model = toxicity.train(docs, labels.where(~kept))
    scored = toxicity.score(docs.select("doc_id", "text"), model, result="score")
    return scored.select("doc_id", kept.alias("held_out"), "score", (F.col("score") >= DECISION).cast("int").alias("predicted"))
