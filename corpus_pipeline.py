"""From raw documents to token ids: the stages that prepare a training corpus.

Every stage takes all documents that the one before it kept. Its result is written as Parquet to the
shared folder and read again, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.text import unused_name
from cohortlens.llm import bpe, decontamination, language, secrets, similar
from cohortlens.llm.storage import stored
from cohortlens.operators.grouping import first_per_group

#: Texts less familiar than this resemble no language of the corpus. 8,400 held-out texts in four known
#: languages had 0.55 and more, short ones too; sentences in five other languages had 0.30 and less.
LEAST_FAMILIARITY = 0.45

#: The columns that stages read or change.
OWN_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_other_columns(stage: Stage) -> Stage:
    """Carry all other columns through a stage in one struct, so that none is taken for one of its work columns.

    A new column of the stage whose name is taken gets a number after it, as in ``n_tokens_2``.
    """

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        own = [c for c in docs.columns if c in OWN_COLUMNS]
        others = [c for c in docs.columns if c not in OWN_COLUMNS]
        if not others:
            return stage(spark, docs, sf_dir)
        out = stage(spark, docs.select(*own, F.struct(*others).alias("other_columns")), sf_dir)
        used = {c.lower() for c in docs.columns}
        new = [F.col(c).alias(unused_name(c, used)) for c in out.columns if c not in (*own, "other_columns")]
        return out.select(*(F.col("other_columns")[c].alias(c) if c in others else c for c in docs.columns if c in others or c in out.columns), *new)

    return run


@keeps_other_columns
def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the identified language; drop texts without letters or like no known language."""
    found = language.identify(docs, language.train(docs), familiar="lang_familiarity")
    known = (F.col("lang_pred") != language.UNKNOWN) & (F.col("lang_familiarity") >= LEAST_FAMILIARITY)
    return found.where(known).withColumn("lang", F.col("lang_pred")).select(docs.columns)


@keeps_other_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones, and one row of each id.

    Of rows that repeat an id the first by text and then by the other columns stays. Rows with a null
    id all stay.
    """
    kept = similar.representatives(docs, similar.similar_groups(docs)).select(docs.columns)
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    order = [F.col(c).asc_nulls_last() for c in ("text", *(c for c in docs.columns if c not in ("doc_id", "text")))]
    firsts = first_per_group(kept.join(repeated, "doc_id", "left_semi"), ["doc_id"], order)
    return kept.join(repeated, "doc_id", "left_anti").unionByName(firsts)


@keeps_other_columns
def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.find_contamination(docs, benchmark).where("n_hit = 0").select(docs.columns)


@keeps_other_columns
def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a mark; every document stays."""
    redacted = secrets.redact(secrets.find_secrets(docs))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


@keeps_other_columns
def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids, and say whether they decode to the same text."""
    tokens = bpe.encode(docs.withColumn("original", F.coalesce("text", F.lit(""))), decoded="decoded")
    same = (F.col("decoded") == F.col("original")).alias("decodes_to_text")
    others = [c for c in docs.columns if c != "text"]
    return tokens.select(*others, "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), same)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_texts),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
