"""Bounded samples of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hash values are compared with this many equal steps.
_STEPS = 1 << 30


def held_out(divisor: int, remainder: int) -> Column:
    """Whether a document is kept from training: CRC-32 of its id as text, modulo ``divisor``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor == remainder, F.lit(False))


def balanced_sample(rows: DataFrame, label: str, per_label: int, key: str = "doc_id") -> DataFrame:
    """About ``per_label`` rows of every label, all rows of labels that have fewer.

    Rows are chosen by a hash of their key, so a repeated run gets the same sample. The labels are
    counted over all rows first; there must be few of them.
    """
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect() if r[label] is not None}
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(_STEPS))
    chosen = F.lit(False)
    for value, count in counts.items():
        chosen = chosen | ((F.col(label) == F.lit(value)) & (place < int(_STEPS * min(1.0, per_label / count))))
    return rows.where(chosen)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_label: int, key: str = "doc_id", text: str = "text") -> tuple[DataFrame, float]:
    """Texts of a balanced sample of labels 0 and 1, and the share of label 1 among all labels.

    Labels are chosen before their texts are looked up, so the chosen ones, whose number
    ``per_label`` bounds, go to the texts instead of all texts to the labels. Rows with another or no
    label, and null texts, are left out.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(key, F.col(label).cast("int").alias(label))
    share = known.agg(F.avg(label)).first()[0]
    if share is None or not 0 < share < 1:
        raise ValueError("labelled texts of both kinds are needed")
    chosen = F.broadcast(balanced_sample(known, label, per_label, key).dropDuplicates([key]))
    return docs.where(F.col(text).isNotNull()).select(key, text).join(chosen, key), share
