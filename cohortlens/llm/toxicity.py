"""Toxicity by a factorization machine over hashed terms.

Terms are words and their beginnings of three to seven bytes, so that inflected and compound forms
share evidence. Besides a weight per term the model learns a short vector per term; the product of
two vectors is the weight of meeting both terms in one text, such as an insult together with the
mention of a group, which a sum of single weights can't express.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cohortlens.llm.sampling import labelled_texts
from cohortlens.llm.words import byte_table, chunks, find_words, prefix_hashes

#: Terms are hashed to this many bins; bins that tell toxic texts from others become features.
BINS, FEATURES = 1 << 20, 1500
PREFIXES = (3, 4, 5, 6, 7)
#: Labelled texts of each kind that the model is fitted on.
PER_LABEL = 2500
FACTORS, STEPS, RATE = 6, 300, 0.05
L2_WEIGHT, L2_FACTOR = 2e-4, 2e-2
#: A term must be this much more (or less) frequent in toxic texts: likelihood ratio, one in 600.
EVIDENCE = 10.0
#: Of this many most frequent terms every pair is tested too. Its terms become features if meeting both tells more
#: than each alone, by this many standard deviations. Copied texts give chance pairs values up to about 15.
PAIRED, PAIR_EVIDENCE = 3000, 20.0

_ALPHANUMERIC = byte_table("alphanumeric")


@dataclass(frozen=True)
class ToxicityModel:
    feature_of_bin: np.ndarray  # feature number, or -1
    offset: float
    weights: np.ndarray
    factors: np.ndarray


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bin of every term occurrence of whole texts, letters in lower case."""
    words = find_words(pc.utf8_lower(texts.fill_null("")), _ALPHANUMERIC, lower=False)
    owner = words.text_of_word()
    owners, bins = [owner], [words.hashes & np.uint64(BINS - 1)]
    for size in PREFIXES:
        at, hashes = prefix_hashes(words, size)
        owners.append(owner[at])
        bins.append(hashes & np.uint64(BINS - 1))
    return np.concatenate(owners), np.concatenate(bins).astype(np.int64)


def margins(rows: np.ndarray, offset: float, weights: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Log odds of each row of 0/1 features: offset, single weights and all pairs' products."""
    summed = rows @ factors
    return offset + rows @ weights + 0.5 * ((summed**2).sum(axis=1) - rows @ (factors**2).sum(axis=1))


def choose_features(owners: np.ndarray, bins: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Bins whose share of toxic texts differs most surely from that of clean ones, alone or in pairs."""
    pairs = np.unique(owners * BINS + bins)
    owners, bins = pairs // BINS, pairs % BINS
    seen = [np.bincount(bins[toxic[owners] == kind], minlength=BINS) for kind in (1, 0)]
    sizes = [(toxic == 1).sum(), (toxic == 0).sum()]
    rate = (seen[0] + seen[1]) / sum(sizes)
    gain = np.zeros(BINS)
    for k, n in zip(seen, sizes, strict=True):
        for count, expected in ((k, n * rate), (n - k, n * (1 - rate))):
            gain += 2 * count * np.log(np.maximum(count, 1e-9) / np.maximum(expected, 1e-9))
    best = np.argsort(-gain, kind="stable")[:FEATURES]
    return np.union1d(best[gain[best] >= EVIDENCE], choose_partners(owners, bins, toxic))


def choose_partners(owners: np.ndarray, bins: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Frequent bins that tell toxic texts from clean ones together with another bin."""
    held = np.bincount(bins, minlength=BINS) / len(toxic)
    common = np.argsort(-held * (held < 1), kind="stable")[:PAIRED]
    common = common[held[common] * len(toxic) >= 20]
    feature_of_bin = np.full(BINS, -1, dtype=np.int32)
    feature_of_bin[common] = np.arange(len(common))
    rows = feature_rows(owners, bins, feature_of_bin, len(toxic), len(common))
    rows = (rows - rows.mean(axis=0)) / np.maximum(rows.std(axis=0), 1e-6)
    sides = ((toxic - toxic.mean()) / toxic.std()).astype(np.float32)
    together = rows.T @ (sides[:, None] * rows) / np.sqrt(len(toxic))
    np.fill_diagonal(together, 0)
    return common[np.abs(together).max(axis=1, initial=0) >= PAIR_EVIDENCE]


def fit(owners: np.ndarray, bins: np.ndarray, toxic: np.ndarray, toxic_share: float) -> ToxicityModel:
    """Fit on term occurrences of labelled texts by gradient steps with per-value rates (Adam)."""
    chosen = choose_features(owners, bins, toxic)
    feature_of_bin = np.full(BINS, -1, dtype=np.int32)
    feature_of_bin[chosen] = np.arange(len(chosen))
    rows = feature_rows(owners, bins, feature_of_bin, len(toxic), len(chosen))
    share = np.where(toxic == 1, toxic_share, 1 - toxic_share) / np.where(toxic == 1, (toxic == 1).sum(), (toxic == 0).sum())
    start = np.random.default_rng(7).normal(0, 0.01, (len(chosen), FACTORS)).astype(np.float32)
    values = [np.array(np.log(toxic_share / (1 - toxic_share))), np.zeros(len(chosen), dtype=np.float32), start]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    for step in range(1, STEPS + 1):
        offset, weights, factors = values
        chance = 1 / (1 + np.exp(-np.clip(margins(rows, offset, weights, factors), -30, 30)))
        error = ((chance - toxic) * share).astype(np.float32)
        by_feature = error @ rows
        slopes = [
            error.sum(),
            by_feature + L2_WEIGHT * weights / 10,
            rows.T @ (error[:, None] * (rows @ factors)) - by_feature[:, None] * factors + L2_FACTOR * factors / 10,
        ]
        for i, slope in enumerate(slopes):
            first, second = moments[i]
            moments[i] = first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
            values[i] = values[i] - RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-7)
    return ToxicityModel(feature_of_bin, float(values[0]), values[1].astype(np.float32), values[2].astype(np.float32))


def feature_rows(owners: np.ndarray, bins: np.ndarray, feature_of_bin: np.ndarray, count: int, width: int) -> np.ndarray:
    """Which features each text holds, as 0 and 1."""
    rows = np.zeros((count, width), dtype=np.float32)
    found = feature_of_bin[bins]
    rows[owners[found >= 0], found[found >= 0]] = 1
    return rows


def train(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id", per_label: int = PER_LABEL) -> ToxicityModel:
    """Fit a model on about ``per_label`` whole texts each with label 1 and label 0.

    ``labels`` holds the label of some documents by ``key``. Texts are reduced to distinct term
    numbers on the executors.
    """
    sample, share = labelled_texts(docs, labels, label, per_label, key, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunks(batch.column(0)):
                owners, bins = terms(batch.column(0).slice(start, stop - start))
                pairs = np.unique(owners * BINS + bins)
                ends = np.searchsorted(pairs, np.arange(stop - start + 1) * BINS)
                numbers = (pairs % BINS).astype("<i4")
                raw = [numbers[a:b].tobytes() for a, b in zip(ends, ends[1:], strict=False)]
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([part.column(2), part.column(1), pa.array(raw, type=pa.binary())], names=["key", "toxic", "bins"])

    key_type = sample.schema[key].dataType.simpleString()
    rows = sample.select(text, label, key).mapInArrow(run, f"key {key_type}, toxic int, bins binary").collect()
    rows.sort(key=lambda r: r["key"])
    found = [np.frombuffer(r["bins"], dtype="<i4").astype(np.int64) for r in rows]
    owners = np.repeat(np.arange(len(rows)), [len(x) for x in found])
    toxic = np.array([r["toxic"] for r in rows])
    if len(set(toxic)) < 2:
        raise ValueError("labelled texts of both kinds are needed")
    return fit(owners, np.concatenate(found), toxic, share)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", result: str = "toxicity") -> DataFrame:
    """Add the probability, from 0 to 1, that a whole text would be labelled toxic.

    All rows and columns stay; a column already named ``result`` is replaced. Null counts as empty,
    and a text without any telling term gets the model's base probability.
    """
    docs = docs.drop(*({result} - {text}))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for start, stop in chunks(batch.column(text), rows=1000):
                part = batch.slice(start, stop - start)
                owners, bins = terms(part.column(text))
                rows = feature_rows(owners, bins, model.feature_of_bin, len(part), len(model.weights))
                odds = margins(rows, model.offset, model.weights, model.factors)
                chance = 1 / (1 + np.exp(-np.clip(odds.astype(np.float64), -30, 30)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(chance)], names=[*names, result])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(result, T.DoubleType())]))
