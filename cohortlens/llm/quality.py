"""Text quality by compression.

One zstandard dictionary is built from texts labelled good and one from texts labelled bad. A text
that compresses better with the good dictionary resembles good texts; the difference of the two
compressed sizes, divided by the text's length, becomes a probability by a logistic curve fitted on
labelled texts that the dictionaries haven't seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.fragments import text_runs
from cohortlens.llm.sampling import labelled_texts

#: Labelled texts of each kind that the model is fitted on; half build the dictionaries.
PER_LABEL = 1200
DICTIONARY_BYTES = 64 << 10
#: Texts are compressed in pieces of this size, so that the dictionaries count for long texts too.
PIECE_BYTES = 500
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    slope: float
    offset: float


class Sizes:
    """Compressors with both dictionaries, built once per task."""

    def __init__(self, good: bytes, bad: bytes):
        self.compressors = []
        for raw in (good, bad):
            dictionary = zstandard.ZstdCompressionDict(raw)
            dictionary.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=dictionary, level=LEVEL, write_content_size=False, write_dict_id=False))

    def difference(self, text: bytes) -> float:
        """Bytes saved by the good dictionary against the bad one, per byte of text; 0 if empty."""
        good, bad = (c.compress for c in self.compressors)
        total = sum(len(bad(p)) - len(good(p)) for p in pieces(text))
        return total / max(len(text), 1)


def pieces(text: bytes) -> list[bytes]:
    return [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]


def logistic(values: np.ndarray, truth: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a weighted logistic regression on one value, by Newton's method."""
    scale = values.std() or 1.0
    rows, at = np.c_[values / scale, np.ones(len(values))], np.zeros(2)
    penalty = np.diag([1e-3, 1e-3]) * weights.sum()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ at, -30, 30)))
        step = np.linalg.solve((rows * (weights * p * (1 - p))[:, None]).T @ rows + penalty, rows.T @ (weights * (truth - p)) - penalty @ at)
        at = at + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return float(at[0] / scale), float(at[1])


def fit(good: list[bytes], bad: list[bytes], good_share: float) -> QualityModel:
    """Fit on labelled texts; ``good_share`` is the share of good ones where the model is to be used."""
    dictionaries = [zstandard.train_dictionary(DICTIONARY_BYTES, _at_least([p for text in texts[::2] for p in pieces(text)])).as_bytes() for texts in (good, bad)]
    sizes = Sizes(*dictionaries)
    unseen = [texts[1::2] or texts for texts in (good, bad)]
    values = np.array([sizes.difference(text) for texts in unseen for text in texts])
    truth = np.repeat([1.0, 0.0], [len(texts) for texts in unseen])
    weights = np.where(truth == 1, good_share / len(unseen[0]), (1 - good_share) / len(unseen[1])) * len(values)
    return QualityModel(*dictionaries, *logistic(values, truth, weights))


def _at_least(samples: list[bytes], count: int = 200) -> list[bytes]:
    """Repeat samples where there are too few to build a dictionary from."""
    return samples * -(-count // max(len(samples), 1))


def train(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id", per_label: int = PER_LABEL) -> QualityModel:
    """Fit a model on about ``per_label`` whole texts each with label 1 and label 0.

    ``labels`` holds the label of some documents by ``key``. Empty texts teach nothing.
    """
    sample, share = labelled_texts(docs, labels, label, per_label, key, text)
    rows = sorted(sample.where(F.length(text) > 0).select(key, label, text).collect())
    good, bad = ([r[text].encode() for r in rows if r[label] == kind] for kind in (1, 0))
    if not good or not bad:
        raise ValueError("labelled texts of both kinds are needed")
    return fit(good, bad, share)


def score(docs: DataFrame, model: QualityModel, text: str = "text", result: str = "quality_score") -> DataFrame:
    """Add the probability, from 0 to 1, that a whole text would be labelled good.

    All rows and columns stay; a column already named ``result`` is replaced. Null counts as empty,
    and empty texts get the probability that belongs to no difference in size.
    """
    docs = docs.drop(*({result} - {text}))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        sizes = Sizes(model.good, model.bad)
        for batch in batches:
            for start, data, offsets in text_runs(batch.column(text)):
                raw, ends = data.tobytes(), offsets.tolist()
                values = np.array([sizes.difference(raw[a:b]) for a, b in zip(ends, ends[1:], strict=False)])
                chance = 1 / (1 + np.exp(-np.clip(values * model.slope + model.offset, -30, 30)))
                yield pa.RecordBatch.from_arrays([*batch.slice(start, len(values)).columns, pa.array(chance)], names=[*names, result])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(result, T.DoubleType())]))
