"""Language identification with string kernels.

Two texts are as similar as the share of character n-grams of one to three bytes that both hold
(a blended-spectrum presence kernel, normalised to 1 for equal texts). Kernel values against a few
landmark texts give each text a short vector (the Nyström approximation of the kernel), on which one
ridge regression per language tells that language from the rest. Scoring a batch of texts is two
matrix products.

The regressions only compare the known languages. Whether a text is in any of them is told by its
familiarity: how common its three-byte n-grams are in texts of the language found, relative to how
common those of that language's own texts are. Its mean depends neither on the number of languages
nor on the length of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.sampling import balanced_sample
from cohortlens.llm.words import chunks, text_buffer

#: n-grams are hashed to this many bins.
BINS = 1 << 15
#: Labelled texts per language that the model is fitted on, and landmarks among all of them.
PER_LANGUAGE, LANDMARKS = 400, 160
RIDGE = 1e-2
#: Texts in one matrix, which bounds its memory.
TEXTS_AT_ONCE = 256

#: n-grams added to each text as if they were usual ones, so that a few rare ones don't decide.
USUAL_GRAMS = 10

UNKNOWN = "und"
_ANY_LETTER = regex.compile(r"\p{L}")

#: Lower-case ASCII letters; every other ASCII character counts as a space.
_FOLD = np.where(np.arange(256) < 128, 32, np.arange(256)).astype(np.int64)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # presence of each bin's n-grams in each landmark, with norm 1
    weights: np.ndarray  # from kernel values to one decision value per language
    rates: np.ndarray  # for each language and bin the share of texts that hold it; a usual text has 1 on average


def _bins(gram: np.ndarray, n: int) -> np.ndarray:
    return (gram * (0x9E3779B1 + 2 * n) >> 11) & (BINS - 1)


def letter_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bin of every three-byte n-gram around a letter, repeated ones included."""
    data, offsets = text_buffer(texts)
    codes = _FOLD[data]
    whole = codes[1:-1] != 32
    for cut in offsets[1:-1]:  # n-grams don't run from one text into the next
        whole[max(0, cut - 2) : cut] = False
    at = np.flatnonzero(whole)
    return np.searchsorted(offsets, at, side="right") - 1, _bins((codes[at] * 257 + codes[at + 1]) * 257 + codes[at + 2], 3)


def presence(texts: pa.Array) -> np.ndarray:
    """Which bins' n-grams each whole text holds."""
    data, offsets = text_buffer(texts)
    found = np.zeros(len(texts) * BINS + 1, dtype=np.bool_)
    codes = _FOLD[data]
    base = np.repeat(np.arange(len(texts)) * BINS, np.diff(offsets))
    gram = codes
    for n in (1, 2, 3):
        if n > 1:
            gram = gram[:-1] * 257 + codes[n - 1 :]
        whole = base[: len(gram)] + _bins(gram, n)
        for cut in offsets[1:-1]:  # n-grams don't run from one text into the next
            whole[max(0, cut - n + 1) : cut] = len(found) - 1
        found[whole] = True
    return found[:-1].reshape(len(texts), BINS)


def _normal(found: np.ndarray) -> np.ndarray:
    rows = found.astype(np.float32)
    rows /= np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))
    return rows


def _unpacked(bits: np.ndarray) -> np.ndarray:
    return np.unpackbits(bits, axis=1).view(bool)


def _blocks(bits: np.ndarray) -> Iterator[np.ndarray]:
    """The presence of all bins in a few texts at a time; for all training texts at once it would fill hundreds of MB."""
    for start in range(0, len(bits), TEXTS_AT_ONCE):
        yield _unpacked(bits[start : start + TEXTS_AT_ONCE])


def usual_rates(bits: np.ndarray, grams: list[tuple[np.ndarray, np.ndarray]], own: np.ndarray) -> np.ndarray:
    """Share of one language's texts that hold each bin, divided by its median over the n-grams of a text.

    For the median each text is compared with the others only, as an unseen text would be.
    """
    held = sum(found.sum(axis=0) for found in _blocks(bits[own]))
    others = max(1, len(own) - 1)
    means = [np.average(held[grams[i][0]] - 1, weights=grams[i][1]) / others for i in own if len(grams[i][0])]
    usual = np.median(means) if means else 0
    return (held / len(own) / usual if usual > 0 else np.ones(len(held))).astype(np.float32)


def fit(bits: np.ndarray, labels: list[str], grams: list[tuple[np.ndarray, np.ndarray]]) -> LanguageModel:
    """Fit on the presence of all bins in labelled texts (one row of packed bits per text) and on the bins and counts of their letter n-grams."""
    languages = sorted(set(labels))
    truth = np.array([[1.0 if x == y else -1.0 for y in languages] for x in labels])
    places = np.argsort([labels[:i].count(x) for i, x in enumerate(labels)], kind="stable")  # languages in turn
    landmarks = _normal(_unpacked(bits[np.sort(places[:LANDMARKS])]))
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    kernel = np.concatenate([_normal(found) @ landmarks.T for found in _blocks(bits)])
    features = np.c_[kernel @ whiten, np.ones(len(kernel))]
    share = np.array([labels.count(x) for x in labels])[:, None]
    ridge = RIDGE * np.eye(features.shape[1])
    solved = np.linalg.solve(features.T @ (features / share) + ridge, features.T @ (truth / share))
    weights = np.r_[whiten @ solved[:-1], solved[-1:]].astype(np.float32)
    usual = np.array([usual_rates(bits, grams, np.flatnonzero(truth[:, i] > 0)) for i in range(len(languages))])
    return LanguageModel(languages, landmarks, weights, usual)


def decide(model: LanguageModel, found: np.ndarray) -> np.ndarray:
    """One decision value per text and language, about 1 for the language and -1 for others."""
    return (_normal(found) @ model.landmarks.T) @ model.weights[:-1] + model.weights[-1]


def familiarity(model: LanguageModel, texts: pa.Array, language: np.ndarray) -> np.ndarray:
    """How common each text's n-grams are in its language: about 1 in that language, near 0 in no known one."""
    owner, bins = letter_grams(texts)
    total = np.bincount(owner, weights=model.rates[language[owner], bins], minlength=len(texts))
    return (total + USUAL_GRAMS) / (np.bincount(owner, minlength=len(texts)) + USUAL_GRAMS)


def train(labelled: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id", per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Fit a model on about ``per_language`` labelled texts of each language.

    Texts are reduced on the executors to the bins of their n-grams and the number of letter n-grams in
    each; only those reach the driver. Rows with a null text or label, or without letters, teach nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunks(batch.column(0), rows=TEXTS_AT_ONCE):
                texts = batch.column(0).slice(start, stop - start)
                bits = np.packbits(presence(texts), axis=1)
                owner, bins = letter_grams(texts)
                different, counts = np.unique(owner * BINS + bins, return_counts=True)
                ends = np.searchsorted(different, np.arange(len(texts) + 1) * BINS)
                lists = [pa.ListArray.from_arrays(pa.array(ends, type=pa.int32()), pa.array(v.astype(np.int32))) for v in (different % BINS, counts)]
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(start, stop - start), pa.array([b.tobytes() for b in bits]), *lists], names=["label", "bits", "grams", "counts"])

    sample = balanced_sample(labelled.where(F.col(label).isNotNull()), label, per_language, key).where(F.col(text).rlike(r"\p{L}"))
    rows = sample.select(text, F.col(label).cast("string")).mapInArrow(run, "label string, bits binary, grams array<int>, counts array<int>").toArrow()
    if not len(rows):
        raise ValueError("no labelled text to learn languages from")
    rows = rows.sort_by([("label", "ascending"), ("bits", "ascending")])
    bits = np.frombuffer(b"".join(rows.column("bits").to_pylist()), dtype=np.uint8).reshape(len(rows), -1)
    grams = [tuple(x.values.to_numpy() for x in pair) for pair in zip(rows.column("grams"), rows.column("counts"), strict=True)]
    return fit(bits, rows.column("label").to_pylist(), grams)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", language: str = "lang_pred", score: str = "lang_score", familiar: str | None = None) -> DataFrame:
    """Add the language of every whole text and a score from 0 to 1 to all rows and columns.

    The score is the decision value, from -1 to 1, moved to that range. A text that is null or has
    no letter gets ``und`` and 0. Columns already named like the results are replaced. ``familiar``
    names a further column for the familiarity, which is 0 for ``und``.
    """
    results = [language, score] if familiar is None else [language, score, familiar]
    docs = docs.drop(*({*results} - {text}))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        languages = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for start, stop in chunks(batch.column(text), rows=TEXTS_AT_ONCE):
                part = batch.slice(start, stop - start)
                values = decide(model, presence(part.column(text)))
                best = values.argmax(axis=1)
                scores = np.clip((values.max(axis=1) + 1) / 2, 0, 1).astype(np.float64)
                bare = np.array([not _has_letter(t.as_py()) for t in part.column(text)])
                more = [] if familiar is None else [pa.array(np.where(bare, 0.0, familiarity(model, part.column(text), best)))]
                best[bare], scores[bare] = len(model.languages), 0
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(languages[best], type=pa.string()), pa.array(scores), *more], names=[*names, *results])

    schema = T.StructType([*docs.schema.fields, T.StructField(language, T.StringType()), *(T.StructField(c, T.DoubleType()) for c in results[1:])])
    return docs.mapInArrow(run, schema)


def _has_letter(text: str | None) -> bool:
    return text is not None and _ANY_LETTER.search(text) is not None
