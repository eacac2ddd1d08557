"""Language identification by error-correcting output codes.

Every language has a codeword of bits.  For each bit a binary classifier over byte
n-grams tells the languages with a 1 from those with a 0.  A text belongs to the
language whose codeword loses least against all the classifiers' margins, where
reliable bits weigh more; a wrong bit or two is thereby made good.  If the two best
languages are close, the text is flagged as ambiguous.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinrisk.llm import byte_ngrams

ORDERS = (1, 2, 3)
#: About so many labelled rows are used for fitting, as evenly by language as can be.
SAMPLE_ROWS = 12_000
#: The two best languages are told apart from this confidence on.
CLEAR = 0.2
UNKNOWN = "und"


def codewords(n: int) -> np.ndarray:
    """A row of -1 and 1 per language.  Up to seven languages get every way to
    split them in two; more get random halves, ten times log2(n) of them."""
    if n <= 7:
        splits = range(1, 1 << max(0, n - 1))
        return np.array([[1 if split >> i & 1 else -1 for split in splits] for i in range(n)]).reshape(n, -1)
    width, random, best = math.ceil(10 * math.log2(n)), np.random.default_rng(5), None
    for _ in range(20):
        code = np.array([random.permutation(np.resize([1, -1], n)) for _ in range(width)]).T
        apart = min(np.abs(code[i] - code[j]).sum() for i in range(n) for j in range(i))
        if best is None or apart > best[0]:
            best = apart, code
    return best[1]


@dataclass
class LanguageModel:
    """Languages, their codewords, and per bit: n-gram weights, the scale of its
    margins and how reliable it is."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    scale: np.ndarray
    trust: np.ndarray

    def margins(self, codes: np.ndarray) -> np.ndarray:
        return self.weights[codes].mean(axis=0) / self.scale if len(codes) else np.zeros(self.code.shape[1])

    def decode(self, codes: np.ndarray) -> tuple[str, float]:
        """The language that loses least, and how clearly, from 0 to 1."""
        if not self.languages:
            return UNKNOWN, 0.0
        if len(self.languages) == 1:
            return self.languages[0], 1.0
        loss = (self.trust * np.exp(-np.clip(self.code * self.margins(codes), -20, 20))).sum(axis=1)
        first, second = np.argsort(loss, kind="stable")[:2]
        return self.languages[first], float(1 - loss[first] / loss[second])


def fit(texts: list[np.ndarray], languages: list[str]) -> LanguageModel:
    """Fit one classifier per bit on texts given as n-gram codes."""
    names = sorted(set(languages))
    code = codewords(len(names))
    place = {name: i for i, name in enumerate(names)}
    owner = np.array([place[x] for x in languages], np.int64)
    counts = np.zeros((len(names), 1 << byte_ngrams.BITS), np.float32)
    for i, codes in zip(owner, texts, strict=True):
        counts[i, codes] += 1
    counts /= np.maximum(1, np.bincount(owner, minlength=len(names)))[:, None]
    weights = np.empty((counts.shape[1], code.shape[1]), np.float32)
    for bit, side in enumerate(code.T):
        one, zero = counts[side == 1].mean(axis=0), counts[side == -1].mean(axis=0)
        weights[:, bit] = np.log((one + 1e-3) / (zero + 1e-3))
    model = LanguageModel(names, code, weights, np.ones(code.shape[1]), np.ones(code.shape[1]))
    if len(names) > 1:
        signed = np.array([model.margins(c) for c in texts]) * code[owner]
        model.scale = np.maximum(1e-6, np.median(np.abs(signed), axis=0) / 2)
        model.trust = np.maximum(1e-3, 2 * (signed > 0).mean(axis=0) - 1)
    return model


def _fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, languages = [], []
    for batch in batches:
        languages += batch.column(0).to_pylist()
        texts += byte_ngrams.of_texts(batch.column(1), ORDERS)
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(texts, languages))], pa.binary())], ["model"])


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit on the documents with a language, or on about ``SAMPLE_ROWS`` of them: an
    equal number for each language, chosen by the hash of their id, in one task."""
    known = docs.where(F.col(lang_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sizes = dict(map(tuple, known.groupBy("lang").agg(F.count("*")).collect()))  # one per language
    if not sizes:
        return fit([], [])
    share = F.element_at(F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (
        lang, min(1.0, SAMPLE_ROWS / len(sizes) / n)))), F.col("lang"))
    rows = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    return pickle.loads(rows.select("lang", "text").repartition(1).mapInArrow(_fitted, "model binary").first()["model"])


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", out_col: str = "language") -> DataFrame:
    """``docs`` with ``out_col``, a struct of lang, score and ambiguous.

    A text without a letter, null and empty ones included, is ``und`` with score 0.
    A column already named ``out_col`` is replaced.
    """
    @F.pandas_udf("lang string, score double")
    def decoded(texts: pd.Series) -> pd.DataFrame:
        found = [model.decode(c) for c in byte_ngrams.of_texts(pa.array(texts, pa.large_string()), ORDERS)]
        return pd.DataFrame(found, columns=["lang", "score"])

    guess = docs.withColumn(out_col, decoded(text_col))
    letters = F.coalesce(F.rlike(text_col, F.lit(r"\p{L}")), F.lit(False))
    lang = F.when(letters, F.col(out_col)["lang"]).otherwise(UNKNOWN)
    score = F.when(letters, F.col(out_col)["score"]).otherwise(0.0)
    return guess.withColumn(out_col, F.struct(lang.alias("lang"), score.alias("score"), (score < CLEAR).alias("ambiguous")))
