"""Language identification by string kernels.

Two texts are compared by the character n-grams (1 to 3) that both contain: the
blended-spectrum presence kernel, scaled by the number of n-grams of each. N-grams
are hashed to a fixed number of places. The kernel is approximated from a fixed
number of landmark texts (Nystroem), with one ridge regression per language
against the rest. A prediction is one matrix product of presence vectors with the
landmarks and one with the fitted weights, whatever the size of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlead.llm.common import limit_batches

PLACES = 1 << 13
UNDETERMINED = "und"
SPACE = 32


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def presence(text: str | None, longest: int = 3) -> np.ndarray | None:
    """Which hashed n-grams of letters and word breaks a text has; None without a letter."""
    characters = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le"), "<u4")
    is_letter = letter_table()[characters]
    if not is_letter.any():
        return None
    # Whatever lies between two words counts as one space.
    kept = is_letter | np.r_[True, is_letter[:-1]]
    letters = np.where(is_letter, characters, np.uint32(SPACE))[kept]
    found = np.zeros(PLACES, bool)
    gram = np.zeros(len(letters), np.uint32)
    for n in range(1, longest + 1):
        gram = (gram[: len(letters) - n + 1] * np.uint32(0x9E3779B1) + letters[n - 1 :] + np.uint32(n)) * np.uint32(0x85EBCA6B)
        found[gram >> np.uint32(19)] = True
    return found


def kernel(texts: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Shared n-grams of each text with each landmark, scaled to 1 for equal sets."""
    scale = np.sqrt(np.outer(texts.sum(axis=1), landmarks.sum(axis=1)))
    return texts @ landmarks.T / np.maximum(scale, 1)


@dataclass(frozen=True)
class LanguageModel:
    """Fitted languages; its size depends on the settings alone, not on the corpus."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, grams: np.ndarray) -> np.ndarray:
        similar = kernel(grams.astype(np.float32), self.landmarks)
        return np.c_[similar, np.ones(len(similar), np.float32)] @ self.weights


def fit_language_model(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_rows: int = 4000,
    landmarks: int = 192,
    ridge: float = 0.1,
    seed: int = 11,
) -> LanguageModel:
    """Fit on about ``sample_rows`` labelled texts, spread evenly over the languages.

    The sample is drawn by a hash of id and text, so reruns agree; it is the only
    thing that reaches the driver, as one bit per n-gram place. Rows without a
    language or a letter are left out; without any, nothing can be predicted.
    """
    limit_batches(labelled.sparkSession)
    rows = labelled.select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.xxhash64(F.lit(seed), id_col, text_col).alias("draw")
    ).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    nothing = LanguageModel([], np.zeros((0, PLACES), np.float32), np.zeros((1, 0), np.float32))
    if not sizes:
        return nothing
    share = {lang: min(1.0, sample_rows / len(sizes) / n) for lang, n in sizes.items()}
    shares = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])
    drawn = F.pmod("draw", F.lit(1 << 30)) < shares[F.col("lang")] * (1 << 30)

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        grams = (presence(t) for t in texts)
        return pd.Series([None if g is None else np.packbits(g).tobytes() for g in grams], dtype=object)

    sample = rows.where(drawn).select("lang", packed("text").alias("grams")).where("grams IS NOT NULL").toPandas()
    if sample.empty:
        return nothing
    sample = sample.sort_values(["lang", "grams"]).reset_index(drop=True)
    languages = sorted(set(sample["lang"]))
    bits = np.frombuffer(b"".join(sample["grams"]), np.uint8).reshape(len(sample), -1)
    texts = np.unpackbits(bits, axis=1).astype(np.float32)
    chosen = np.random.default_rng(seed).permutation(len(texts))[:landmarks]
    similar = kernel(texts, texts[chosen]).astype(np.float64)
    # Nystroem features are the similarities times the inverse root of the landmarks' own kernel.
    values, vectors = np.linalg.eigh(similar[chosen])
    root = vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T
    features = np.c_[similar @ root, np.ones(len(texts))]
    answers = (sample["lang"].to_numpy()[:, None] == np.array(languages)).astype(float)
    weights = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]), features.T @ answers)
    weights = np.r_[root @ weights[:-1], weights[-1:]]
    return LanguageModel(languages, texts[chosen], weights.astype(np.float32))


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), judged from the whole text alone.

    A text that is NULL or has no letter is ``und`` with score 0.
    """
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        found = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0}, index=range(len(texts)))
        languages, scores = found["lang_pred"].to_numpy(object).copy(), np.zeros(len(texts))
        for begin in range(0, len(texts) if model.languages else 0, 256):
            grams = [presence(t) for t in texts.iloc[begin : begin + 256]]
            known = [i for i, g in enumerate(grams) if g is not None]
            if known:
                answers = model.scores(np.stack([grams[i] for i in known]))
                at = np.array(known) + begin
                languages[at] = np.array(model.languages, object)[answers.argmax(axis=1)]
                scores[at] = np.clip(answers.max(axis=1), 0, 1)
        return pd.DataFrame({"lang_pred": languages, "score": scores})

    return docs.withColumn("_language", predict(F.col(text_col))).select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")], "_language.lang_pred", "_language.score"
    )
