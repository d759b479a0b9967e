"""Language identification from character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.llm.columns import unused_name

FEATURES = 1 << 15
LONGEST = 3
UNDETERMINED = "und"


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a text's runs of one to three characters, and how often each occurs.

    Letters are lower-cased; ASCII characters that are no letters count as spaces.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    points = np.where((points < 97) | ((points > 122) & (points < 128)), np.uint32(32), points)
    counts = np.zeros(FEATURES, dtype=np.int64)
    codes = np.zeros(len(points), dtype=np.uint32)
    for n in range(1, min(LONGEST, len(points)) + 1):
        codes = codes[:len(points) - n + 1] * np.uint32(0x01000193) + points[n - 1:]
        spread = (codes + np.uint32(n)) * np.uint32(0x9E3779B1)
        counts += np.bincount(spread >> np.uint32(17), minlength=FEATURES)
    found = np.flatnonzero(counts)
    return found.astype(np.int32), counts[found]


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all texts each feature occurs, and the number of texts.

    ``texts`` has one column, never null. Each task sums its texts, so one row per feature and task
    is shuffled and ``FEATURES`` numbers reach the driver.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(FEATURES + 1, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen[ngram_counts(text.as_py())[0]] += 1
            seen[-1] += len(batch.column(0))
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["feature", "texts"])

    total = np.zeros(FEATURES + 1, dtype=np.int64)
    counted = texts.mapInArrow(read, "feature long, texts long").groupBy("feature").agg(F.sum("texts").alias("texts"))
    for row in counted.collect():
        total[row["feature"]] = row["texts"]
    return total[:-1], int(total[-1])


@dataclass
class LanguageModel:
    """Weights per feature and language; ``temperature`` divides the scores."""

    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def values(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = (1 + np.log(counts)) * self.rarity[features]
        return values / max(np.sqrt(np.sum(values * values)), 1e-12)

    def scores(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.values(features, counts) @ self.weights[features]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        likely = _softmax(self.scores(*ngram_counts(text)) / self.temperature)
        best = int(np.argmax(likely))
        return self.languages[best], float(likely[best])


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def fit_weights(
    model: LanguageModel, rows: list[tuple[int, np.ndarray, np.ndarray]],
    epochs: int = 3, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.002, l2: float = 0.001,
) -> None:
    """Multinomial logistic regression by follow-the-regularised-leader, with elastic-net penalties.

    Every weight has its own learning rate, and ``l1`` keeps the weights of unhelpful features at 0.
    """
    shape = (len(model.rarity), len(model.languages))
    z, n = np.zeros(shape), np.zeros(shape)

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) > l1, shrunk / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            label, features, counts = rows[i]
            values, now = model.values(features, counts), weights(features)
            error = _softmax(values @ now)
            error[label] -= 1
            slope = values[:, None] * error[None, :]
            old = n[features]
            n[features] = old + slope * slope
            z[features] += slope - (np.sqrt(n[features]) - np.sqrt(old)) / alpha * now
    model.weights = weights(slice(None))


def calibrate(model: LanguageModel, rows: list[tuple[int, np.ndarray, np.ndarray]]) -> None:
    """Choose the temperature under which rows not used for the weights are most likely."""
    if rows:
        scores = np.array([model.scores(f, c) for _, f, c in rows])
        labels = np.array([label for label, _, _ in rows])
        tried = np.exp(np.linspace(np.log(0.02), np.log(20), 200))
        losses = [-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
        model.temperature = float(tried[int(np.argmin(losses))])


def train(labelled: DataFrame, rows_per_language: int = 1000) -> LanguageModel:
    """A model of the languages in ``labelled``, which has ``key``, ``text`` and ``lang``, never null.

    Feature frequencies come from every row. The weights and the temperature are fitted on the driver
    to a sample of about ``rows_per_language`` rows of each language, chosen by a hash of ``key``;
    a fifth of it is kept for the temperature.
    """
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    frequencies, texts = document_frequencies(labelled.select("text"))
    model = LanguageModel(languages, np.log((1 + texts) / (1 + frequencies)) + 1, np.zeros((FEATURES, len(languages))))
    if not languages:
        return model
    draw = F.pmod(F.xxhash64("key"), F.lit(1 << 40))
    chosen: Column = F.lit(False)
    for lang, size in sizes.items():
        chosen = chosen | ((F.col("lang") == lang) & (draw < int((1 << 40) * min(1, rows_per_language / size))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ngram_counts(text.as_py()) for text in batch.column("text")]
            packed = [[a[i].astype("<i4").tobytes() for a in found] for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("draw"), batch.column("lang"), *[pa.array(p, pa.binary()) for p in packed]],
                ["draw", "lang", "features", "counts"],
            )

    sample = labelled.where(chosen).select(draw.alias("draw"), "lang", "text").mapInArrow(
        read, "draw long, lang string, features binary, counts binary"
    )
    drawn = sorted((tuple(r) for r in sample.collect()), key=lambda r: (r[0], r[1], bytes(r[2])))
    rows = [
        (languages.index(lang), np.frombuffer(features, "<i4"), np.frombuffer(counts, "<i4"))
        for _, lang, features, counts in drawn
    ]
    fit_weights(model, [r for i, r in enumerate(rows) if i % 5] or rows)
    calibrate(model, rows[::5])
    return model


def predicted(text: Column, model: LanguageModel, spark) -> Column:
    """Struct (``lang``, ``score``) of each whole text."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def language(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    return language(text)


def in_held_out_fold(doc_id: Column) -> Column:
    """Whether a row is in the fifth of all rows that no model learns from."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))), F.lit(5)) == 0


def learned(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """A model trained on the labelled rows outside the held-out fold."""
    return train(
        docs.where(~in_held_out_fold(F.col(id_col)) & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
        .select(F.col(id_col).alias("key"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    )


def languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Per row: ``doc_id``, ``held_out``, ``lang_pred`` and its probability ``score``.

    The model learns from the labelled rows outside the held-out fold; a prediction uses the text
    only. Null texts, texts without a letter, and all texts where no row is labelled, are ``und``
    with score 0. Each row is judged by itself, so repeated ids and texts need no care.
    """
    model = learned(docs, id_col, text_col, lang_col)
    return docs.select(
        F.col(id_col).alias("doc_id"),
        in_held_out_fold(F.col(id_col)).alias("held_out"),
        predicted(F.col(text_col), model, docs.sparkSession).alias("found"),
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def with_known_language(docs: DataFrame, least_score: float = 0.35) -> DataFrame:
    """The rows of ``docs`` whose text has a language, with probability ``least_score`` or more.

    Rows with a null text go. Each row is judged by itself, so repeated ids and rows stay or go together.
    """
    model, language = learned(docs), unused_name(docs, "_language")
    found = docs.withColumn(language, predicted(F.col("text"), model, docs.sparkSession))
    clear = (F.col(language)["lang"] != UNDETERMINED) & (F.col(language)["score"] >= least_score)
    return found.where(clear).select(*docs.columns)
