"""Score text quality by compression: a text is closer to the labelled texts whose dictionary compresses it better.

Two zstandard dictionaries are trained, one from good and one from bad
documents. Every text is compressed with both, and the difference of the two
sizes over the text's length is calibrated to a probability by logistic
regression on other labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes compressed at once. Each piece starts from the dictionary alone, so long texts show the difference as short ones do.
PIECE = 1024


def pieces(text: bytes) -> list[bytes]:
    return [text[k:k + PIECE] for k in range(0, len(text), PIECE)] or [b""]


def train_dictionary(samples: list[bytes], size: int = 112_640, level: int = 3) -> bytes:
    """A dictionary of the samples' common substrings; with too few samples to train on, the samples themselves."""
    try:
        return zstandard.train_dictionary(size, samples, level=level).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-size:]


@dataclass
class QualityModel:
    """Two dictionaries and the calibration of what they say."""

    good: bytes
    bad: bytes
    center: np.ndarray | None = None
    scale: np.ndarray | None = None
    weights: np.ndarray | None = None

    def features(self, texts: list[bytes | None]) -> np.ndarray:
        """Per text: the normalised size difference, the mean compressed share, the length, and how they combine."""
        good, bad = (zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d), write_checksum=False,
                                              write_content_size=False, write_dict_id=False)
                     for d in (self.good, self.bad))
        rows = np.zeros((len(texts), 3))
        for k, text in enumerate(texts):
            parts = pieces(text or b"")
            with_good, with_bad = (sum(len(c.compress(p)) for p in parts) for c in (good, bad))
            length = len(text or b"") + 1
            rows[k] = (with_bad - with_good) / length, (with_bad + with_good) / 2 / length, np.log(length)
        difference, share, length = rows.T
        return np.column_stack([rows, difference * length, share**2])

    def calibrate(self, features: np.ndarray, labels: np.ndarray) -> None:
        """Fit the logistic regression by Newton steps; a small penalty keeps separable labels finite."""
        self.center, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-9
        x = self._inputs(features)
        penalty = np.eye(x.shape[1]) * 0.1
        penalty[0, 0] = 1e-6
        weights = np.zeros(x.shape[1])
        loss = np.inf
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (labels - p) - penalty @ weights)
            for _ in range(20):
                moved = weights + step
                after = np.logaddexp(0, -(2 * labels - 1) * (x @ moved)).sum() + moved @ penalty @ moved / 2
                if after < loss:
                    break
                step = step / 2
            if not after < loss - 1e-9:
                break
            weights, loss = moved, after
        self.weights = weights

    def _inputs(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(features)), np.clip((features - self.center) / self.scale, -5, 5)])

    def probability(self, texts: list[bytes | None]) -> np.ndarray:
        """Probability that each text is good; 0.5 for all when nothing was labelled."""
        if self.weights is None:
            return np.full(len(texts), 0.5)
        return 1 / (1 + np.exp(-np.clip(self._inputs(self.features(texts)) @ self.weights, -30, 30)))


def fit_quality(documents: DataFrame, labels: DataFrame, sample: int = 16_000, samples_per_dictionary: int = 8_000,
                ) -> QualityModel:
    """Learn from labelled documents: ``doc_id`` and ``text`` of the documents, ``doc_id`` and ``quality`` (1 or 0).

    At most ``sample`` labelled ids are used, chosen by hash: half for the two
    dictionaries (at most ``samples_per_dictionary`` pieces of text each), half
    for the calibration. Rows with a null id or label teach nothing. Ids with
    several labels or texts count once for each. With one label only, the
    score is close to that label everywhere.
    """
    order = F.xxhash64(F.lit("quality"), "doc_id")
    chosen = (labels.where("doc_id is not null and quality is not null").select("doc_id", "quality").distinct()
              .orderBy(order, "quality").limit(sample))
    chosen = chosen.withColumn("calibrates", F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)) == 1)
    # The ids are bounded by ``sample``: broadcasting them spares a shuffle of all texts.
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")

    piece = F.explode(F.transform(F.sequence(F.lit(0), F.greatest(F.ceil(F.length("text") / PIECE) - 1, F.lit(0))),
                                  lambda k: F.substring("text", (k * PIECE + 1).cast("int"), F.lit(PIECE))))
    parts = texts.where("not calibrates and length(text) > 0").select("quality", piece.alias("piece"))
    samples = {quality: [bytes(r.piece) for r in parts.where(F.col("quality") == quality)
                         .orderBy(F.xxhash64("piece"), "piece").limit(samples_per_dictionary).collect()]
               for quality in (1, 0)}
    model = QualityModel(train_dictionary(samples[1]), train_dictionary(samples[0]))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = pa.array(list(model.features(batch.column("text").to_pylist())), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("quality"), features], ["quality", "features"])

    measured = (texts.where("calibrates").select(F.col("quality").cast("int"), "text")
                .mapInArrow(measure, "quality int, features array<double>").toArrow())
    if len(measured):
        model.calibrate(np.array(measured["features"].to_pylist()), measured["quality"].to_numpy().astype(float))
    return model


def quality_score(text: Column, model: QualityModel) -> Column:
    """The probability that a text is good. Null counts as empty; an empty text has a score, too."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(texts.to_pylist()))

    return score(F.coalesce(text.cast("binary"), F.lit(b"")))


def keep_good(documents: DataFrame, model: QualityModel, least: float = 0.3) -> DataFrame:
    """The documents whose score is at least ``least``, with all their columns."""
    return documents.where(quality_score(F.col("text"), model) >= least)
