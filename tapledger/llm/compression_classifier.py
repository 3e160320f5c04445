"""Score text quality by comparing compressed sizes under good-text and bad-text dictionaries.

One zstandard dictionary is trained per label. A text's margin is its compressed size with the bad
dictionary minus its size with the good one, per input byte. Texts are compressed in small blocks,
because back-references within a long text would otherwise outweigh the dictionary. Isotonic
regression on held-out margins converts a margin into the probability that the text is good.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapledger.llm.columns import sanitize_text, with_derived_columns
from tapledger.scratch import ScratchWorkspace

# Dropping a good text costs more than keeping a bad one, so the threshold is below 0.5.
KEEP_SCORE_THRESHOLD = 0.3

_BLOCK_BYTES = 1024
_PRIOR_BYTES = 100
_COMPRESSION_LEVEL = 3
_NUM_FOLDS = 2
# Segment and match lengths for the dictionary trainer. Setting them skips its parameter search.
_TRAINER_PARAMS = {"k": 256, "d": 8}


@dataclass(frozen=True)
class DictionaryPair:
    """A zstandard dictionary for bad text and one for good text. Either may be empty.

    Margins of very short texts are mostly noise, so they are shrunk towards the ``typical`` margin.
    """

    bad: bytes
    good: bytes
    typical: float = 0.0

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Compute the margin of each text over its full length."""
        return self.normalised(
            self.bytes_saved(texts), pc.binary_length(texts).to_numpy()
        )

    def normalised(self, savings: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Convert byte savings to per-byte margins, smoothed towards ``typical``."""
        return (savings + self.typical * _PRIOR_BYTES) / (sizes + _PRIOR_BYTES)

    def bytes_saved(self, texts: pa.Array) -> np.ndarray:
        """Return the bytes saved per text by using the good dictionary instead of the bad one."""
        compress_bad = _create_compressor(self.bad).compress
        compress_good = _create_compressor(self.good).compress
        savings = np.zeros(len(texts))
        for index, text in enumerate(texts):
            data = memoryview(text.as_buffer())
            savings[index] = sum(
                len(compress_bad(block)) - len(compress_good(block))
                for block in _blocks(data)
            )
        return savings


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise linear map from margin to probability, clamped at both ends."""

    margins: tuple[float, ...]
    chances: tuple[float, ...]

    @classmethod
    def fit(cls, margins: Sequence[float], labels: Sequence[int]) -> Calibration:
        """Fit an isotonic regression with the pool adjacent violators algorithm.

        Without any labels, the probability is 0.5 for every margin.
        """
        n_positive = sum(labels)
        # Platt's smoothed targets: a finite sample never justifies a probability of exactly 0 or 1.
        targets = (
            1 / (len(labels) - n_positive + 2),
            (n_positive + 1) / (n_positive + 2),
        )
        pools: list[np.ndarray] = []
        for margin, label in sorted(
            zip(margins, labels, strict=True), key=lambda p: (p[0], -p[1])
        ):
            pool = np.array([1.0, margin, targets[label]])
            while pools and pools[-1][2] / pools[-1][0] > pool[2] / pool[0]:
                pool += pools.pop()
            pools.append(pool)
        points = [
            (margin / n, target / n)
            for n, margin, target in map(np.ndarray.tolist, pools)
        ]
        return cls(*zip(*(points or [(0.0, 0.5)]), strict=True))

    def chance(self, margins: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of good quality for each margin."""
        return np.interp(margins, self.margins, self.chances)


@dataclass(frozen=True)
class CompressionClassifier:
    """An ensemble of dictionary pairs, each calibrated on out-of-fold rows.

    Their log odds are averaged. The model is small and picklable, so it can be reused across jobs.
    """

    folds: tuple[tuple[DictionaryPair, Calibration], ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``margin`` and ``score`` (0 to 1) columns, which depend only on the text.

        A null or empty text provides no evidence, so it gets the score of a typical labelled text.
        No shuffle is required.
        """

        @F.arrow_udf("margin double, score double")
        def predict(texts: pa.Array) -> pa.Array:
            fold_predictions = []
            for dictionaries, calibration in self.folds:
                margins = dictionaries.margins(texts)
                probability = calibration.chance(margins)
                fold_predictions.append(
                    [margins, np.log(probability / (1 - probability))]
                )
            margin, log_odds = np.mean(fold_predictions, axis=0)
            score = 1 / (1 + np.exp(-log_odds))
            return pa.StructArray.from_arrays([margin, score], ["margin", "score"])

        return with_derived_columns(
            docs,
            predict(sanitize_text()),
            lambda pred: {"margin": pred.margin, "score": pred.score},
        )


def fit_compression_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 8000,
    dictionary_blocks: int = 2000,
    dictionary_bytes: int = 64 * 1024,
) -> CompressionClassifier:
    """Train a classifier on ``labels``, with columns ``doc_id`` and ``quality`` (1 good, 0 bad).

    Labels that are null, have any other value or match no document are ignored. Duplicate rows
    count once, and a document with conflicting labels counts once per label. If all labels agree,
    every text gets the same score, biased towards that label. Without labels, the score is 0.5.

    Args:
        sample_rows: Maximum number of labelled documents to train on, sampled by hash.
        dictionary_blocks: Maximum number of sampled 1 KiB blocks used to train each dictionary.
            Only these blocks and one margin per sampled document are collected to the driver.
        dictionary_bytes: Size of each dictionary in bytes.
    """
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    valid_labels = labels.filter("quality IN (0, 1)").select(
        "doc_id", F.col("quality").cast("int")
    )
    with ScratchWorkspace(docs.sparkSession, "quality") as workspace:
        labelled = workspace.store(
            valid_labels.join(texts, "doc_id", "left_semi").distinct()
        )
        sampled_texts = texts.join(
            F.broadcast(_sample_by_hash(labelled, sample_rows)), "doc_id"
        ).distinct()
        # Assign folds by text hash so duplicates of a training text cannot leak into the holdout.
        fold = F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS))
        sample = workspace.store(sampled_texts.withColumn("fold", fold))
        blocks = workspace.store(_build_training_blocks(sample))

        folds = []
        for fold_id in range(_NUM_FOLDS):
            train_blocks = blocks.filter(F.col("fold") == fold_id)
            by_label = (
                _sample_by_hash(
                    train_blocks.filter(f"quality = {q}"), dictionary_blocks
                )
                for q in (0, 1)
            )
            pair = DictionaryPair(
                *(_train_dictionary(df, dictionary_bytes) for df in by_label)
            )
            holdout = sample.filter(F.col("fold") != fold_id)
            folds.append(_calibrate(pair, holdout, sample_rows))
    return CompressionClassifier(tuple(folds))


def _sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by row hash, prefiltering to keep the sort small."""
    row_hash = F.xxhash64(*df.columns)
    candidates = df.filter(F.pmod(row_hash, F.lit(max(df.count(), 1))) < 2 * max_rows)
    return candidates.orderBy(row_hash).limit(max_rows)


def _build_training_blocks(sample: DataFrame) -> DataFrame:
    @F.arrow_udf("array<binary>")
    def split_blocks(texts: pa.Array) -> pa.Array:
        blocks = [list(_blocks(text.as_buffer().to_pybytes())) for text in texts]
        return pa.array(blocks, pa.list_(pa.binary()))

    return sample.select(
        "fold", "quality", F.explode(split_blocks("text")).alias("block")
    ).distinct()


def _train_dictionary(blocks: DataFrame, size: int) -> bytes:
    samples = [bytes(row.block) for row in blocks.collect()]
    try:
        return zstandard.train_dictionary(
            size, samples, level=_COMPRESSION_LEVEL, **_TRAINER_PARAMS
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little data to train on, so fall back to using the raw samples as the dictionary.
        return b"".join(samples)[:size]


def _calibrate(
    pair: DictionaryPair, holdout: DataFrame, max_rows: int
) -> tuple[DictionaryPair, Calibration]:
    @F.arrow_udf("double")
    def bytes_saved(texts: pa.Array) -> pa.Array:
        return pa.array(pair.bytes_saved(texts))

    row_hash = F.xxhash64("doc_id", "text").alias("lot")
    metrics = holdout.select(
        bytes_saved("text"), F.octet_length("text"), "quality", row_hash
    )
    savings, sizes, labels, _ = np.reshape(
        metrics.orderBy("lot").take(max_rows), (-1, 4)
    ).T
    median_margin = (
        float(np.median(pair.normalised(savings, sizes))) if len(savings) else 0.0
    )
    centred_pair = replace(pair, typical=median_margin)
    margins = centred_pair.normalised(savings, sizes).tolist()
    return centred_pair, Calibration.fit(margins, labels.astype(int).tolist())


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, dict_data=zstd_dict, write_dict_id=False
    )


def _blocks(data: bytes | memoryview) -> Iterator[bytes | memoryview]:
    """Split ``data`` into the fewest near-equal blocks of at most ``_BLOCK_BYTES`` each."""
    count = math.ceil(len(data) / _BLOCK_BYTES)
    return (
        data[len(data) * i // count : len(data) * (i + 1) // count]
        for i in range(count)
    )
