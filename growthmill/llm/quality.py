"""A text quality classifier based on dictionary compression.

Two Zstandard dictionaries are trained, one on text labelled good and one on text labelled bad. A
text's *margin* is its compressed size with the bad dictionary minus its size with the good one, per
byte of text. Texts are compressed in short blocks; otherwise a long text would act as its own
dictionary and its margin would shrink with length. Isotonic regression (Zadrozny and Elkan, KDD
2002) on held-out labelled texts calibrates the margin to the probability of a good label.
"""

import json
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    col,
    collect_list,
    explode,
    median,
    struct,
    when,
)

from growthmill.functions.documents import evaluate_once
from growthmill.llm.frames import (
    bounded_sample,
    adaptive_join,
    limit_arrow_batches,
    ensure_parallelism,
)
from growthmill.llm.text import utf8
from growthmill.operators.joins import semi_join_keys
from growthmill.runtime import materialize, scratch_scope, register_module_by_value
from growthmill.sources import files

THRESHOLD = 0.3
SAMPLE_DOCUMENTS = 4000
SAMPLE_BLOCKS = 8000
BLOCK_BYTES = 512
DICTIONARY_BYTES = 512 << 10

_COMPRESSION_LEVEL = 5
# Very short texts compress with neither dictionary, so this offset biases them towards good.
_ALLOWANCE_BYTES = 4
# The trainer's segment and match lengths. Setting both skips its parameter search.
_TRAINER_PARAMS = {"k": 256, "d": 8}
_MODEL_FILE = "quality_model.json"

register_module_by_value(__name__)


def _split_blocks(text: bytes) -> list[bytes]:
    """Split the text into the fewest roughly equal blocks of at most ``BLOCK_BYTES``."""
    n_blocks = max(1, math.ceil(len(text) / BLOCK_BYTES))
    offsets = (len(text) * i // n_blocks for i in range(n_blocks + 1))
    return [text[start:end] for start, end in pairwise(offsets)]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, dict_data=zstd_dict, write_dict_id=False
    )


@dataclass(frozen=True)
class QualityModel:
    """Two compression dictionaries and a monotonic calibration curve from margin to score."""

    good_dictionary: bytes
    bad_dictionary: bytes
    curve: Sequence[tuple[float, float]] = ((0.0, 0.5),)

    def margins(self, texts: Iterable[bytes]) -> np.ndarray:
        """Return the per-byte saving of the good dictionary over the bad; 0 for an empty text."""
        good = _build_compressor(self.good_dictionary)
        bad = _build_compressor(self.bad_dictionary)

        def compute_margin(text: bytes) -> float:
            savings = (
                len(bad.compress(block)) - len(good.compress(block))
                for block in _split_blocks(text)
            )
            return (sum(savings) + _ALLOWANCE_BYTES) / len(text) if text else 0.0

        return np.fromiter(map(compute_margin, texts), float)

    def scores(self, texts: Iterable[bytes]) -> np.ndarray:
        """Return the probability that each text would be labelled good."""
        return np.interp(self.margins(texts), *zip(*self.curve))


def _train_dictionary(texts: DataFrame, sample_blocks: int) -> bytes:
    """Train a dictionary on a bounded sample of blocks from the ``text`` column.

    Falls back to the concatenated blocks if there are too few to train on.
    """

    @arrow_udf("array<binary>")
    def split_blocks_udf(values: pa.Array) -> pa.Array:
        return pa.array(map(_split_blocks, values.to_pylist()), pa.list_(pa.binary()))

    blocks = materialize(
        texts.select(explode(split_blocks_udf("text")).alias("block")).distinct()
    )
    sampled = bounded_sample(blocks, ["block"], sample_blocks, blocks.count())
    samples = [bytes(row.block) for row in sampled.collect() if row.block]
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, level=_COMPRESSION_LEVEL, **_TRAINER_PARAMS
        )
    except zstandard.ZstdError:
        if sum(map(len, samples)) > DICTIONARY_BYTES:
            raise
        return b"".join(samples)
    return dictionary.as_bytes()


def fit_isotonic_curve(
    points: Iterable[tuple[float, float, float]],
) -> list[tuple[float, float]]:
    """Fit an isotonic regression to ``(x, y, weight)`` points and return its breakpoints."""
    pools = []
    for x, y, weight in sorted(points, key=lambda point: (point[0], -point[1])):
        min_x, total = x, y * weight
        while pools and (
            pools[-1][1] == min_x or pools[-1][2] / pools[-1][3] >= total / weight
        ):
            min_x, _, prev_total, prev_weight = pools.pop()
            total, weight = total + prev_total, weight + prev_weight
        pools.append((min_x, x, total, weight))
    return [
        (x, total / weight)
        for *bounds, total, weight in pools
        for x in sorted(set(bounds))
    ]


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_blocks: int = SAMPLE_BLOCKS,
) -> QualityModel:
    """Fit a model on documents whose ``doc_id`` has ``quality`` 1 (good) or 0 (bad) in ``labels``.

    Up to ``sample_documents`` per class are sampled by id hash and weighted to represent the whole
    class. The sample is split in half by text hash, so duplicates land in the same fold. The
    training fold supplies up to ``sample_blocks`` blocks to each dictionary, and the other fold
    calibrates the score. A class that cannot be split, such as duplicates of one text, is used for
    both. A class with very little text uses all of it as its dictionary.

    Other labels, including nulls, and labels without a matching document are ignored. Labels and
    rows are deduplicated. With one class every score equals its label, and with none it is 0.5.
    """
    limit_arrow_batches(documents.sparkSession)
    with scratch_scope():
        valid_labels = (
            labels.filter(col("quality").isin(0, 1))
            .select("doc_id", "quality")
            .distinct()
        )
        matched_labels = materialize(semi_join_keys(valid_labels, documents, "doc_id"))
        class_counts = dict(matched_labels.groupBy("quality").count().collect())
        bad_labels, good_labels = (
            bounded_sample(
                matched_labels.filter(col("quality") == label),
                ["doc_id"],
                sample_documents,
                class_counts.get(label, 0),
            )
            for label in (0, 1)
        )
        texts = documents.select("doc_id", utf8("text").alias("text"))
        sample = materialize(
            adaptive_join(texts, bad_labels.unionByName(good_labels), "doc_id")
            .groupBy("doc_id", "quality")
            .agg(F.max("text").alias("text"))
        )
        is_calibration = _is_second_fold(sample)
        training = sample.filter(~is_calibration)
        model = QualityModel(
            _train_dictionary(training.filter(col("quality") == 1), sample_blocks),
            _train_dictionary(training.filter(col("quality") == 0), sample_blocks),
        )
        split_flags = sample.groupBy("quality").agg(bool_or(is_calibration)).collect()
        is_unsplit = col("quality").isin(
            [label for label, is_split in split_flags if not is_split]
        )
        return _calibrate_model(
            model, sample.filter(is_calibration | is_unsplit), class_counts
        )


def _is_second_fold(sample: DataFrame) -> Column:
    """Flag texts whose hash exceeds their class median, which halves even a very small class."""
    class_medians = dict(
        sample.groupBy("quality").agg(median(F.hash("text"))).collect()
    )
    median_hash = when(col("quality") == 1, class_medians.get(1, 0.0)).otherwise(
        class_medians.get(0, 0.0)
    )
    return F.hash("text") > median_hash


def _calibrate_model(
    model: QualityModel, calibration: DataFrame, class_counts: dict[int, int]
) -> QualityModel:
    @arrow_udf("double")
    def margin_udf(texts: pa.Array) -> pa.Array:
        return pa.array(model.margins(texts.to_pylist()), pa.float64())

    margins_by_class = (
        calibration.groupBy("quality").agg(collect_list(margin_udf("text"))).collect()
    )
    if len(margins_by_class) < 2:
        good_prior = (
            class_counts.get(1, 0) / sum(class_counts.values()) if class_counts else 0.5
        )
        return replace(model, curve=[(0.0, good_prior)])
    points = [
        (margin, float(label), class_counts[label] / len(margins))
        for label, margins in margins_by_class
        for margin in margins
    ]
    return replace(model, curve=fit_isotonic_curve(points))


def save_model(spark: SparkSession, model: QualityModel, folder: str) -> None:
    """Save the model as JSON. Fails if ``folder`` already contains a model."""
    good = model.good_dictionary.hex()
    bad = model.bad_dictionary.hex()
    text = json.dumps({"good": good, "bad": bad, "curve": model.curve})
    files.publish_text(spark, folder, _MODEL_FILE, text)


def load_model(spark: SparkSession, folder: str) -> QualityModel:
    """Load a saved model. It produces the same scores as the original."""
    payload = json.loads(files.read_text(spark, f"{folder}/{_MODEL_FILE}"))
    good = bytes.fromhex(payload["good"])
    bad = bytes.fromhex(payload["bad"])
    return QualityModel(good, bad, [tuple(point) for point in payload["curve"]])


def _score(model: QualityModel) -> Column:
    @arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts.to_pylist()), pa.float64())

    return score_udf(utf8("text"))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column between 0 and 1, computed from the full ``text`` and no other column.

    Null and empty texts are scored with a margin of 0.
    """
    limit_arrow_batches(documents.sparkSession)
    return ensure_parallelism(documents).withColumn("score", _score(model))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score at least ``threshold``, with all columns unchanged."""
    limit_arrow_batches(documents.sparkSession)
    score = evaluate_once(_score(model)).alias("score")
    scored = ensure_parallelism(documents).select(struct("*").alias("row"), score)
    return scored.filter(col("score") >= threshold).select("row.*")
