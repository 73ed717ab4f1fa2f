"""Document quality classifier using boosted trees over text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.arrays import Ragged
from tallyard.llm.batches import iter_chunk_slices
from tallyard.llm.boosting import BoostingParams, Forest
from tallyard.llm.text_statistics import compute_text_statistics
from tallyard.workspace import materialize


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a model to predict ``labels.quality`` (0 or 1, keyed by ``doc_id``) from text alone.

    Training uses at most ``max_rows`` labelled documents, sampled by a hash of their ids. Null
    labels and labels with no matching document are ignored, and multiple labels for a document are
    averaged. Rows are deduplicated by ``doc_id``. With no labels, every score is 0.5.
    """
    valid_labels = labels.filter(F.col("quality").isNotNull()).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.avg(F.col("quality").cast("double")).alias("label")
    )
    sample = _sample_training_rows(materialize(valid_labels), max_rows)

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(_build_feature_matrix(texts).tolist(), pa.list_(pa.float64()))

    examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    examples = examples.withColumn(
        "row", extract_features(F.col("text").cast("binary"))
    )
    table = examples.groupBy("doc_id", "label").agg(F.min("row").alias("row")).toArrow()
    table = table.sort_by("doc_id")
    n_features = _build_feature_matrix(pa.array([""])).shape[1]
    features = Ragged.of_lists(table["row"].combine_chunks()).padded(n_features)
    return boosting.fit(features, table["label"].to_numpy())


def quality_score(model: Forest, text_column: str = "text") -> Column:
    """Return the probability that the full text is labelled good. Null is scored as empty text.

    This is a column expression, so it preserves all rows and columns and needs no shuffle.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(_build_feature_matrix(texts)))

    return score(F.col(text_column).cast("binary"))


def filter_by_quality(
    docs: DataFrame, model: Forest, min_score: float = 0.3
) -> DataFrame:
    """Keep the rows whose text scores at least ``min_score``, leaving the columns unchanged."""
    return docs.filter(quality_score(model) >= min_score)


def _sample_training_rows(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample rows by id hash, filtering first so that no task sorts far more than ``max_rows``."""
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(labels.count(), 1)))
    return (
        labels.filter(hash_bucket < max_rows)
        .orderBy(hash_bucket, "doc_id")
        .limit(max_rows)
    )


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    chunk_stats = [
        compute_text_statistics(Ragged.of_bytes(texts[chunk]))
        for chunk in iter_chunk_slices(texts)
    ]
    return np.vstack([np.column_stack(list(stats.values())) for stats in chunk_stats])
