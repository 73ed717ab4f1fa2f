"""Topic modelling of reviews with latent Dirichlet allocation (LDA).

The model is fitted by expectation maximization (Asuncion et al., "On smoothing and inference for
topic models", 2009), with a full pass over the reviews per iteration. Feature hashing keeps the
model size fixed without truncating the vocabulary.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.analytics.words import count_words
from tallyard.models.sentiment import tokenize_review
from tallyard.operators.ranking import top_k
from tallyard.operators.skew import join_lookup
from tallyard.settings import get_shuffle_partitions
from tallyard.workspace import Scratch, materialize_as_parquet

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Document frequency bounds. Rarer words cannot be learnt; more common ones do not separate topics.
MIN_REVIEWS = 3
MAX_REVIEW_SHARE = 0.1

# Dirichlet priors (pseudo-counts) for the topic-feature and review-topic distributions.
WORD_PRIOR = 0.01
TOPIC_PRIOR = 0.1

# Number of updates to a review's topic mixture while the topics are held fixed.
INFERENCE_STEPS = 8

# Penalty on a word's overall frequency when ranking a topic's top words (Sievert and
# Shirley, "LDAvis: a method for visualizing and interpreting topics", 2014).
COMMON_WORD_DISCOUNT = 0.6

# Reviews per inference batch, small enough for the arrays to stay in the CPU cache.
INFERENCE_BATCH_SIZE = 500

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class TopicModel:
    leading_words: list[list[str]]
    """The most distinctive words of each topic, in descending order of relevance."""

    mixes: DataFrame
    """The topic mixture (``mix``) of each ``review_id``: one weight per topic, summing to 1."""

    def per_review_and_topic(self) -> DataFrame:
        """Return a row per ``review_id`` and ``topic``, with ``weight`` and ``leading_words``."""
        word_lists = F.array(
            *(F.lit(words).cast("array<string>") for words in self.leading_words)
        )
        weights = self.mixes.select(
            "review_id", F.posexplode("mix").alias("topic", "weight")
        )
        return weights.withColumn("leading_words", word_lists[F.col("topic")])


def fit_topic_model(
    reviews: DataFrame,
    n_topics: int = 10,
    n_words: int = 10,
    n_features: int = 1 << 17,
    steps: int = 20,
    seed: int = 0,
) -> TopicModel:
    """Fit an LDA model on all reviews and infer each review's topic mixture.

    Reviews with no in-vocabulary words get a uniform mixture.
    """
    tokenized = reviews.select("review_id", tokenize_review())
    feature = F.pmod(F.xxhash64("word"), F.lit(n_features)).cast("int").alias("feature")
    with Scratch(reviews.sparkSession) as scratch:
        tokenized = scratch.store(tokenized)
        doc_freqs = count_words(
            tokenized.select(F.explode(F.array_distinct("words")).alias("word"))
        )
        vocab = doc_freqs.filter(
            F.col("n").between(MIN_REVIEWS, MAX_REVIEW_SHARE * tokenized.count())
        )
        vocab = scratch.store(vocab.select("word", "n", feature))
        tokens = tokenized.select("review_id", F.explode_outer("words").alias("word"))
        hashed = join_lookup(tokens, vocab, ["word"], "left")
        partitioned = hashed.repartition(
            get_shuffle_partitions(reviews.sparkSession), "review_id"
        )
        features = F.sort_array(F.collect_list("feature")).alias("features")
        corpus = materialize_as_parquet(partitioned.groupBy("review_id").agg(features))

        counts = np.random.default_rng(seed).gamma(2.0, size=(n_topics, n_features))
        for _ in range(0 if vocab.isEmpty() else steps):
            counts = _compute_expected_counts(corpus, _normalize_topic_counts(counts))
        top_words = _get_top_words(vocab, counts, n_words)
    return TopicModel(
        top_words, _infer_topic_mixtures(corpus, _normalize_topic_counts(counts))
    )


def _normalize_topic_counts(counts: np.ndarray) -> np.ndarray:
    """Convert counts to smoothed feature probabilities, one row per topic."""
    totals = counts.sum(axis=1, keepdims=True) + WORD_PRIOR * counts.any(axis=0).sum()
    return ((counts + WORD_PRIOR) / totals).astype(np.float32)


def _split_batches(batches: Batches) -> Batches:
    for batch in batches:
        for offset in range(0, len(batch), INFERENCE_BATCH_SIZE):
            yield batch.slice(offset, INFERENCE_BATCH_SIZE)


def _infer_topic_weights(
    docs: pa.Array, topics: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the topic weights per review and the topic posteriors per token."""
    lengths = docs.value_lengths().to_numpy()
    starts = (lengths.cumsum() - lengths)[lengths > 0]
    likelihoods = topics.take(docs.flatten().to_numpy(), axis=1)
    weights = np.full((len(topics), len(docs)), TOPIC_PRIOR, np.float32)
    for _ in range(INFERENCE_STEPS):
        posteriors = likelihoods * weights.repeat(lengths, axis=1)
        posteriors /= posteriors.sum(axis=0)
        weights[:, lengths > 0] = (
            np.add.reduceat(posteriors, starts, axis=1) + TOPIC_PRIOR
        )
    return weights / weights.sum(axis=0, dtype=float), posteriors


def _compute_expected_counts(corpus: DataFrame, topics: np.ndarray) -> np.ndarray:
    """Run one E-step and return the expected topic-feature counts over all reviews."""

    def accumulate_counts(batches: Batches) -> Batches:
        counts = np.zeros(topics.shape)
        for batch in _split_batches(batches):
            features = batch["features"].flatten().to_numpy()
            for topic_counts, posteriors in zip(
                counts, _infer_topic_weights(batch["features"], topics)[1].astype(float)
            ):
                np.add.at(topic_counts, features, posteriors)
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": flat_indices, "n": counts.flat[flat_indices]})

    partial_counts = corpus.select("features").mapInArrow(
        accumulate_counts, "cell long, n double"
    )
    flat_indices, totals = partial_counts.groupBy("cell").sum("n").toArrow().columns
    counts = np.zeros(topics.shape)
    counts.flat[flat_indices.to_numpy()] = totals.to_numpy()
    return counts


def _infer_topic_mixtures(corpus: DataFrame, topics: np.ndarray) -> DataFrame:
    def infer(batches: Batches) -> Batches:
        for batch in _split_batches(batches):
            mixtures = _infer_topic_weights(batch["features"], topics)[0].T.tolist()
            yield pa.record_batch({"review_id": batch["review_id"], "mix": mixtures})

    return corpus.mapInArrow(
        infer, f"review_id {dict(corpus.dtypes)['review_id']}, mix array<double>"
    )


def _get_top_words(
    vocab: DataFrame, counts: np.ndarray, n_words: int
) -> list[list[str]]:
    """Return the ``n_words`` most relevant words for each topic.

    A word takes the topic distribution of its hashed feature, weighted by its own discounted
    document frequency ``n``.
    """
    topic_probs = ((counts + WORD_PRIOR) / (counts + WORD_PRIOR).sum(axis=0)).astype(
        np.float32
    )

    @F.arrow_udf("array<double>")
    def get_topic_probs(features: pa.Array) -> pa.Array:
        return pa.array(topic_probs[:, features.to_numpy()].T.tolist())

    word_topics = vocab.select(
        "*", F.posexplode(get_topic_probs("feature")).alias("topic", "share")
    )
    relevance = F.col("share") * F.pow("n", 1 - COMMON_WORD_DISCOUNT)
    rows = sorted(
        top_k(word_topics, [relevance.desc(), "word"], n_words, ["topic"]).collect()
    )
    return [
        [row["word"] for row in rows if row["topic"] == topic]
        for topic in range(len(counts))
    ]
