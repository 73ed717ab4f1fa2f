"""Binary sentiment classification of reviews using only their text."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.words import words
from tallyard.workspace import materialize_with_metrics

# Feature hashing keeps the model size independent of the vocabulary size.
N_FEATURES = 2**16


def tokenize_review() -> Column:
    """Tokenize a review's summary and body into a ``words`` column."""
    return words(F.concat_ws(" ", "summary", "review_text")).alias("words")


def score_reviews(reviews: DataFrame, held_out_days: int = 180) -> DataFrame:
    """Predict the ``probability`` that each review is ``favourable`` using logistic regression.

    Four and five stars are labelled positive, one and two negative. Reviews loaded in the last
    ``held_out_days`` are flagged ``held_out`` and excluded from training for use in evaluation.
    """
    score = F.col("score")
    age_days = F.datediff(reviews.agg(F.max("load_date")).scalar(), "load_date")
    samples = reviews.select(
        "review_id",
        F.when(score.isin(4, 5), True)
        .when(score.isin(1, 2), False)
        .alias("favourable"),
        (age_days < held_out_days).alias("held_out"),
        tokenize_review(),
    ).withColumn(
        "label", F.when(~F.col("held_out"), F.col("favourable").cast("double"))
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="present", numFeatures=N_FEATURES, binary=True
    )
    normalizer = Normalizer(inputCol="present", outputCol="features")
    vectors = normalizer.transform(hashing_tf.transform(samples)).drop(
        "words", "present"
    )
    samples, metrics = materialize_with_metrics(vectors, share=F.avg("label"))

    if metrics["share"] in (None, 0.0, 1.0):
        probability = F.lit(0.5 if metrics["share"] is None else metrics["share"])
    else:
        estimator = LogisticRegression(maxIter=20, regParam=1e-4, standardization=False)
        samples = estimator.fit(samples.dropna(subset="label")).transform(samples)
        probability = vector_to_array("probability")[1]
    return samples.select(
        "review_id", "favourable", "held_out", probability.alias("probability")
    )
