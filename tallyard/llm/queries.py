"""Corpus operators exposed as ``(spark, data_dir)`` queries with their production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.llm.boosting import Forest
from tallyard.llm.extraction import extract_pages, extract_main_text
from tallyard.llm.jaccard import find_near_duplicate_groups
from tallyard.llm.mixing import plan_mix, assign_round_robin_weights
from tallyard.llm.packing import pack_documents
from tallyard.llm.quality import fit_quality_model, quality_score
from tallyard.llm.repeats import bytes_outside_spans, find_repeats
from tallyard.llm.token_store import read_tokens, write_tokens
from tallyard.llm.tokens import Vocabulary
from tallyard.llm.url_filter import Rule, has_suspect_word, classify_urls
from tallyard.llm.vector_dedup import find_near_duplicate_vectors
from tallyard.llm.vector_search import quantize, top_inner_products
from tallyard.sources.tables import read_table, read_text_table
from tallyard.workspace import new_scratch_path, materialize_as_parquet

MIN_REPEAT_BYTES = 100
SEQUENCE_TOKENS = 2_048
MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_COPIES = 2
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's duplicate spans of 100 bytes or more, and hash the remaining bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_removed = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return find_repeats(docs, MIN_REPEAT_BYTES).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(bytes_outside_spans("text", "spans"), 256).alias("kept_sha256"),
    )


def load_packing_vocabulary() -> Vocabulary:
    return Vocabulary.load("word_bpe_49k.json", end_id=1)


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences and return the pieces with token ids and checksums."""
    pieces = pack_documents(docs, load_packing_vocabulary(), SEQUENCE_TOKENS)
    piece_columns = ["doc_tokens", "sequence_id", "offset", "copy", "ids"]
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), *piece_columns
    )


def balanced_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in 2,048-token training sequences."""
    docs = read_text_table(spark, data_dir, "documents", "doc_id", "text")
    return build_packed_pieces(docs).drop("copy", "ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_pages(
        read_text_table(spark, data_dir, "pages", "page_id", "url", "html")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by cosine similarity >= 0.95, and flag one per group to keep."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.95
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to its path template.

    The pages are unlabelled, so the templates are trained on weak labels: a page is unwanted if
    its main text has no prose or its URL contains a suspect word.
    """
    pages = read_text_table(spark, data_dir, "pages", "page_id", "url", "html")
    lacks_prose = F.when(F.col("html").isNotNull(), ~extract_main_text()["has_prose"])
    labelled = pages.select(
        "page_id", "url", (has_suspect_word() | lacks_prose).alias("unwanted")
    )
    return classify_urls(materialize_as_parquet(labelled), URL_RULES).drop(
        "url", "unwanted"
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to a compressed store and read them back."""
    path = new_scratch_path(spark, "tokens")
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=0)
    write_tokens(read_table(spark, data_dir, "documents"), path, vocabulary)
    checksum = F.crc32("ids").alias("ids_crc32")
    return read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", checksum, "n_bytes"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by quantized inner product."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=1_024)
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the quality model."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_quality_model(spark: SparkSession, data_dir: str) -> Forest:
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the held-out labels."""
    docs = read_text_table(spark, data_dir, "documents", "doc_id", "text")
    score = quality_score(train_quality_model(spark, data_dir)).alias("score")
    scored = docs.select("doc_id", is_held_out().alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the corpus size."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), MIX_SHARE, MAX_COPIES
    )


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by Jaccard similarity >= 0.9 over three-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), n_words=3, percent=90
    )
