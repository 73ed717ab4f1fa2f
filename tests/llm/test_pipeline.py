"""End-to-end pipeline tests on sample documents with injected test cases."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tallyard.workspace import materialize_as_parquet
from tests.building import create_df
from tests.llm.corpora import replace_random_words


def test_each_stage_processes_previous_stage_output(spark, small_tables):
    docs_df = spark.read.parquet(f"{small_tables}/documents.parquet")
    high_quality_df = spark.read.parquet(f"{small_tables}/labels.parquet").filter(
        "quality = 1"
    )
    sample_df = (
        docs_df.join(high_quality_df, "doc_id")
        .filter("n_chars BETWEEN 2000 AND 5000")
        .orderBy("doc_id")
    )
    first, second = (row.text for row in sample_df.take(2))
    passage = first[500:1_100]
    unique_text = " ".join(reversed(second.split(" ")))
    # Synthetic cases: low-quality text, exact duplicate, near duplicate, new text with a repeated passage.
    injected_texts = [
        first.replace(" ", "### "),
        first,
        replace_random_words(first, 1, 2),
        f"{unique_text} {passage}",
    ]
    rows = [
        (900 + n, text, "en", "planted", len(text))
        for n, text in enumerate(injected_texts)
    ]
    docs_df = docs_df.union(
        create_df(spark, docs_df.schema.toDDL(), [*rows, (999, None, None, None, None)])
    )

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs_df = materialize_as_parquet(stage(spark, docs_df, small_tables))
        stage_outputs.append(docs_df.collect())
    *cleaning_outputs, mixed, pieces = stage_outputs
    filtered, deduplicated, without_repeats = (
        {row.doc_id: row.text for row in rows} for rows in cleaning_outputs
    )

    assert filtered.keys() & range(900, 904) == {901, 902, 903}
    assert (
        deduplicated.keys() & range(900, 904) == {903}
        and deduplicated.items() <= filtered.items()
    )
    assert (
        without_repeats.keys() == deduplicated.keys()
        and without_repeats[903].strip() == unique_text.strip()
    )
    assert {(row.doc_id, row.text) for row in mixed} <= without_repeats.items()
    copy_counts = Counter(row.doc_id for row in mixed)
    assert set(copy_counts.values()) == {1, 2}
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == copy_counts


def test_pipeline_handles_empty_tables(spark, small_tables, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(f"{small_tables}/{name}")[:0], tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
