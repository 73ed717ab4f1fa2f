"""Compressed storage for token ids, with random access by document.

Each document is stored as a separate Zstandard frame. Short frames compress poorly on their own,
so all frames share a dictionary trained on the token ids of sampled documents. Directory layout:

``dictionary.bin``
    The shared compression dictionary.
``frames/<shard>.bin``
    ``MAGIC``, the SHA-256 of the dictionary, and then the frames in ascending ``doc_id`` order.
``index/``
    Parquet: maps each ``doc_id`` to its frame's ``shard``, ``offset`` and ``n_bytes``.
``shards/``
    Parquet: each shard's global token offset (the token count of all preceding shards).
``format.json``
    The token id dtype, the end-of-document id and the dictionary hash. Written last.

Tasks read and write frames through ``pyarrow.fs``, on a shared disk, HDFS, S3 or GCS.
"""

import hashlib
import json
import uuid
from itertools import chain, groupby
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.filesystem import Location
from tallyard.llm.arrays import Ragged
from tallyard.llm.batches import Batches, rebatch_by_size
from tallyard.llm.inputs import deduplicate_by_id
from tallyard.llm.tokens import ENCODE_CHUNK_BYTES, Encoder, Vocabulary
from tallyard.operators.skew import join_lookup
from tallyard.settings import get_task_slots

MAGIC = b"TALLYID1"
INDEX_SCHEMA = "doc_id long, shard int, offset long, n_bytes long, start_in_shard long, n_tokens long"
SHARD_SCHEMA = "shard int, shard_start long"

# Maximum size of documents sampled for dictionary training; larger ones gain little from it.
SHORT_DOC_BYTES = 1 << 14

# Approximate number of tokens per batch yielded by a read task.
READ_BATCH_TOKENS = 1 << 20


def write_tokens(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    sample_docs: int = 1_000,
    dictionary_bytes: int = 1 << 16,
    shard_bytes: int = 48 << 20,
    level: int = 3,
) -> None:
    """Tokenize each document in full and write a store to ``path``, which must not exist yet.

    The dictionary is trained on at most ``sample_docs`` short documents. If there are too few to
    train on, their raw token ids are used instead. Each shard covers about ``shard_bytes`` of text.

    Null or empty text encodes to just the end-of-document id, and empty input produces an empty
    store. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``,
    keeping the minimum text. Other columns are ignored.
    """
    spark = docs.sparkSession
    store_dir = Location(spark, path)
    if store_dir.exists():
        raise FileExistsError(path)
    path = store_dir.qualified()
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    texts = deduplicate_by_id(texts, "doc_id", "text")
    is_short = F.length("text") <= SHORT_DOC_BYTES
    n_short, n_bytes = texts.agg(F.count_if(is_short), F.sum(F.length("text"))).first()

    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(n_short, 1)))
    sample = (
        texts.filter(is_short & (bucket < sample_docs))
        .orderBy(bucket, "doc_id")
        .limit(sample_docs)
    )
    sample_ids = Encoder(vocabulary).encode(Ragged.of_bytes(sample.toArrow()["text"]))
    dictionary = _train_dictionary(
        [ids.tobytes() for ids in sample_ids], dictionary_bytes
    )
    filesystem, root = _resolve_file_system(path)
    filesystem.create_dir(f"{root}/frames")
    with filesystem.open_output_stream(f"{root}/dictionary.bin") as file:
        file.write(dictionary)

    n_shards = max(get_task_slots(spark), ceil((n_bytes or 0) / shard_bytes))
    sorted_texts = texts.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    index = sorted_texts.withColumn("shard", F.spark_partition_id()).mapInArrow(
        lambda batches: _write_shard(batches, path, vocabulary, dictionary, level),
        INDEX_SCHEMA,
    )
    index.write.parquet(f"{path}/index")

    shard_tokens = F.sum("n_tokens")
    shard_start = (
        F.sum(shard_tokens).over(Window.orderBy("shard")) - shard_tokens
    ).alias("shard_start")
    shards = (
        spark.read.schema(INDEX_SCHEMA)
        .parquet(f"{path}/index")
        .groupBy("shard")
        .agg(shard_start)
    )
    shards.write.parquet(f"{path}/shards")
    metadata = {
        "id_type": vocabulary.id_type,
        "end_id": vocabulary.end_id,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
    }
    (store_dir / "format.json").create_text(json.dumps(metadata, indent=2))


def read_tokens(
    spark: SparkSession, path: str, where: Column | str = "true"
) -> DataFrame:
    """Read documents from a store, fetching only those whose ``doc_id`` satisfies ``where``.

    Each row has the global token offset ``start``, ``n_tokens``, the compressed size ``n_bytes``,
    and ``ids`` as little-endian unsigned 32-bit integers. Fails if a frame is corrupt or the
    dictionary does not match the frames.
    """
    store_dir = Location(spark, path)
    path = store_dir.qualified()
    metadata = json.loads((store_dir / "format.json").read_text())
    filesystem, root = _resolve_file_system(path)
    with filesystem.open_input_stream(f"{root}/dictionary.bin") as file:
        dictionary = file.read()
    if hashlib.sha256(dictionary).hexdigest() != metadata["dictionary_sha256"]:
        raise ValueError(f"{path} was written with another dictionary")

    shards = spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards")
    filtered_index = (
        spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index").filter(where)
    )
    # Repartition by shard: the index is far smaller than the data, so it has too few input splits.
    entries = join_lookup(filtered_index, shards, ["shard"]).repartitionById(
        max(shards.count(), 1), "shard"
    )
    entries = entries.withColumn(
        "start", F.col("shard_start") + F.col("start_in_shard")
    )
    return entries.sortWithinPartitions("doc_id").mapInArrow(
        lambda batches: _read_frames(batches, path, metadata["id_type"], dictionary),
        "doc_id long, start long, n_tokens long, n_bytes long, ids binary",
    )


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=6).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def _resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _build_header(dictionary: bytes) -> bytes:
    return MAGIC + hashlib.sha256(dictionary).digest()


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/frames/{shard:08d}.bin"


def _write_shard(
    batches: Batches, path: str, vocabulary: Vocabulary, dictionary: bytes, level: int
) -> Batches:
    """Write one partition's frames to a shard file and yield their index entries.

    Output goes to a temporary file that is renamed once complete. Retries are idempotent, since
    every task attempt writes the same bytes.
    """
    chunks = rebatch_by_size(batches, "text", ENCODE_CHUNK_BYTES)
    if (first_chunk := next(chunks, None)) is None:
        return
    encoder = Encoder(vocabulary)
    compressor = zstandard.ZstdCompressor(
        level,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    filesystem, root = _resolve_file_system(path)
    temp_path = f"{root}/frames/_{uuid.uuid4().hex}"
    n_tokens = 0
    with filesystem.open_output_stream(temp_path) as file:
        byte_offset = file.write(_build_header(dictionary))
        for batch in chain([first_chunk], chunks):
            ids = encoder.encode(Ragged.of_bytes(batch["text"]))
            frames = Ragged.of_bytes(
                pa.array([compressor.compress(row.tobytes()) for row in ids])
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "offset": byte_offset + frames.starts,
                    "n_bytes": frames.lengths,
                    "start_in_shard": n_tokens + ids.starts,
                    "n_tokens": ids.lengths,
                }
            )
            byte_offset += file.write(frames.values)
            n_tokens += len(ids.values)
    filesystem.move(temp_path, _shard_path(root, first_chunk["shard"][0].as_py()))


def _read_frames(
    batches: Batches, path: str, id_type: str, dictionary: bytes
) -> Batches:
    filesystem, root = _resolve_file_system(path)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    header = _build_header(dictionary)

    def read_document(file: pa.NativeFile, entry: dict) -> dict:
        frame = file.read_at(entry["n_bytes"], entry["offset"])
        ids = np.frombuffer(decompressor.decompress(frame), id_type).astype("<u4")
        index_fields = {"doc_id": entry["doc_id"], "start": entry["start"]}
        return index_fields | {
            "n_tokens": len(ids),
            "n_bytes": len(frame),
            "ids": ids.tobytes(),
        }

    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for shard, shard_entries in groupby(entries, lambda entry: entry["shard"]):
        with filesystem.open_input_file(_shard_path(root, shard)) as file:
            if file.read(len(header)) != header:
                raise ValueError(
                    f"shard {shard} of {path} was written with another dictionary"
                )
            for _, chunk in groupby(
                shard_entries, lambda entry: entry["start"] // READ_BATCH_TOKENS
            ):
                yield pa.RecordBatch.from_pylist(
                    [read_document(file, entry) for entry in chunk]
                )
