"""Store a tokenized corpus in compressed shard files with random access to individual documents.

    data/      shard files (see `shard_file`); document ids ascend in file name order
    catalog/   Parquet: the file and frame of each document
    shards/    Parquet, written last: the token count and starting token offset of each file

Each task attempt writes uniquely named files, and only attempts that Spark commits are recorded in the catalog.
A failed or retried task can therefore leave an orphan file behind, but never an incorrect catalog entry.
"""

import struct
import uuid
from collections.abc import Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.chunks import (
    TextChunker,
    build_tokenizer,
    read_tokenizer_definition,
    map_with_cache,
    split_batches,
)
from eventlens.llm.columns import doc_id, text_or_empty
from eventlens.llm.shard_file import ShardReader, ShardWriter
from eventlens.storage.files import Location

_CATALOG_SCHEMA = "doc_id long, file string, frame long, n_tokens long"
_SHARDS_SCHEMA = "file string, n_documents long, n_tokens long, start long"
_WRITE_BUFFER_BYTES = 2**20

EncodedDocuments = Iterator[tuple[int | None, bytes]]


def write_token_store(
    documents: DataFrame,
    path: str,
    *,
    end_id: int,
    tokenizer_path: str | None = None,
    shard_documents: int = 200_000,
    level: int = 3,
) -> None:
    """Tokenize each text without truncation, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    ``path`` must be a new directory that executors can access through ``pyarrow.fs``. Token ids use two bytes if they
    fit, otherwise four. Null text is treated as empty and stored as just ``end_id``. Null-id rows sort first.
    Rows with the same id are all stored, ordered by text hash. Empty input produces an empty store.
    """
    spark = documents.sparkSession
    store_dir = Location(spark, path)
    if store_dir.names():
        raise FileExistsError(f"{path} is not empty")
    if not 0 <= end_id < 2**32 or shard_documents < 1:
        raise ValueError(
            "end_id must fit 32 unsigned bits, and shard_documents must be at least 1"
        )
    definition = read_tokenizer_definition(tokenizer_path)
    data_uri = (store_dir / "data").uri()
    id_bytes = (
        2
        if max(end_id, *build_tokenizer(definition).get_vocab().values()) < 2**16
        else 4
    )
    chunker = TextChunker(definition)
    # The broadcast is only vocabulary-sized. Each Python worker reuses its copy, including the cache, across tasks.
    broadcast_state = spark.sparkContext.broadcast((definition, {}))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _encode(batches, chunker, *broadcast_state.value, id_bytes, end_id)
        for shard_index, first_doc in zip(count(), encoded):
            file_name = f"part-{TaskContext.get().partitionId():07}-{shard_index:05}-{uuid.uuid4().hex}.zst"
            yield _write_shard(
                chain([first_doc], islice(encoded, shard_documents - 1)),
                data_uri,
                file_name,
                id_bytes,
                level,
            )

    sort_keys = F.col("doc_id"), F.xxhash64("text")
    texts = documents.select(doc_id(), text_or_empty().alias("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_texts.mapInArrow(write_partition, _CATALOG_SCHEMA).write.parquet(
        f"{store_dir.path}/catalog"
    )

    aggregations = F.count("*").alias("n_documents"), F.sum("n_tokens").alias(
        "n_tokens"
    )
    shards = _read_catalog(spark, store_dir.path).groupBy("file").agg(*aggregations)
    start = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    shards.withColumn("start", start).write.parquet(f"{store_dir.path}/shards")


def read_token_store(
    spark: SparkSession, path: str, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids`` for the stored documents.

    ``token_ids`` holds little-endian unsigned 32-bit integers. If ``requested_ids`` is given, only the frames for its
    ``doc_id`` values are fetched and decompressed; unknown and null ids are ignored. A corrupt frame fails the read.
    """
    store_dir = Location(spark, path)
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{store_dir.path}/shards")
    data_uri = (store_dir / "data").uri()
    if requested_ids is None:
        requests = shards.withColumn("frames", F.lit(None).cast("array<long>"))
    else:
        catalog_entries = _read_catalog(spark, store_dir.path).join(
            requested_ids.select(doc_id()), "doc_id", "left_semi"
        )
        frames = catalog_entries.groupBy("file").agg(
            F.sort_array(F.collect_list("frame")).alias("frames")
        )
        requests = shards.join(frames, "file")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                yield from _read_shard(data_uri, **request)

    repartitioned = requests.select("file", "start", "frames").repartition(
        max(shards.count(), 1)
    )
    return repartitioned.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def _read_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_CATALOG_SCHEMA).parquet(f"{path}/catalog")


def _encode(
    batches: Iterator[pa.RecordBatch],
    chunker: TextChunker,
    definition: str,
    cache: dict,
    id_bytes: int,
    end_id: int,
) -> EncodedDocuments:
    tokenizer = build_tokenizer(definition)
    format_char = "H" if id_bytes == 2 else "I"
    end_token = struct.pack(f"<{format_char}", end_id)

    def encode_chunk(chunk: str) -> bytes:
        ids = tokenizer.encode(chunk, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}{format_char}", *ids)

    for batch in split_batches(batches):
        chunks = chunker.cut(batch["text"])
        encoded_chunks = pa.array(
            map_with_cache(chunks.distinct, cache, encode_chunk), pa.large_binary()
        ).take(chunks.order)
        _, chunk_offsets, content = encoded_chunks.buffers()
        doc_offsets = np.frombuffer(chunk_offsets, np.int64)[chunks.bounds].tolist()
        data = content.to_pybytes()
        for document_id, start, end in zip(
            batch["doc_id"].to_pylist(), doc_offsets, doc_offsets[1:]
        ):
            yield document_id, data[start:end] + end_token


def _write_shard(
    encoded: EncodedDocuments, data_uri: str, file_name: str, id_bytes: int, level: int
) -> pa.RecordBatch:
    """Write one shard file and return its catalog entries."""
    filesystem, data_dir = FileSystem.from_uri(data_uri)
    filesystem.create_dir(data_dir)
    doc_ids, token_counts = [], []
    with filesystem.open_output_stream(
        f"{data_dir}/{file_name}", compression=None, buffer_size=_WRITE_BUFFER_BYTES
    ) as sink:
        writer = ShardWriter(sink, id_bytes, level)
        for document_id, token_ids in encoded:
            writer.add(document_id, token_ids)
            doc_ids.append(document_id)
            token_counts.append(len(token_ids) // id_bytes)
        writer.finish()
    locations = {
        "file": pa.repeat(file_name, len(token_counts)),
        "frame": np.arange(len(token_counts)),
    }
    return pa.record_batch(
        {"doc_id": pa.array(doc_ids, pa.int64()), **locations, "n_tokens": token_counts}
    )


def _read_shard(
    data_uri: str, file: str, start: int, frames: list[int] | None
) -> Iterator[pa.RecordBatch]:
    filesystem, data_dir = FileSystem.from_uri(data_uri)
    with filesystem.open_input_file(f"{data_dir}/{file}") as source:
        reader = ShardReader(source)
        for frame_range, documents in reader.read(
            range(len(reader.doc_ids)) if frames is None else frames
        ):
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        reader.doc_ids[frame_range.start : frame_range.stop], pa.int64()
                    ),
                    "start": start
                    + reader.starts[frame_range.start : frame_range.stop],
                    "n_tokens": [len(ids) for ids in documents],
                    "token_ids": [ids.astype("<u4").tobytes() for ids in documents],
                }
            )
