"""Read and write token ids as Simple-8b shard files on the executors.

The output directory contains shards whose names sort in document order, plus a Parquet ``manifest``
that is written last and lists each shard's global token offset. Shard layout (little-endian)::

    magic                    8 bytes
    lengths                  5 x int64, the element count of each section below
    doc_ids                  int64 per document; null ids sort last and are not stored
    document offsets         int64 x (documents + 1): token offsets
    block offsets            3 x int64 x (blocks + 1): id, word and escape offsets
    words                    uint64, see ``simple8b``
    escapes                  uint32
"""

from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from kickabout.llm.simple8b import EncodedIds, concatenate, decode, encode
from kickabout.llm.tokens import (
    END_ID,
    DocumentEncoder,
    as_binary,
    chunk_ranges_by_size,
    select_texts,
)
from kickabout.operators.ordering import RUNNING_BUCKET_WIDTH, add_running_aggregate
from kickabout.sources.files import Location
from kickabout.sources.scratch import drop_materialized, materialize

MAGIC = b"S8BIDS01"

# Flush a shard once it reaches this many ids (about 64 MB) to bound task memory.
IDS_PER_SHARD = 1 << 25

_SECTION_TYPES = ("<i8", "<i8", "<i8", "<u8", "<u4")
_IDS_PER_DECODE_BATCH = 1 << 20


class Shard(NamedTuple):
    """Ordered documents, stored as non-null doc ids, token counts and encoded tokens."""

    doc_ids: np.ndarray
    sizes: np.ndarray
    coded: EncodedIds

    def write_to(self, stream: pa.NativeFile) -> None:
        words, escapes, blocks = self.coded
        sections = (
            self.doc_ids,
            np.append(0, self.sizes.cumsum()),
            blocks.ravel(),
            words,
            escapes,
        )
        stream.write(MAGIC)
        stream.write(np.array([len(section) for section in sections], "<i8"))
        for section, dtype in zip(sections, _SECTION_TYPES):
            stream.write(section.astype(dtype, copy=False))

    @classmethod
    def read_from(cls, stream: pa.NativeFile) -> "Shard":
        def read_section(length: int, dtype: str) -> np.ndarray:
            return np.frombuffer(
                stream.read(length * np.dtype(dtype).itemsize), dtype, length
            )

        if stream.read(len(MAGIC)) != MAGIC:
            raise ValueError("not a Simple-8b shard")
        lengths = read_section(len(_SECTION_TYPES), "<i8").tolist()
        doc_ids, offsets, blocks, words, escapes = map(
            read_section, lengths, _SECTION_TYPES
        )
        return cls(
            doc_ids, np.diff(offsets), EncodedIds(words, escapes, blocks.reshape(-1, 3))
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = END_ID,
    shard_ids: int = IDS_PER_SHARD,
) -> None:
    """Tokenize (doc_id, text) rows, append ``end_id`` to each, and write them in doc_id order.

    Documents are range-partitioned and sorted, and each task writes its own shards. Each shard is
    written to a temporary file and renamed when complete, and task retries are idempotent. Null ids
    sort last, ties are broken by text hash, and an empty text produces only ``end_id``.
    Raises ``FileExistsError`` if ``folder`` is not empty.
    """
    spark = docs.sparkSession
    location = Location(spark, folder)
    if location.exists() and location.children():
        raise FileExistsError(f"{location} is not empty")
    location.make_folder()
    folder, encoder = str(location), DocumentEncoder(spark, tokenizer_file, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id, (fs, path) = TaskContext.get().partitionId(), _resolve_filesystem(
            folder
        )
        chunks = (
            Shard(doc_ids.drop_null().to_numpy(), np.diff(offsets), encode(ids))
            for doc_ids, ids, offsets in encoder.encode(batches)
        )
        for index, shard in enumerate(_build_shards(chunks, shard_ids)):
            name = f"shard-{partition_id:07d}-{index:05d}.s8b"
            tmp_path = f"{path}/.{uuid4().hex}.draft"
            with fs.open_output_stream(tmp_path) as stream:
                shard.write_to(stream)
            fs.move(tmp_path, f"{path}/{name}")
            entry = {"order": partition_id * RUNNING_BUCKET_WIDTH + index, "file": name}
            yield pa.RecordBatch.from_pylist(
                [
                    entry
                    | {
                        "n_documents": len(shard.sizes),
                        "n_tokens": int(shard.sizes.sum()),
                    }
                ]
            )

    sorted_docs = select_texts(docs).orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
    entry_schema = "order bigint, file string, n_documents bigint, n_tokens bigint"
    shards = materialize(sorted_docs.mapInArrow(write_partition, entry_schema))
    manifest = add_running_aggregate(
        shards, [], "order", col("n_tokens"), F.sum, "end"
    ).select(
        "file", (col("end") - col("n_tokens")).alias("start"), "n_tokens", "n_documents"
    )
    manifest.write.parquet(f"{folder}/manifest")
    drop_materialized(shards)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return (doc_id, start, ids) per document, where ``start`` is its global token offset."""
    folder = str(Location(spark, folder))

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(folder)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_stream(f"{path}/{entry['file']}") as stream:
                shard = Shard.read_from(stream)
            yield from _decode_documents(shard, entry["start"])

    manifest = spark.read.parquet(f"{folder}/manifest")
    shards = manifest.repartition(max(manifest.count(), 1))
    return shards.mapInArrow(read_shards, "doc_id bigint, start bigint, ids binary")


def _build_shards(chunks: Iterator[Shard], shard_ids: int) -> Iterator[Shard]:
    def merge(parts: list[Shard]) -> Shard:
        doc_ids, sizes, encoded = zip(*parts)
        return Shard(
            np.concatenate(doc_ids), np.concatenate(sizes), concatenate(encoded)
        )

    pending = []
    for chunk in chunks:
        pending.append(chunk)
        if sum(part.sizes.sum() for part in pending) >= shard_ids:
            yield merge(pending)
            pending = []
    if pending:
        yield merge(pending)


def _decode_documents(shard: Shard, shard_offset: int) -> Iterator[pa.RecordBatch]:
    offsets = np.append(0, shard.sizes.cumsum())
    null_ids = pa.nulls(len(shard.sizes) - len(shard.doc_ids), pa.int64())
    doc_ids = pa.concat_arrays([pa.array(shard.doc_ids), null_ids])
    for start, stop in chunk_ranges_by_size(shard.sizes, _IDS_PER_DECODE_BATCH):
        bounds = offsets[start : stop + 1]
        ids = as_binary(decode(shard.coded, bounds[0], bounds[-1]), bounds - bounds[0])
        columns = {
            "doc_id": doc_ids[start:stop],
            "start": shard_offset + bounds[:-1],
            "ids": ids,
        }
        yield pa.record_batch(columns)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow filesystem and path, mapping ``s3a`` to ``s3``."""
    scheme, _, rest = folder.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
