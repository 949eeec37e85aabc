"""Pack documents into training sequences with bounded-space online best-fit bin packing.

Following Csirik and Johnson (2001), each piece goes into the open sequence where it leaves the
least free space. If it fits in none, the fullest sequence is closed and a new one is opened.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    lit,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from kickabout.llm.corpus import indices
from kickabout.llm.tokens import END_ID, ID_TYPE, id_count, tokenize

MAX_SEQUENCE_LENGTH = 4096
MAX_OPEN_SEQUENCES = 1024

# Batches (waves) per packer (lane). Each batch has roughly one document per open sequence.
WAVES_PER_LANE = 8

_LANE_SHIFT = 32


class OpenSequences:
    """Best-fit packer that tracks at most ``limit`` open sequences.

    Bit n of ``_free_bits`` is set when some open sequence has exactly n free token slots.
    """

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._free_bits = 0
        self._by_free = defaultdict(list)
        self._open = self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return (sequence index, offset within the sequence)."""
        if fit_mask := self._free_bits >> length:
            free_slots = length + _lowest_bit(fit_mask)
            sequence_index = self._remove(free_slots)
        else:
            if self._open == self._limit and length < self._capacity:
                self._remove(_lowest_bit(self._free_bits))
            free_slots = self._capacity
            sequence_index = self._opened
            self._opened += 1
        if free_slots > length:
            self._by_free[free_slots - length].append(sequence_index)
            self._free_bits |= 1 << free_slots - length
            self._open += 1
        return sequence_index, self._capacity - free_slots

    def _remove(self, free_slots: int) -> int:
        sequence_index = self._by_free[free_slots].pop()
        if not self._by_free[free_slots]:
            self._free_bits ^= 1 << free_slots
        self._open -= 1
        return sequence_index


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    open_sequences: int = MAX_OPEN_SEQUENCES,
    end_id: int = END_ID,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize rows of (doc_id, text) and pack them into sequences of at most ``capacity`` tokens.

    Returns (doc_id, piece, start, length, ids_crc32, sequence_id, offset) per piece, followed by
    its token ``ids``. If ``with_ids`` is false, the ids are omitted and never shuffled. Only
    documents longer than ``capacity`` are split. An empty text is encoded as just ``end_id``, and
    duplicate rows are packed once per occurrence.

    Pieces are hash-partitioned into lanes that are packed independently, so the result depends only
    on the input rows. Each lane is processed in batches (waves) sorted by descending length, so a
    batch's short pieces can fill the gaps left by its long ones while those sequences are still open.
    """
    if capacity < 1 or open_sequences < 1:
        raise ValueError("capacity and open_sequences must be positive")
    pieces = split_into_pieces(tokenize(docs, tokenizer_file, end_id), capacity)
    output_cols = [
        *pieces.drop("ids").columns,
        "sequence_id",
        "offset",
        *["ids"] * with_ids,
    ]
    num_waves = max(ceil(docs.count() / open_sequences), 1)
    wave = pmod(xxhash64("doc_id", "piece", "ids_crc32"), lit(num_waves))
    sorted_pieces = (
        (pieces if with_ids else pieces.drop("ids"))
        .withColumns({"lane": wave % ceil(num_waves / WAVES_PER_LANE), "wave": wave})
        .repartition("lane")
        .sortWithinPartitions(
            "lane", "wave", desc("length"), "doc_id", "piece", "ids_crc32"
        )
    )
    schema = (
        StructType([*sorted_pieces.schema])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    pack_partition = partial(_pack_lanes, capacity=capacity, limit=open_sequences)
    return sorted_pieces.mapInArrow(pack_partition, schema).select(*output_cols)


def split_into_pieces(tokens: DataFrame, capacity: int) -> DataFrame:
    """Split (doc_id, ids) into pieces of ``capacity`` tokens; a document's last may be shorter."""
    piece_bytes = capacity * ID_TYPE.itemsize

    def slice_piece(piece_index: Column) -> Column:
        return substring("ids", piece_index * piece_bytes + 1, lit(piece_bytes))

    piece_indices = indices(F.ceil(octet_length("ids") / piece_bytes).cast("int"))
    exploded_pieces = posexplode(transform(piece_indices, slice_piece)).alias(
        "piece", "ids"
    )
    pieces = tokens.select("doc_id", exploded_pieces)
    return pieces.select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        id_count(col("ids")).alias("length"),
        crc32("ids").alias("ids_crc32"),
        "ids",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into (sequence_id, ids, doc_ids, offsets), one row per sequence."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    sequences = pieces.groupBy("sequence_id").agg(parts)
    return sequences.select("sequence_id", ids, "parts.doc_id", "parts.offset").toDF(
        "sequence_id", "ids", "doc_ids", "offsets"
    )


def _pack_lanes(
    batches: Iterator[pa.RecordBatch], capacity: int, limit: int
) -> Iterator[pa.RecordBatch]:
    current_lane = packer = None
    for batch in batches:
        sequence_ids, offsets = [], []
        for lane, length in zip(batch["lane"].to_pylist(), batch["length"].to_pylist()):
            if lane != current_lane:
                current_lane = lane
                packer = OpenSequences(capacity, limit)
            sequence_index, offset = packer.place(length)
            sequence_ids.append(lane << _LANE_SHIFT | sequence_index)
            offsets.append(offset)
        batch = batch.append_column("sequence_id", pa.array(sequence_ids, pa.int64()))
        yield batch.append_column("offset", pa.array(offsets, pa.int64()))


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
