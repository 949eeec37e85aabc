"""Tokenize full documents using a vocabulary file from the ``tokenizers`` library.

In a DataFrame, a document's token ids are packed into one binary value of little-endian uint32s, so
Spark can measure, slice, concatenate and checksum them without processing individual ids.
"""

import os
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length
from tokenizers import Tokenizer

from kickabout.llm.corpus import text_or_empty

ID_TYPE = np.dtype("<u4")
END_ID = 1

# Per-worker limits: approximate bytes of text encoded at a time, and word cache size.
_BYTES_PER_CHUNK = 3 << 20
_MAX_CACHED_WORDS = 2_000_000

# Uncached words are tokenized in batches of this size, each word followed by the separator.
_WORDS_PER_CALL = 256
_SEPARATOR = "~"

_SPACING_PROBE = " It's  4 o'clock ,\n\tso\r\n12 34\x0bgo\x0cnow. "


def default_tokenizer_file() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def id_count(ids: Column) -> Column:
    return (octet_length(ids) / ID_TYPE.itemsize).cast("long")


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Return (doc_id, ids) for each row of (doc_id, text), appending ``end_id`` to each."""
    encoder = DocumentEncoder(docs.sparkSession, tokenizer_file, end_id)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, offsets in encoder.encode(batches):
            yield pa.record_batch({"doc_id": doc_ids, "ids": as_binary(ids, offsets)})

    return select_texts(docs).mapInArrow(encode_partition, "doc_id bigint, ids binary")


def select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def as_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ids at ``offsets`` into one binary value per document, without copying them."""
    byte_offsets = (offsets * ID_TYPE.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(ids.astype(ID_TYPE, copy=False)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def chunk_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterable[tuple[int, int]]:
    """Return (start, stop) index ranges whose total size exceeds ``limit`` by at most one item."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


class DocumentEncoder:
    """Encodes batches of (doc_id, text) on the executors.

    The vocabulary is read on the driver and broadcast, so executors need no copy of the file.
    Workers keep broadcast values between tasks, so the word cache stored there is reused as well.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int):
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._shared = spark.sparkContext.broadcast({"definition": definition})
        self._end_id = end_id

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield (doc ids, token ids, token offsets) for each chunk of documents, in input order."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = TextEncoder(state["definition"])
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            for start, stop in chunk_ranges_by_size(sizes, _BYTES_PER_CHUNK):
                id_lists = state["encoder"].encode(batch["text"][start:stop])
                offsets = id_lists.offsets.to_numpy().astype(np.int64)
                ids = np.insert(id_lists.values.to_numpy(), offsets[1:], self._end_id)
                # Release explicitly: Arrow's pool retains freed memory, and workers outlive tasks.
                pa.default_memory_pool().release_unused()
                yield batch["doc_id"][start:stop], ids, offsets + np.arange(
                    len(offsets)
                )


class _WordCache:
    """Cache of token ids by word, backed by buffers that grow without being copied."""

    def __init__(self):
        self._words: list[pa.Array] = []
        self._ids = array("I")
        self._offsets = array("i", [0])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def rows_of(self, unique_words: pa.Array) -> np.ndarray:
        """Return each word's row, or -1 on a miss. The hash table holds only the queried words."""
        positions = pc.index_in(
            pa.chunked_array(self._words, pa.string()), value_set=unique_words
        )
        rows = np.full(len(unique_words), -1)
        rows[positions.drop_null().to_numpy()] = np.flatnonzero(
            positions.is_valid().to_numpy()
        )
        return rows

    def add(self, words: pa.Array, id_batches: Iterable[pa.ListArray]) -> None:
        self._words.append(words)
        for batch in id_batches:
            self._offsets.frombytes(
                (batch.offsets.to_numpy()[1:] + len(self._ids)).tobytes()
            )
            self._ids.frombytes(batch.values.to_numpy().tobytes())

    def ids_at(self, rows: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.asarray(self._offsets), np.asarray(self._ids)
        ).take(rows)


class TextEncoder:
    """Caching encoder that produces the same ids as ``tokenizers``, without adding special tokens.

    A tokenizer that discards whitespace encodes each word independently. In that case ids are
    cached per word and only cache misses go to the tokenizer, which accounts for most of the cost.
    """

    def __init__(self, definition: str, remembered_words: int = _MAX_CACHED_WORDS):
        # Default to a single thread because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered_words = remembered_words
        self._met = _WordCache()
        (self._divider_ids,) = self._encode_each([_SEPARATOR]).to_pylist()
        self._by_word = len(self._divider_ids) == 1 and self._drops_white_space()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_word:
            return self._encode_each(texts.to_pylist())
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.values.dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_lists.offsets), ids.values
        )

    def _drops_white_space(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        text_ids, *word_ids = self._encode_each(
            [_SPACING_PROBE, *_SPACING_PROBE.split()]
        ).to_pylist()
        return text_ids == list(chain(*word_ids)) and all(
            token.content.split() == [token.content] for token in added_tokens
        )

    def _look_up(self, unique_words: pa.Array) -> pa.ListArray:
        if len(self._met) > self._remembered_words:
            self._met = _WordCache()
        rows = self._met.rows_of(unique_words)
        misses = np.flatnonzero(rows < 0)
        if len(misses):
            rows[misses] = len(self._met) + np.arange(len(misses))
            uncached = unique_words.take(misses)
            batches = (
                uncached[n : n + _WORDS_PER_CALL]
                for n in range(0, len(misses), _WORDS_PER_CALL)
            )
            self._met.add(
                uncached,
                (self._encode_together(words.to_pylist()) for words in batches),
            )
        return self._met.ids_at(rows)

    def _encode_together(self, words: list[str]) -> pa.ListArray:
        """Encode words as one separator-delimited text, then split the ids on the separator.

        Falls back to encoding words individually if any of them contains the separator token.
        """
        text = f" {_SEPARATOR} ".join([*words, ""])
        ids = self._encode_each([text]).values.to_numpy()
        is_separator = ids == self._divider_ids[0]
        ends = np.flatnonzero(is_separator)
        if len(ends) != len(words):
            return self._encode_each(words)
        offsets = np.append(0, ends - np.arange(len(ends))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, ids[~is_separator])

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
