"""Detect license texts in documents with MinHash LSH retrieval and exact containment verification.

MinHash estimates Jaccard similarity, which is low between a short notice and the long document that
contains it. Documents are therefore split into windows with 50% overlap, using one window size per
template size class. Any document that contains a template then has a window whose similarity to it
has a known lower bound. The number of LSH bands is derived from that bound and the caller's allowed
false negative probability.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from kickabout.llm.corpus import document_key, terms, text_or_empty
from kickabout.llm.license_templates import TEMPLATES, LicenseTemplate
from kickabout.llm.tokens import chunk_ranges_by_size
from kickabout.operators.skew import join_skewed
from kickabout.sources.scratch import materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
MISS_PROBABILITY = 1e-4
ROWS_PER_BAND = 2

# The false negative bound holds for matches up to this many times the length of their template.
MAX_LENGTH_RATIO = 1.25

# Templates are broadcast, so cap their total number of shingles and band keys.
MAX_CATALOG_ENTRIES = 4_000_000

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 20
_WORDS_PER_CHUNK = 1 << 20
_WINDOWS_PER_BATCH = 1024

_WINDOW_SCHEMA = "first int, width int, shingles array<bigint>, bands array<bigint>"
_OCCURRENCE_COLUMNS = ("first_word", "end_word", "shared", "scattered")


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each shingle of ``width`` consecutive word hashes."""
    num_shingles = max(len(word_hashes) - width + 1, 0)
    hashes = np.full(num_shingles, width, np.uint64)
    for i in range(width):
        hashes = (
            hashes ^ hashes >> 32 ^ word_hashes[i : i + num_shingles].view(np.uint64)
        ) * _HASH_MULTIPLIER
    return hashes.view(np.int64)


def bands_needed(similarity: float, miss_probability: float) -> int:
    """Return the minimum number of LSH bands that meets ``miss_probability`` at ``similarity``."""
    return ceil(log(miss_probability) / log(1 - similarity**ROWS_PER_BAND))


@dataclass(frozen=True)
class WindowSize:
    """Window and LSH parameters for one template size class.

    Each window holds 2 x ``stride`` shingles of ``width`` words. ``vocabulary`` holds the templates'
    distinct shingles, and a match must contain at least ``min_shared`` of them.
    """

    width: int
    stride: int
    bands: int
    min_shared: int
    vocabulary: np.ndarray

    @classmethod
    def covering(
        cls,
        width: int,
        stride: int,
        templates: list[np.ndarray],
        containment: float,
        miss: float,
    ) -> "WindowSize":
        sizes = np.array([len(shingles) for shingles in templates])
        min_overlaps = np.ceil(np.round(containment * sizes, 9))
        min_jaccard = (min_overlaps / (2 * stride + sizes - min_overlaps)).min()
        vocabulary = np.unique(np.concatenate(templates))
        return cls(
            width,
            stride,
            bands_needed(min_jaccard, miss),
            int(min_overlaps.min()),
            vocabulary,
        )

    @cached_property
    def _coefficients(self) -> np.ndarray:
        rng = np.random.default_rng([self.width, self.stride])
        return (
            rng.integers(1 << 64, size=(3, self.bands, ROWS_PER_BAND), dtype=np.uint64)
            | 1
        )

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return one key per band of a shingle set's MinHash signature."""
        salt, multiplier, mixer = self._coefficients
        signature = np.full(salt.shape, np.iinfo(np.uint64).max, np.uint64)
        for chunk in np.array_split(
            shingles.view(np.uint64), ceil(len(shingles) / 256)
        ):
            signature = np.minimum(
                signature, ((chunk[:, None, None] ^ salt) * multiplier).min(0)
            )
        return (signature * mixer).sum(axis=1).view(np.int64)

    def worth_signing(
        self, shingles: np.ndarray, candidates: np.ndarray, offsets: np.ndarray
    ):
        """Return (document indices, shingle offsets) of the windows with enough vocabulary hits.

        Other windows cannot pass verification, so skipping their signatures does not affect recall.
        """
        hits = candidates[np.isin(shingles[candidates], self.vocabulary)]
        doc_indices = offsets.searchsorted(hits, "right") - 1
        in_bounds = hits + self.width <= offsets[doc_indices + 1]
        last_windows = np.stack(
            [doc_indices, (hits - offsets[doc_indices]) // self.stride]
        )[:, in_bounds]
        hit_windows = np.hstack(
            [last_windows, last_windows[:, last_windows[1] > 0] - [[0], [1]]]
        )
        windows, hit_counts = np.unique(hit_windows, axis=1, return_counts=True)
        doc_indices, window_indices = windows[:, hit_counts >= self.min_shared]
        return doc_indices, window_indices * self.stride


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
    miss_probability: float = MISS_PROBABILITY,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return (doc_id, licenses, matches) for each row of (doc_id, text).

    A template matches if a single window contains at least ``min_containment`` of its distinct
    shingles. Case and punctuation are ignored, and a template shorter than a shingle is treated as
    one shingle. ``matches`` holds (first_word, end_word, license, containment) for each occurrence
    of a template, unless a better-matching template overlaps it. ``licenses`` holds the sorted
    license names. Both are empty when nothing matches, including for null and empty texts. Document
    text is never shuffled.
    """
    if not (0 < min_containment <= 1 and 0 < miss_probability < 1):
        raise ValueError(
            "min_containment must be in (0, 1], and miss_probability in (0, 1)"
        )
    catalog, window_sizes = _build_template_index(
        docs.sparkSession, templates, shingle_words, min_containment, miss_probability
    )
    template_bands = catalog.select("template", explode("bands").alias("band"))
    candidates = (
        _compute_window_signatures(docs, window_sizes)
        .withColumn("band", explode("bands"))
        .join(broadcast(template_bands), "band")
        .drop("band", "bands")
        .distinct()
    )
    shared, size = col("shared"), col("size")
    verified = (
        candidates.join(broadcast(catalog.drop("bands")), "template")
        .withColumn("size", F.size(array_distinct("wanted")))
        .filter(F.size(array_intersect("shingles", "wanted")) / size >= min_containment)
    )
    window_matches = materialize(
        _locate_matches(verified, min_containment)
        .withColumn("misfit", size - 2 * shared)
        .distinct()
    )

    # Deduplicate: overlapping windows can report the same occurrence, sometimes only partially.
    max_length = max(
        2 * window_size.stride + window_size.width for window_size in window_sizes
    )
    length = (col("end_word") - col("first_word")).alias("length")
    match_cost = struct("scattered", "misfit", length, "first_word")
    occurrences = materialize(
        _suppress_overlapping_matches(
            window_matches, ["key", "template"], match_cost, max_length
        )
    )
    match = struct(
        "first_word", "end_word", "license", (shared / size).alias("containment")
    )
    doc_matches = (
        _suppress_overlapping_matches(occurrences, ["key"], col("misfit"), max_length)
        .groupBy("key")
        .agg(sort_array(collect_set(match)).alias("matches"))
    )
    matches = coalesce("matches", array())
    return join_skewed(
        docs.select(document_key().alias("key")), doc_matches, "key"
    ).select(
        "key.doc_id",
        sort_array(array_distinct(matches["license"])).alias("licenses"),
        matches.alias("matches"),
    )


def _suppress_overlapping_matches(
    matches: DataFrame, keys: list[str], cost: Column, max_length: int
) -> DataFrame:
    """Drop each match that overlaps one with the same ``keys`` and a lower ``cost``.

    Matches span at most ``max_length`` words, so the range join is binned into blocks of that size
    and only compares matches in the same or adjacent blocks.
    """
    block = floor(col("first_word") / max_length)
    nearby_matches = matches.select(
        *keys,
        struct("first_word", "end_word", cost.alias("cost")).alias("rival"),
        explode(sequence(block - 1, block + 1)).alias("block"),
    ).select(struct(*keys, "block").alias("near"), "rival")
    overlaps_better_match = (
        (struct(*keys, block.alias("block")) == col("near"))
        & (col("rival.cost") < cost)
        & (col("rival.first_word") < col("end_word"))
        & (col("first_word") < col("rival.end_word"))
    )
    return matches.join(nearby_matches, overlaps_better_match, "left_anti")


def _locate_matches(verified: DataFrame, containment: float) -> DataFrame:
    """Return (key, template, license, size) and the word span of each occurrence in each window."""
    passthrough_cols = ["key", "template", "license", "size"]

    def locate_in_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            occurrences = []
            windows = zip(
                *batch.select(["first", "width", "shingles", "wanted"]).columns
            )
            for row_index, window in enumerate(windows):
                offset, width, shingles, template_shingles = (
                    value.as_py() for value in window
                )
                for start, last, *match_stats in _find_occurrences(
                    shingles, template_shingles, containment
                ):
                    occurrences.append(
                        (row_index, offset + start, offset + last + width, *match_stats)
                    )
            row_indices, *match_arrays = (
                np.array(occurrences, np.int32)
                .reshape(-1, 1 + len(_OCCURRENCE_COLUMNS))
                .T
            )
            columns = [
                *batch.select(passthrough_cols).take(row_indices).columns,
                *map(pa.array, match_arrays),
            ]
            yield pa.record_batch(
                columns, names=[*passthrough_cols, *_OCCURRENCE_COLUMNS]
            )

    schema = verified.select(
        *passthrough_cols,
        *(lit(None).cast("int").alias(n) for n in _OCCURRENCE_COLUMNS),
    ).schema
    return verified.mapInArrow(locate_in_batches, schema)


def _find_occurrences(
    window: list[int], template: list[int], containment: float
) -> Iterator[tuple[int, int, int, bool]]:
    """Yield (first shingle, last shingle, shared count, scattered) for each occurrence in a window.

    An ordered run starts a new occurrence if it largely repeats the current one and either of them
    meets the containment threshold. An occurrence is scattered if no single run meets the threshold.
    """
    template_size = len(set(template))

    def meets_threshold(shingles: set[int]) -> bool:
        return len(shingles) / template_size >= containment

    first, last, seen, scattered = 0, 0, set(), True
    for run in _find_ordered_runs(window, template):
        run_shingles = {window[pos] for pos in run}
        is_repeat = 2 * len(run_shingles & seen) >= min(len(run_shingles), len(seen))
        if not seen or (
            is_repeat and (meets_threshold(seen) or meets_threshold(run_shingles))
        ):
            if meets_threshold(seen):
                yield first, last, len(seen), scattered
            first, seen, scattered = run[0], set(), True
        seen |= run_shingles
        last = run[-1]
        scattered = scattered and not meets_threshold(run_shingles)
    if meets_threshold(seen):
        yield first, last, len(seen), scattered


def _find_ordered_runs(window: list[int], template: list[int]) -> list[list[int]]:
    """Return the window positions of matching shingles, split into runs in template order."""
    positions_by_shingle = defaultdict(list)
    for template_pos, shingle in enumerate(template):
        positions_by_shingle[shingle].append(template_pos)
    runs, cursor = [], len(template)
    for window_pos, shingle in enumerate(window):
        if positions := positions_by_shingle.get(shingle):
            if positions[-1] <= cursor:
                runs.append([])
                cursor = -1
            cursor = positions[bisect_right(positions, cursor)]
            runs[-1].append(window_pos)
    return runs


def _word_hashes() -> Column:
    return transform(terms(text_or_empty()), lambda term: xxhash64(term)).alias("words")


def _build_template_index(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    shingle_words: int,
    containment: float,
    miss: float,
) -> tuple[DataFrame, list[WindowSize]]:
    """Return the catalog of template ids, licenses, shingles and band keys, and the window sizes."""
    texts = pa.table(
        {"text": pa.array([template.text for template in templates], pa.string())}
    )
    hashed_texts = (
        spark.createDataFrame(texts).select(_word_hashes()).toArrow()["words"]
    )
    templates_by_size = defaultdict(dict)
    for template_id, word_hashes in enumerate(hashed_texts.to_numpy()):
        if width := min(shingle_words, len(word_hashes)):
            shingles = shingle_hashes(word_hashes, width)
            stride = 1 << (int(MAX_LENGTH_RATIO * len(shingles)) - 1).bit_length()
            templates_by_size[width, stride][template_id] = shingles

    window_sizes, rows = [], []
    for (width, stride), shingles_by_template in templates_by_size.items():
        distinct_shingles = [
            np.unique(shingles) for shingles in shingles_by_template.values()
        ]
        window_sizes.append(
            WindowSize.covering(width, stride, distinct_shingles, containment, miss)
        )
        rows += [
            (
                template_id,
                templates[template_id].license,
                shingles,
                window_sizes[-1].band_keys(shingles),
            )
            for template_id, shingles in shingles_by_template.items()
        ]
    if (
        not 0
        < sum(len(hashes) + len(bands) for *_, hashes, bands in rows)
        <= MAX_CATALOG_ENTRIES
    ):
        raise ValueError(
            f"templates must have 1 to {MAX_CATALOG_ENTRIES} shingles and bands"
        )
    columns = dict(zip(("template", "license", "wanted", "bands"), zip(*rows)))
    return spark.createDataFrame(pa.table(columns)), window_sizes


def _compute_window_signatures(
    docs: DataFrame, window_sizes: list[WindowSize]
) -> DataFrame:
    """Return (key, first, width, shingles, bands) for the windows that could contain a template."""
    broadcast_sizes = docs.sparkSession.sparkContext.broadcast(
        [vars(size) for size in window_sizes]
    )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        field_names = WindowSize.__dataclass_fields__
        local_sizes = [
            WindowSize(*(fields[name] for name in field_names))
            for fields in broadcast_sizes.value
        ]
        vocab_filter = np.zeros(1 << _FILTER_BITS, bool)
        for size in local_sizes:
            vocab_filter[size.vocabulary >> 64 - _FILTER_BITS] = True
        for batch in batches:
            for start, stop in chunk_ranges_by_size(
                batch["words"].value_lengths().to_numpy(), _WORDS_PER_CHUNK
            ):
                yield from _compute_chunk_signatures(
                    batch[start:stop], local_sizes, vocab_filter
                )

    hashed_docs = docs.select(document_key().alias("key"), _word_hashes())
    schema = StructType(
        [hashed_docs.schema["key"], *StructType.fromDDL(_WINDOW_SCHEMA)]
    )
    return hashed_docs.mapInArrow(compute_signatures, schema)


def _compute_chunk_signatures(
    chunk: pa.RecordBatch, window_sizes: list[WindowSize], vocab_filter: np.ndarray
) -> Iterator[pa.RecordBatch]:
    word_hashes = chunk["words"].flatten().to_numpy()
    offsets = np.append(0, chunk["words"].value_lengths().to_numpy().cumsum())
    for width in {size.width for size in window_sizes}:
        shingles = shingle_hashes(word_hashes, width)
        candidates = np.flatnonzero(vocab_filter[shingles >> 64 - _FILTER_BITS])
        for size in (size for size in window_sizes if size.width == width):
            doc_indices, window_offsets = size.worth_signing(
                shingles, candidates, offsets
            )
            starts = offsets[doc_indices] + window_offsets
            stops = np.minimum(
                starts + 2 * size.stride, offsets[doc_indices + 1] - width + 1
            )
            for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
                batch_slice = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
                windows = [
                    shingles[start:stop]
                    for start, stop in zip(starts[batch_slice], stops[batch_slice])
                ]
                yield pa.record_batch(
                    {
                        "key": chunk["key"].take(doc_indices[batch_slice]),
                        "first": window_offsets[batch_slice].astype(np.int32),
                        "width": np.full(len(windows), width, np.int32),
                        "shingles": windows,
                        "bands": [size.band_keys(window) for window in windows],
                    }
                )
