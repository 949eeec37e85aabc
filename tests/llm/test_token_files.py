"""Tests that token ids match the tokenizers library and round-trip through Simple-8b files."""

import os
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kickabout.llm import simple8b
from kickabout.llm.queries import stored_token_ids
from kickabout.llm.token_files import Shard, read_token_files, write_token_files
from kickabout.llm.tokens import TextEncoder, default_tokenizer_file
from tests.llm.support import (
    as_bytes,
    checksum,
    documents,
    edge_case_documents,
    prose,
    read_rows,
    token_ids,
)
from tests.support.tables import multiset, rows_of

BOUNDARY_IDS = [
    0,
    *(2**bits + step for bits in (1, 8, 15, 20, 30, 32) for step in (-2, -1)),
    2**20,
]
TOKEN_RUNS = st.lists(
    st.tuples(
        st.sampled_from(BOUNDARY_IDS) | st.integers(0, 70_000), st.integers(1, 300)
    )
)


@settings(max_examples=150)
@given(
    runs=TOKEN_RUNS, block_ids=st.sampled_from([1, 7, 250, 1024]), shuffle=st.booleans()
)
@example(runs=[], block_ids=7, shuffle=False)
def test_simple8b_round_trips_full_and_partial_ranges(runs, block_ids, shuffle):
    rng = np.random.default_rng(0)
    ids = np.array([value for value, count in runs for _ in range(count)], np.uint32)
    ids = rng.permutation(ids) if shuffle else ids
    halves = [simple8b.encode(half, block_ids) for half in np.array_split(ids, 2)]
    encoded = simple8b.concatenate(halves)
    start, stop = sorted(rng.integers(0, len(ids) + 1, 2))
    assert simple8b.decode(encoded).tolist() == ids.tolist()
    assert simple8b.decode(encoded, start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("selector", [0, 1, *range(3, 14)])
def test_packs_maximum_number_of_ids_per_word(selector):
    max_id = max(2 ** int(simple8b.WIDTHS[selector]) - 2, 0)
    encoded = simple8b.encode(np.full(simple8b.COUNTS[selector], max_id, np.uint32))
    assert (encoded.words >> 60).tolist() == [selector]


def test_escapes_large_id_without_increasing_bit_width():
    encoded = simple8b.encode(np.array([1, 2**31, *[2] * 28], np.uint32))
    assert encoded.words.tolist() == [int("0011" + "10" * 28 + "11" + "01", 2)]
    assert encoded.escapes.tolist() == [2**31]
    assert encoded.offsets.tolist() == [[0, 0, 0], [30, 1, 1]]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both_encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text()
    return TextEncoder(tokenizer_json, remembered_words=50), Tokenizer.from_str(
        tokenizer_json
    )


@settings(max_examples=150)
@given(
    texts=st.lists(st.text() | st.text(" \t\n\x0b\x1c\x85\xa0~'sSl1.İΣJ̌́"), min_size=1)
)
@example(texts=[row[1] or "" for row in edge_case_documents()])
def test_word_cache_does_not_change_token_ids(both_encoders, texts):
    encoder, reference = both_encoders
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected


def test_edge_case_documents_round_trip_in_id_order_across_shards(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        }
    )
    rows = edge_case_documents() + [(1000 - n, prose(n, n)) for n in range(100)]
    folder = tmp_path / "token files"
    write_token_files(
        documents(spark, rows), str(folder), default_tokenizer_file(), shard_ids=700
    )
    doc_ids, offsets, ids = zip(
        *rows_of(read_token_files(spark, str(folder)).orderBy("start"))
    )

    assert multiset(zip(doc_ids, ids)) == multiset(
        (row[0], as_bytes(token_ids(row[1]))) for row in rows
    )
    assert list(doc_ids) == [*sorted(n for n in doc_ids if n is not None), None, None]
    assert (
        list(offsets)
        == [0, *accumulate(len(token_bytes) // 4 for token_bytes in ids)][:-1]
    )
    shards = [
        Shard.read_from(pa.OSFile(str(path))) for path in sorted(folder.glob("*.s8b"))
    ]
    assert len(shards) > 10
    assert b"".join(
        simple8b.decode(shard.coded).tobytes() for shard in shards
    ) == b"".join(ids)


def test_query_checksums_every_document_and_refuses_to_overwrite(
    spark, small_folder, target
):
    docs = sorted(read_rows(small_folder, "documents", "doc_id", "text"))
    ids = [token_ids(text) for _, text in docs]
    offsets = accumulate(map(len, ids), initial=0)
    assert multiset(stored_token_ids(spark, small_folder, target)) == multiset(
        (doc[0], offset, len(tokens), checksum(tokens))
        for doc, offset, tokens in zip(docs, offsets, ids)
    )
    stored_bytes = sum(path.stat().st_size for path in Path(target).glob("*.s8b"))
    assert stored_bytes < 2.2 * sum(map(len, ids))
    with pytest.raises(FileExistsError):
        stored_token_ids(spark, small_folder, target)


def test_rejects_unrecognised_or_truncated_file():
    stream = pa.BufferOutputStream()
    Shard(
        np.array([5]), np.array([3]), simple8b.encode(np.arange(3, dtype="u4"))
    ).write_to(stream)
    shard_bytes = stream.getvalue().to_pybytes()
    for corrupted in (shard_bytes[1:], shard_bytes[:-1]):
        with pytest.raises(ValueError):
            Shard.read_from(pa.BufferReader(corrupted))
