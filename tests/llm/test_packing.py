"""Test best-fit bin packing against a linear scan, and packed sequences against their documents."""

from collections import defaultdict
from math import ceil

from hypothesis import given, settings
from hypothesis import strategies as st

from kickabout.llm.packing import OpenSequences, assemble_sequences, pack_documents
from kickabout.llm.queries import packed_pieces
from kickabout.llm.tokens import default_tokenizer_file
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


def expected_pieces(rows, capacity):
    return multiset(
        (doc_id, start // capacity, start, len(piece), checksum(piece))
        for doc_id, text, *_ in rows
        for ids in [token_ids(text)]
        for start in range(0, len(ids), capacity)
        for piece in [ids[start : start + capacity]]
    )


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        (row[5], row[6], row[3]) for row in pieces
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


@settings(max_examples=300)
@given(lengths=st.lists(st.integers(1, 20), max_size=80), limit=st.integers(1, 5))
def test_bitset_best_fit_matches_linear_scan_of_open_bins(lengths, limit):
    packer, bin_loads = OpenSequences(20, limit), []
    for length in lengths:
        best_fit_load = max(
            (load for load in bin_loads if load + length <= 20), default=0
        )
        assert packer.place(length)[1] == best_fit_load
        if best_fit_load:
            bin_loads.remove(best_fit_load)
        elif len(bin_loads) == limit and length < 20:
            bin_loads.remove(max(bin_loads))
        bin_loads += [best_fit_load + length] * (best_fit_load + length < 20)


def test_closes_fullest_sequence_first():
    packer = OpenSequences(10, 2)
    assert [packer.place(n) for n in (8, 6, 7, 2)] == [(0, 0), (1, 0), (2, 0), (2, 7)]


def test_packs_edge_case_documents_losslessly_and_independently_of_row_order(spark):
    rows = edge_case_documents() + [(1000 + n, prose(n, n % 40)) for n in range(200)]
    rows += [(5000, "a " * 63), (5001, "a " * 64)]

    def pack(docs):
        return pack_documents(
            docs, default_tokenizer_file(), capacity=64, open_sequences=8
        )

    packed = pack(documents(spark, rows))
    pieces = rows_of(packed)
    assert multiset(row[:5] for row in pieces) == expected_pieces(rows, 64)
    assert max(sequence_lengths(pieces)) == 64
    assert len({row[5] >> 32 for row in pieces}) > 1
    assert multiset(pack(documents(spark, rows[::-1]).repartition(3))) == multiset(
        pieces
    )

    sequences = {row[0]: row[1] for row in rows_of(assemble_sequences(packed))}
    for *_, length, _, sequence_id, offset, ids in pieces:
        assert sequences[sequence_id][4 * offset : 4 * (offset + length)] == ids
    assert as_bytes(token_ids("a " * 63)) in sequences.values()


def test_query_uses_near_optimal_number_of_sequences(spark, medium_folder):
    rows = read_rows(medium_folder, "documents", "doc_id", "text")
    pieces = rows_of(packed_pieces(spark, medium_folder))
    lengths = sequence_lengths(pieces)
    assert multiset(row[:5] for row in pieces) == expected_pieces(rows, 4096)
    assert max(lengths) <= 4096
    assert len(lengths) <= ceil(sum(lengths) / 4096) + 1
