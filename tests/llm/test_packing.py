"""Test sequence packing by reconstructing documents from their packed chunks."""

import struct
import zlib
from itertools import groupby, pairwise, product

import numpy as np
import pytest

from shelfworks.llm import queries
from shelfworks.llm.packing.curve import hilbert_index
from shelfworks.llm.packing.sequences import assemble_sequences, pack_documents
from tests.llm.texts import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns
from tests.support import collect_sorted_rows, sample_folder


def sort_and_validate_pieces(chunks, sequence_length):
    """Sort the chunks and assert that they fill the sequences contiguously from position 0."""
    rows = sorted(
        chunks.toArrow().to_pylist(),
        key=lambda row: (row["sequence_id"], row["offset"]),
    )
    global_offset = 0
    for chunk in rows:
        assert (chunk["sequence_id"], chunk["offset"]) == divmod(
            global_offset, sequence_length
        )
        assert 0 < chunk["length"] <= sequence_length - chunk["offset"]
        global_offset += chunk["length"]
    return rows


def encode_with_eos(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_sample_corpus_is_fully_packed_in_similarity_order(
    spark, tokenizer, sample_documents
):
    chunks = sort_and_validate_pieces(
        queries.packing(spark, sample_folder("sf0.01")), 2048
    )
    doc_order = []
    for doc_id, doc_chunks in groupby(chunks, key=lambda chunk: chunk["doc_id"]):
        ids = encode_with_eos(tokenizer, sample_documents[doc_id]["text"])
        doc_offset = 0
        for chunk in doc_chunks:
            chunk_tokens = ids[doc_offset : doc_offset + chunk["length"]]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk_tokens)}I", *chunk_tokens))
            assert (chunk["start"], chunk["ids_crc32"]) == (doc_offset, checksum)
            doc_offset += chunk["length"]
        assert doc_offset == len(ids) == chunk["doc_tokens"]
        doc_order.append(doc_id)
    assert sorted(doc_order) == sorted(sample_documents)

    def count_language_changes(doc_ids):
        return sum(
            a != b
            for a, b in pairwise(sample_documents[key]["lang"] for key in doc_ids)
        )

    assert count_language_changes(doc_order) < 0.6 * count_language_changes(
        sorted(doc_order)
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 5), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1)) == {1}


def test_packs_edge_case_rows_regardless_of_partitioning(
    spark, as_at_scale, codec, tokenizer
):
    rows = EDGE_CASE_ROWS + [(100 + i, prose(30)) for i in range(40)]
    docs = with_conflicting_columns(documents(spark, rows))
    chunks = sort_and_validate_pieces(pack_documents(docs, codec, tokens=100), 100)
    unpacked = []
    for chunk in chunks:
        if chunk["start"] == 0:
            unpacked.append((chunk["doc_id"], []))
        unpacked[-1][1].extend(chunk["ids"])
    expected = [(doc_id, encode_with_eos(tokenizer, text)) for doc_id, text in rows]
    assert sorted(unpacked, key=repr) == sorted(expected, key=repr)
    assert (
        sort_and_validate_pieces(
            pack_documents(docs.repartition(3), codec, tokens=100), 100
        )
        == chunks
    )


@pytest.mark.parametrize(
    ("words", "last"), [(10, [320, 320, 1, 0, 0, 0, 0, 0]), (9, [320, 1])]
)
def test_pads_last_sequence_unless_length_is_power_of_two(spark, codec, words, last):
    chunks = pack_documents(documents(spark, [(1, "a " * words)]), codec, tokens=8)
    sequences = collect_sorted_rows(assemble_sequences(chunks, tokens=8))
    assert sequences == [(0, 8, [320] * 8, [0]), (1, words - 7, last, [0])]


def test_empty_input(spark, codec):
    assert pack_documents(documents(spark, []), codec).collect() == []
