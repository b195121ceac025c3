import zlib
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from matchlens.llm import jobs
from matchlens.llm.hilbert import hilbert_keys
from matchlens.llm.packing import assemble_sequences, pack_documents
from matchlens.llm.tables import read_table
from matchlens.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import (
    SYLLABLES,
    sort_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    unpack_token_ids,
)
from tests.support import physical_plan


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(jobs.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 1), (2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_edge_case_rows_round_trip_through_packed_sequences(
    spark, many_slices, path, ids_of
):
    rows = make_edge_case_rows()
    pieces_df = pack_documents(documents(spark, rows), path, end_id=0, length=100)
    sorted_pieces = pieces_df.orderBy("sequence_id", "offset").collect()
    ids_by_doc = defaultdict(list)
    position = 0
    for piece in sorted_pieces:
        ids = ids_by_doc[piece.doc_id, piece.copy_no]
        assert (piece.sequence_id, piece.offset) == divmod(
            position, 100
        ) and piece.offset + piece.length <= 100
        assert (piece.start, piece.length) == (
            len(ids),
            len(unpack_token_ids(piece.ids)),
        )
        ids += unpack_token_ids(piece.ids)
        position += piece.length
    assert sort_rows((key[0], ids) for key, ids in ids_by_doc.items()) == sort_rows(
        (doc_id, ids_of(text)) for doc_id, text in rows
    )
    sort_keys = [(piece.copy_no, piece.curve_key) for piece in sorted_pieces]
    assert sort_keys == sorted(sort_keys) and (
        sorted_pieces[-1].doc_id,
        sorted_pieces[-1].copy_no,
    ) == (5, 1)

    sequences = (
        assemble_sequences(pieces_df, pad_id=-1, length=100)
        .orderBy("sequence_id")
        .collect()
    )
    token_stream = [
        token for piece in sorted_pieces for token in unpack_token_ids(piece.ids)
    ]
    assert [token for row in sequences for token in row.input_ids] == token_stream + [
        -1
    ] * (-position % 100)


def test_similar_documents_are_adjacent_regardless_of_partitioning(spark, path):
    langs = list(SYLLABLES) * 40
    rows = [
        (doc_id, generate_text(300, doc_id, lang)) for doc_id, lang in enumerate(langs)
    ]
    single_partition, multi_partition = (
        pack_documents(documents(spark, rows, num_partitions), path, 0)
        .drop("ids")
        .collect()
        for num_partitions in (1, 5)
    )
    assert sort_rows(single_partition) == sort_rows(multi_partition)
    packed_langs = [
        langs[piece.doc_id]
        for piece in sorted(
            single_partition, key=lambda piece: (piece.sequence_id, piece.offset)
        )
    ]
    assert sum(previous != current for previous, current in pairwise(packed_langs)) < 15


def test_highly_compressible_token_ids_are_not_broadcast(spark, path):
    pieces_df = pack_documents(
        documents(spark, [(doc_id, "the same text") for doc_id in range(500)]), path, 0
    )
    assert "SortMergeJoin [row_no" in physical_plan(pieces_df)


def test_empty_input_returns_no_pieces(spark, path):
    assert pack_documents(documents(spark, []), path, 0).count() == 0


def test_job_computes_checksum_per_piece(spark, small_dir, ids_of):
    ids_by_doc = {
        row.doc_id: ids_of(row.text)
        for row in read_table(spark, small_dir, "documents").collect()
    }
    pieces = jobs.packed_pieces(spark, small_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        token_ids = np.array(ids_by_doc[piece.doc_id], "<u4")
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[piece.start :][: piece.length]),
        )
