import random
import zlib
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from spreadwatch.llm import queries
from spreadwatch.llm.packing import BestFitPacker, pack, tokenize_into_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_table,
    make_documents_df,
    make_text,
    write_tables,
)


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_packer_selects_best_fit_sequence(capacity):
    packer, sequence_lengths = BestFitPacker(capacity), []
    for length in random.Random(capacity).choices(range(1, capacity + 1), k=1000):
        expected_offset = max(
            (size for size in sequence_lengths if size + length <= capacity), default=0
        )
        sequence_id, offset = packer.place(length)
        sequence_lengths += [0] * (sequence_id == len(sequence_lengths))
        assert offset == sequence_lengths[sequence_id] == expected_offset
        sequence_lengths[sequence_id] += length
    with pytest.raises(ValueError):
        packer.place(capacity + 1)


def validate_and_count_sequences(rows, capacity: int) -> int:
    """Assert that no sequence has gaps or exceeds ``capacity``, and return the sequence count."""
    sorted_rows = sorted(rows, key=lambda row: (row.sequence_id, row.offset))
    sequences = [
        list(pieces) for _, pieces in groupby(sorted_rows, lambda row: row.sequence_id)
    ]
    for pieces in sequences:
        *offsets, total = accumulate((piece.length for piece in pieces), initial=0)
        assert offsets == [piece.offset for piece in pieces] and total <= capacity
    return len(sequences)


def test_pieces_contain_each_token_exactly_once(spark, tokenizer, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 4095,
        "a " * 4096,
        *(make_text(37 * n, n) for n in range(60)),
    ]
    folder = write_tables(tmp_path, documents=make_documents_table(enumerate(texts)))
    rows = queries.packed_pieces(spark, folder).collect()
    reference_tokenizer = Tokenizer.from_str(tokenizer)
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        for start in range(0, len(ids), 4096):
            piece = ids[start : start + 4096]
            expected.append(
                (doc_id, start // 4096, start, len(piece), zlib.crc32(piece))
            )
    assert sorted(row[:5] for row in rows) == expected
    assert (
        validate_and_count_sequences(rows, 4096)
        <= 1.05 * sum(row.length for row in rows) / 4096
    )


def test_grouped_packing_is_independent_of_partitioning(spark, tokenizer):
    rows = [
        (None, "no id"),
        (3, "a"),
        *((n, make_text(n % 9, n)) for n in range(300)),
        (3, "a"),
    ]
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, rows, "length", "piece"), tokenizer, 1, 32
    )
    pieces_df = spark.createDataFrame(
        pieces_df.selectExpr("*", "'extra' AS offset").toArrow()
    )
    baseline, repartitioned = (
        pack(pieces_df.repartition(n), 32, group_size=100).collect() for n in (1, 5)
    )
    assert sorted(baseline) == sorted(repartitioned)
    assert sorted(row.doc_id for row in baseline if row.piece == 0) == list(range(300))
    assert (
        validate_and_count_sequences(baseline, 32)
        <= 1.1 * sum(row.length for row in baseline) / 32
    )


@pytest.mark.parametrize(
    "count, group_size", [(300, 10), (25_000, 200), (25_000, 25_000)]
)
def test_grouped_packing_matches_global_best_fit_decreasing(spark, count, group_size):
    lengths = random.Random(count).choices([*range(1, 40), 64], k=count)
    expected_sizes = np.zeros(count, int)
    for length in sorted(lengths, reverse=True):
        expected_sizes[
            np.where(expected_sizes + length <= 64, expected_sizes, -1).argmax()
        ] += length
    pieces = pa.table({"doc_id": range(count), "piece": [0] * count, "length": lengths})
    rows = pack(spark.createDataFrame(pieces), 64, group_size=group_size).collect()
    assert sorted((row.doc_id, row.length) for row in rows) == list(enumerate(lengths))
    assert validate_and_count_sequences(rows, 64) == np.count_nonzero(expected_sizes)
    actual_sizes = np.bincount(
        [row.sequence_id for row in rows], [row.length for row in rows]
    )
    assert sorted(actual_sizes) == sorted(expected_sizes[expected_sizes > 0])


def test_empty_corpus_produces_no_pieces(spark, tokenizer):
    assert (
        pack(
            tokenize_into_pieces(make_documents_df(spark, []), tokenizer, 1, 8), 8
        ).collect()
        == []
    )
