import zlib

import numpy as np
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from spreadwatch.llm.tasks import write_whole
from spreadwatch.llm.training_order import (
    permute_indices,
    read_sequences,
    write_training_order,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, make_text


@pytest.mark.parametrize("count", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_maps_each_index_to_unique_slot(count):
    assert sorted(permute_indices(np.arange(count), count, "key")) == list(range(count))


def test_permutation_is_deterministic_per_key_and_uncorrelated():
    indices = np.arange(10_000)
    slots_a, slots_b = (
        permute_indices(indices, len(indices), key) for key in ("one", "other")
    )
    assert np.array_equal(
        permute_indices(indices[500:600], len(indices), "one"), slots_a[500:600]
    )
    for first, second in (
        (slots_a, slots_b),
        (slots_a, indices),
        (slots_a[1:], slots_a[:-1]),
    ):
        assert abs(np.corrcoef(first, second)[0, 1]) < 0.05


def test_shards_round_trip_corpus_and_support_resumed_reads(spark, tokenizer, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        make_text(15_000, 1),
        *(make_text(n, n) for n in range(50)),
    ]
    rows = [(None, "no id"), *enumerate(texts), (8, texts[8])][::-1]
    docs_df = make_documents_df(spark, rows, "part", "slot")
    folder = str(tmp_path / "shards")
    index = sorted(
        write_training_order(docs_df, folder, tokenizer, 1, "key", 100, 64).collect()
    )
    sequences = list(read_sequences(folder))

    assert [row.slot for row in index] == list(range(len(sequences)))
    assert [row.crc32 for row in index] == list(map(zlib.crc32, sequences))
    assert all((row.shard * 64 + row.byte_offset // 200) == row.slot for row in index)
    unshuffled_index = sorted(index, key=lambda row: row.sequence_id)
    assert unshuffled_index != index
    restored_tokens = np.concatenate(
        [sequences[row.slot][: row.n_tokens] for row in unshuffled_index]
    )
    encodings = Tokenizer.from_str(tokenizer).encode_batch(
        [text or "" for text in texts]
    )
    assert restored_tokens.tolist() == [
        token for encoding in encodings for token in (*encoding.ids, 1)
    ]

    for slot in (64, 130, len(sequences), len(sequences) + 99):
        assert list(map(bytes, read_sequences(folder, slot))) == list(
            map(bytes, sequences[slot:])
        )
    with pytest.raises(FileExistsError):
        write_training_order(docs_df, folder, tokenizer, 1, "key")


def test_shards_are_unaffected_by_task_retries_and_partitioning(
    spark, tokenizer, tmp_path, monkeypatch
):
    def write_and_read_shards(name: str, num_partitions: int) -> dict[str, bytes]:
        docs_df = make_documents_df(
            spark, ((n, make_text(40, n)) for n in range(20))
        ).repartition(num_partitions)
        write_training_order(
            docs_df, str(tmp_path / name), tokenizer, 1, "key", 50, 16, passes=1
        )
        return {
            path.name: path.read_bytes() for path in (tmp_path / name).glob("*shard*")
        }

    def write_then_fail(*args) -> None:
        write_whole(*args)
        if (task := TaskContext.get()) and task.attemptNumber() == 0:
            raise RuntimeError("lost by the test")

    baseline_shards = write_and_read_shards("one", 1)
    monkeypatch.setattr("spreadwatch.llm.training_order.write_whole", write_then_fail)
    assert (
        write_and_read_shards("other", 7) == baseline_shards
        and len(baseline_shards) > 1
    )


def test_empty_corpus_produces_no_shards(spark, tokenizer, tmp_path):
    index_df = write_training_order(
        make_documents_df(spark, []), str(tmp_path), tokenizer, 1, "key"
    )
    assert index_df.collect() == list(read_sequences(str(tmp_path))) == []
