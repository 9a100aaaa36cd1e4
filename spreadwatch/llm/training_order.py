"""Write a corpus as binary shards of token sequences, pre-shuffled into training order.

Token ids are concatenated in ``doc_id`` order and split into fixed-length sequences. A keyed
permutation assigns each sequence a *slot* (its position in training order) without a sort or a
lookup table. Each shard stores a contiguous range of slots as fixed-size records. A trainer reads
the shards sequentially and needs only its next slot number to resume.

The output depends only on the documents and settings, not on input partitioning. Tasks write the
files through ``pyarrow.fs``, so the output directory must be accessible to it.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from spreadwatch.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
    slice_by_text_bytes,
)
from spreadwatch.llm.corpus import prepare_texts
from spreadwatch.llm.tasks import Batches, map_batches, map_groups, staged, write_whole
from spreadwatch.llm.tokens import ENCODE_BYTES, worker_encoder
from spreadwatch.sources import files
from spreadwatch.sources.scratch import temporary_folder

_FEISTEL_ROUNDS = 8
_CHUNK_TOKENS = 1 << 15
_MANIFEST = "manifest.json"
_CHUNKS_SCHEMA = "part int, start long, length long, ids binary"
_INDEX_SCHEMA = "slot long, sequence_id long, shard long, byte_offset long, n_tokens long, crc32 long"


def permute_indices(indices: np.ndarray, count: int, key: str) -> np.ndarray:
    """Map ``indices`` through the pseudorandom permutation of ``range(count)`` seeded by ``key``.

    A Feistel network permutes the range rounded up to a power of four. Out-of-range results are
    permuted again until they are in range (cycle walking), which keeps the mapping bijective.
    """
    half_bits = np.uint64(max(1, ((count - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half_bits)) - 1)
    subkeys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * _FEISTEL_ROUNDS), "<u8"
    )
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for subkey in subkeys:
            left, right = right, left ^ (mix64(right + subkey) & mask)
        values[pending] = left << half_bits | right
        pending = pending[values[pending] >= count]
    return values.astype(np.int64)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read the shards, saved as a manifest once they are all written."""

    tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_id: int
    key: str

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize


def write_training_order(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    key: str,
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    passes: int = 3,
) -> DataFrame:
    """Write the shards to a new ``folder`` and return an index with one row per sequence.

    The columns are ``slot, sequence_id, shard, byte_offset, n_tokens, crc32``. Every document
    ends with ``end_id``, which also pads the last sequence. The shards are written in ``passes``
    groups, so only one group's shuffle data is on disk at a time.

    Null or empty text encodes to just ``end_id``. Rows with a null id are dropped, duplicate ids
    keep the lexicographically greatest text, and other columns are ignored. Empty input produces
    no shards.
    """
    spark = docs.sparkSession
    if files.list_dir(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer).get_vocab().values())
    dtype = "<u2" if max_token_id < 1 << 16 else "<u4"
    files.make_folder(spark, folder)
    index_df = spark.createDataFrame([], _INDEX_SCHEMA).limit(0)
    with temporary_folder(spark, "tokens") as temp_dir:
        chunks_df = staged(
            _tokenize_into_chunks(docs, tokenizer, end_id, dtype), f"{temp_dir}/chunks"
        )
        partition_sizes = dict(
            sorted(chunks_df.groupBy("part").sum("length").collect())
        )
        *partition_offsets, num_tokens = lengths_to_offsets(
            np.array(list(partition_sizes.values()))
        ).tolist()
        layout = ShardLayout(
            num_tokens, sequence_length, shard_sequences, dtype, end_id, key
        )
        shards_per_pass = max(1, -(-layout.shards // passes))
        for first_shard in range(0, layout.shards, shards_per_pass):
            shard_ids = range(
                first_shard, min(first_shard + shards_per_pass, layout.shards)
            )
            fragments_df = _assign_slots(
                chunks_df,
                dict(zip(partition_sizes, partition_offsets)),
                layout,
                shard_ids,
            )
            pass_index_df = _write_shards(
                fragments_df.repartitionById(len(shard_ids), "shard"), folder, layout
            )
            index_df = index_df.unionByName(
                staged(pass_index_df, f"{folder}/index/from-{first_shard:08d}")
            )
    write_whole(folder, _MANIFEST, json.dumps(asdict(layout)).encode())
    return index_df


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, seeking directly to ``first_slot``."""
    file_system, root = FileSystem.from_uri(folder)
    with file_system.open_input_stream(f"{root}/{_MANIFEST}") as manifest:
        layout = ShardLayout(**json.loads(manifest.read()))
    first_shard, slot_offset = divmod(
        min(first_slot, layout.sequences), layout.shard_sequences
    )
    for shard_id in range(first_shard, layout.shards):
        with file_system.open_input_file(f"{root}/{_shard_name(shard_id)}") as source:
            source.seek(slot_offset * layout.stride if shard_id == first_shard else 0)
            while sequence := source.read(layout.stride):
                yield np.frombuffer(sequence, layout.dtype)


def _shard_name(shard_id: int) -> str:
    return f"shard-{shard_id:08d}.bin"


def _tokenize_into_chunks(
    docs: DataFrame, tokenizer: str, end_id: int, dtype: str
) -> DataFrame:
    """Tokenize each range partition (``part``) into chunks tagged with their offset within it."""
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_partition(batches: Batches) -> Batches:
        token_offset = 0
        for batch in batches:
            for text_slice in slice_by_text_bytes(batch["text"], ENCODE_BYTES):
                ids, _ = worker_encoder(tokenizer_broadcast.value).encode(
                    batch["text"][text_slice], end_id
                )
                chunk_offsets = np.append(
                    np.arange(0, len(ids), _CHUNK_TOKENS), len(ids)
                )
                yield pa.record_batch(
                    {
                        "part": pa.repeat(batch["part"][0], len(chunk_offsets) - 1),
                        "start": token_offset + chunk_offsets[:-1],
                        "length": np.diff(chunk_offsets),
                        "ids": to_binary_array(ids.astype(dtype), chunk_offsets),
                    }
                )
                token_offset += len(ids)

    sorted_df = (
        prepare_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    texts_df = sorted_df.select(spark_partition_id().alias("part"), "text")
    return map_batches(texts_df, tokenize_partition, _CHUNKS_SCHEMA)


def _assign_slots(
    chunks_df: DataFrame,
    partition_offsets: dict[int, int],
    layout: ShardLayout,
    shard_ids: range,
) -> DataFrame:
    """Split chunks at sequence boundaries and keep fragments whose slots fall in ``shard_ids``."""

    def split_chunks(batches: Batches) -> Batches:
        for batch in batches:
            data, byte_offsets = to_byte_buffer(batch["ids"])
            ids = data.view(layout.dtype)
            partition_ids, inverse = np.unique(batch["part"], return_inverse=True)
            starts = (
                batch["start"].to_numpy()
                + np.array([partition_offsets[p] for p in partition_ids])[inverse]
            )
            first_seq = starts // layout.sequence_length
            last_seq = (
                starts + batch["length"].to_numpy() - 1
            ) // layout.sequence_length
            chunk_indices = lengths_to_segment_ids(last_seq - first_seq + 1)
            sequence_ids = concat_ranges(first_seq, last_seq - first_seq + 1)
            positions = np.maximum(
                sequence_ids * layout.sequence_length, starts[chunk_indices]
            )
            fragment_starts = (
                byte_offsets[chunk_indices] // ids.itemsize
                + positions
                - starts[chunk_indices]
            )
            slots = permute_indices(sequence_ids, layout.sequences, layout.key)
            target_shards = (slots // layout.shard_sequences).astype(np.int32)
            fragments = to_binary_array(ids, np.append(fragment_starts, len(ids)))
            yield pa.record_batch(
                {
                    "shard": target_shards,
                    "slot": slots,
                    "position": positions,
                    "ids": fragments,
                }
            ).filter(
                (target_shards >= shard_ids.start) & (target_shards < shard_ids.stop)
            )

    return map_batches(
        chunks_df, split_chunks, "shard int, slot long, position long, ids binary"
    )


def _write_shards(
    fragments_df: DataFrame, folder: str, layout: ShardLayout
) -> DataFrame:
    def write_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("slot", "ascending"), ("position", "ascending")])
        run_starts, _ = find_runs(shard["slot"].to_numpy())
        slots, positions = (
            shard[name].to_numpy()[run_starts] for name in ("slot", "position")
        )
        token_counts = np.minimum(layout.tokens - positions, layout.sequence_length)
        sequences = np.full(
            (len(slots), layout.sequence_length), layout.end_id, layout.dtype
        )
        token_mask = np.arange(layout.sequence_length) < token_counts[:, None]
        sequences[token_mask] = to_byte_buffer(shard["ids"].combine_chunks())[0].view(
            layout.dtype
        )
        write_whole(
            folder,
            _shard_name(shard["shard"][0].as_py()),
            sequences.ravel().view(np.uint8),
        )
        return pa.table(
            {
                "slot": slots,
                "sequence_id": positions // layout.sequence_length,
                "shard": slots // layout.shard_sequences,
                "byte_offset": slots % layout.shard_sequences * layout.stride,
                "n_tokens": token_counts,
                "crc32": np.fromiter(map(zlib.crc32, sequences), np.int64),
            }
        )

    return map_groups(fragments_df, "shard", write_shard, _INDEX_SCHEMA)
