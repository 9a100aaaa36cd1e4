"""Pack documents into training sequences without unnecessary splitting.

Documents longer than a sequence are split into full-length pieces and a remainder. All pieces are
packed using best-fit decreasing: longest piece first, each into the open sequence with the least
free space that fits it. This needs only the piece count per length, so the plan size is bounded by
the capacity, not by the corpus. Tasks then rank the pieces and look up their positions in the plan.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from spreadwatch.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    slice_by_text_bytes,
)
from spreadwatch.llm.corpus import prepare_texts
from spreadwatch.llm.tasks import Batches, map_batches, required_partitions, staged
from spreadwatch.llm.tokens import ENCODE_BYTES, worker_encoder

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class Placement(NamedTuple):
    """An assignment of ``pieces`` equal-length pieces to consecutive sequences.

    Starting at id ``sequence``, every sequence receives ``each`` pieces beginning at ``offset``.
    """

    pieces: int
    each: int
    sequence: int
    offset: int


class BestFitPacker:
    """Best-fit bin packer that indexes open sequences by free space in a segment tree.

    Leaf ``r`` is set if some sequence has ``r`` free tokens. An inner node is set if either child is.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._tree = bytearray(2 * self._leaves)
        self._with_room: dict[int, list[range]] = defaultdict(list)
        self.opened = 0
        self._mark(capacity, 1)

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece in the best-fit sequence or a new one. Return the sequence id and offset."""
        (placement,) = self.place_all(length, 1)
        return placement.sequence, placement.offset

    def place_all(self, length: int, count: int) -> list[Placement]:
        """Place ``count`` pieces of one length, filling sequences with equal free space in bulk."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens fits no sequence of {self._capacity}"
            )
        placements = []
        while count:
            free_space = self._least_room(length)
            # A sequence that receives a piece remains the best fit as long as another piece fits.
            per_sequence = min(free_space // length, count)
            num_sequences = count // per_sequence
            if free_space == self._capacity:
                assigned, self.opened = (
                    range(self.opened, self.opened + num_sequences),
                    self.opened + num_sequences,
                )
            else:
                candidates = self._with_room[free_space].pop()
                assigned = candidates[:num_sequences]
                if unassigned := candidates[num_sequences:]:
                    self._with_room[free_space].append(unassigned)
                self._mark(free_space, bool(self._with_room[free_space]))
            if remaining_space := free_space - per_sequence * length:
                self._with_room[remaining_space].append(assigned)
                self._mark(remaining_space, 1)
            placements.append(
                Placement(
                    per_sequence * len(assigned),
                    per_sequence,
                    assigned.start,
                    self._capacity - free_space,
                )
            )
            count -= placements[-1].pieces
        return placements

    def _least_room(self, length: int) -> int:
        """Return the first set leaf at or after ``length``. The full-capacity leaf is always set."""
        node = self._leaves + length
        while not self._tree[node]:
            while node & 1:
                node >>= 1
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._tree[2 * node])
        return node - self._leaves

    def _mark(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        while node and self._tree[node] != value:
            self._tree[node] = value
            value |= self._tree[node ^ 1]
            node >>= 1


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: str, eos_token_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split every ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``, where ``ids`` holds little-endian uint32 token
    ids. ``tokenizer`` is a definition from ``read_tokenizer``. A null or empty text yields only the
    EOS token. Rows with a null id are dropped, duplicate ids keep the greatest text, and other
    columns are ignored. Empty input yields no pieces.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in slice_by_text_bytes(batch["text"], ENCODE_BYTES):
                token_ids, token_counts = worker_encoder(tokenizer_bc.value).encode(
                    batch["text"][row_slice], eos_token_id
                )
                piece_counts = -(-token_counts // capacity)
                doc_indices = lengths_to_segment_ids(piece_counts)
                piece_indices = concat_ranges(0, piece_counts)
                lengths = np.minimum(
                    token_counts[doc_indices] - piece_indices * capacity, capacity
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": piece_indices * capacity,
                        "length": lengths,
                        "ids": to_binary_array(
                            token_ids.astype("<u4", copy=False),
                            lengths_to_offsets(lengths),
                        ),
                    }
                )

    return map_batches(prepare_texts(docs), tokenize_and_split, _PIECES_SCHEMA)


def pack(
    pieces: DataFrame,
    capacity: int,
    expected_pieces: int | None = None,
    group_size: int = 20_000,
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` on rows of ``doc_id, piece, length``.

    Sequence ids start at 0. Pieces are ranked in hash groups of about ``group_size``, which only
    affect the order of equal-length pieces. ``expected_pieces`` sets the number of groups and may
    be an estimate. The result does not depend on partitioning. Other columns pass through.
    """
    pieces = staged(pieces.drop("sequence_id", "offset"))
    length_counts = sorted(pieces.groupBy("length").count().collect(), reverse=True)
    packer = BestFitPacker(capacity)
    placements = []
    total_pieces = 0
    first_rank_by_length = np.zeros(capacity + 1, np.int64)
    for length, count in length_counts:
        placements += packer.place_all(length, count)
        first_rank_by_length[length], total_pieces = total_pieces, total_pieces + count
    plan_bc = pieces.sparkSession.sparkContext.broadcast(
        (
            first_rank_by_length,
            *np.array(placements, np.int64).reshape(-1, len(Placement._fields)).T,
        )
    )
    num_groups = required_partitions(
        total_pieces if expected_pieces is None else expected_pieces, group_size
    )

    def assign_positions(batches: Batches) -> Batches:
        base_ranks, piece_counts, per_sequence, sequence_ids, offsets = plan_bc.value
        placement_start_ranks = lengths_to_offsets(piece_counts)
        next_rank = 0
        for batch in batches:
            is_piece = batch["offset"].is_null()
            header_indices = np.flatnonzero(~is_piece.to_numpy(zero_copy_only=False))
            run_start_ranks = np.append(
                next_rank, batch["offset"].drop_null().to_numpy()
            )
            run_lengths = np.diff(header_indices, prepend=-1, append=len(batch)) - 1
            next_rank = run_start_ranks[-1] + run_lengths[-1]

            rows = batch.drop_columns(["sequence_id", "offset"]).filter(is_piece)
            lengths = rows["length"].to_numpy()
            ranks = base_ranks[lengths] + concat_ranges(run_start_ranks, run_lengths)
            plan_indices = placement_start_ranks.searchsorted(ranks, "right") - 1
            sequence_deltas, slots = np.divmod(
                ranks - placement_start_ranks[plan_indices], per_sequence[plan_indices]
            )
            rows = rows.append_column(
                "sequence_id", pa.array(sequence_ids[plan_indices] + sequence_deltas)
            )
            yield rows.append_column(
                "offset", pa.array(offsets[plan_indices] + slots * lengths)
            )

    schema = f"{pieces.schema.toDDL()}, sequence_id long, `offset` long"
    return map_batches(
        _sort_with_header_rows(pieces, num_groups), assign_positions, schema
    )


def _sort_with_header_rows(pieces: DataFrame, num_groups: int) -> DataFrame:
    """Sort pieces by hash group (``sequence_id``) and length, with a header row before each length.

    Only header rows have an ``offset``: the number of pieces of that length in earlier groups.
    Unlike a join with these counts, this shuffles the token ids only once.
    """
    group_id = pmod(xxhash64("doc_id", "piece"), lit(num_groups)).cast("int")
    grouped = pieces.withColumn("sequence_id", group_id)
    running_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("sequence_id")
    )
    header_rows = (
        grouped.groupBy("sequence_id", "length")
        .count()
        .select("sequence_id", "length", (running_count - col("count")).alias("offset"))
    )
    return (
        grouped.unionByName(header_rows, allowMissingColumns=True)
        .repartitionById(num_groups, "sequence_id")
        .sortWithinPartitions(
            "sequence_id", "length", desc("offset"), "doc_id", "piece"
        )
    )
