"""An exact Jaccard self-join on word n-grams, using vertical partitioning (Rong et al., 2017).

N-grams are ordered globally by ascending document frequency, and that order is split into
fragments. A document's n-grams in one fragment form a *segment*. The overlap of two documents is
computed per segment, in whichever tasks hold those segments, and summed per pair.

Nothing is sampled or capped. These optimisations do not affect the result:

- N-grams unique to one document count towards its set size and are then dropped.
- Documents with identical sets are represented by the one with the smallest id.
- Prefix filtering compares two documents only if they share an n-gram with enough n-grams
  remaining in both.
- Clustering first compares the documents containing an n-gram with one leader, then only the
  pairs that are still unconnected. A large cluster of near duplicates thus has roughly linear cost.

Texts are tokenised on ASCII whitespace, with A-Z lower-cased, and n-grams are compared by 64-bit
hash. A text with fewer words than the width is one n-gram. A null text, or one without words, has
an empty set and matches nothing. Rows with a null id are dropped, and the rest are deduplicated by
id, keeping the greatest text. Texts are not truncated, other columns are ignored, and empty input
produces empty output.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    min_by,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from spreadwatch.llm.arrays import (
    flatten_list_array,
    to_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
    slice_by_text_bytes,
)
from spreadwatch.llm.components import connected_components
from spreadwatch.llm.corpus import prepare_texts, deduplicate_by_id
from spreadwatch.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    required_partitions,
    staged,
)
from spreadwatch.llm.words import joined, hash_whitespace_words
from spreadwatch.sources.scratch import temporary_folder

_ROUTING_BATCH_BYTES = 4 << 20
_NGRAMS_PER_TASK = 1_500_000
_FRAGMENTS_PER_DOUBLING = 4
_DOCS_PER_TILE = 256

# N-grams and their document ids are shuffled in bundles, one per non-empty target partition.
_BUNDLES_SCHEMA = "part int, doc_ids array<long>, grams array<long>"


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus prepared for the self-join, with tables staged in the shared checkpoint folder."""

    threshold: Fraction
    sizes: DataFrame
    copies: DataFrame
    segments: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, width: int = 5, threshold: str | float = "0.8"
    ) -> JaccardJoin:
        """Prepare a join of the documents whose Jaccard similarity is at least ``threshold``."""
        min_similarity = Fraction(str(threshold))
        if not 0 < min_similarity <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        texts = prepare_texts(docs)
        sizes = staged(_sizes(texts, width))
        parts = required_partitions(
            sizes.agg(F.sum("size")).first()[0], _NGRAMS_PER_TASK
        )
        parts = max(parts, docs.sparkSession.sparkContext.defaultParallelism)
        with temporary_folder(docs.sparkSession, "grams") as folder:
            # Salts depend on row order, so sort to keep task retries deterministic.
            sorted_texts = texts.sortWithinPartitions("doc_id")
            shared_ngrams = staged(
                _find_shared_ngrams(sorted_texts, width, parts), f"{folder}/shared"
            )
            sets = staged(
                _build_candidate_sets(shared_ngrams, sizes, parts, min_similarity),
                f"{folder}/sets",
            )
            duplicates = staged(_find_exact_duplicate_pairs(sets))
            distinct_sets = sets.join(
                duplicates.select(col("b").alias("doc_id")), "doc_id", "anti"
            )
            postings = distinct_sets.select(
                "doc_id", "size", explode("grams").alias("gram")
            )
            doc_freqs = staged(
                postings.groupBy("gram").count().filter("count > 1"), f"{folder}/counts"
            )
            segments = staged(
                _build_prefix_segments(postings.join(doc_freqs, "gram"), min_similarity)
            )
        return cls(min_similarity, sizes, duplicates, segments)

    def pairs(self) -> DataFrame:
        """Return all similar pairs of distinct sets as ``a, b, overlap, jaccard`` with ``a < b``.

        A set is identified by its smallest document id ``a``; ``copies`` lists its duplicates ``b``.
        """
        postings = self._holders(self._lists()).withColumn("group", col("doc_id"))
        return self._links(self._across_groups(postings, postings))

    def groups(self) -> DataFrame:
        """Cluster similar documents and return ``doc_id, n_shingles, component_id``.

        ``component_id`` is the smallest id in the connected component, or ``doc_id`` if unmatched.
        """
        postings = staged(
            self._holders(self._lists()).filter("doc_id != leader.doc_id")
        )
        posting = struct("doc_id", "size", "rest")
        leader_edges = staged(
            self._links(self._viable(postings, posting, col("leader"))).select("a", "b")
        )

        initial_components = staged(connected_components(leader_edges))
        grouped = postings.filter("holders > 2")
        for group_col, node_col in (
            ("group", "doc_id"),
            ("leading_group", "leader.doc_id"),
        ):
            grouped = (
                grouped.withColumn("node", col(node_col))
                .join(initial_components, "node", "left")
                .withColumn(group_col, coalesce("component", "node"))
                .drop("node", "component")
            )
        unconnected = grouped.filter("group != leading_group")
        cross_edges = staged(
            self._links(self._across_groups(unconnected, grouped)).select("a", "b")
        )

        components = connected_components(
            leader_edges.union(cross_edges).union(self.copies)
        ).withColumnRenamed("node", "doc_id")
        return self.sizes.join(components, "doc_id", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("component", "doc_id").alias("component_id"),
        )

    def _prefixes(self) -> DataFrame:
        return self.segments.select("doc_id", "size", inline("prefix"))

    def _lists(self) -> DataFrame:
        """Summarise the posting list of each n-gram that occurs in multiple prefixes.

        The leader is the document with the fewest n-grams preceding that n-gram.
        """
        leader_order = struct(col("size") - col("rest"), "doc_id")
        summaries = (
            self._prefixes()
            .groupBy("gram")
            .agg(
                min_by(struct("doc_id", "size", "rest"), leader_order).alias("leader"),
                F.count("*").alias("holders"),
                F.min("size").alias("least_size"),
            )
        )
        return staged(summaries.filter("holders > 1"))

    def _holders(self, summaries: DataFrame) -> DataFrame:
        """Return the postings whose n-gram could be the first one shared by a similar pair."""
        postings = self._prefixes().join(summaries, "gram")
        return postings.filter(
            self._enough(col("rest"), col("size") + col("least_size"))
        )

    def _enough(self, overlap: Column, size_sum: Column) -> Column:
        return _meets_ratio(overlap, self.threshold, size_sum - overlap)

    def _viable(self, df: DataFrame, left: Column, right: Column) -> DataFrame:
        size_sum = left["size"] + right["size"]
        return df.filter(
            self._enough(least(left["rest"], right["rest"]), size_sum)
        ).select(
            least(left["doc_id"], right["doc_id"]).alias("a"),
            greatest(left["doc_id"], right["doc_id"]).alias("b"),
            size_sum.alias("sizes"),
        )

    def _across_groups(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Return candidate pairs across groups, splitting long posting lists into tiles."""
        num_tiles = ceil(col("holders") / _DOCS_PER_TILE)
        posting = struct("doc_id", "size", "rest", "group")
        all_tiles = explode(sequence(lit(0), num_tiles - 1))
        doc_tile = pmod(xxhash64("doc_id"), num_tiles)
        pairs = left.select("gram", all_tiles.alias("tile"), posting.alias("one")).join(
            right.select("gram", doc_tile.alias("tile"), posting.alias("other")),
            ["gram", "tile"],
        )
        return self._viable(
            pairs.filter("one.group != other.group"), col("one"), col("other")
        )

    def _links(self, candidates: DataFrame) -> DataFrame:
        """Sum each pair's overlap across fragments and keep the pairs that meet the threshold."""
        segments_a, segments_b = (
            self.segments.select("doc_id", "fragment", "grams").toDF(
                side, "fragment", f"of_{side}"
            )
            for side in "ab"
        )
        overlap = col("overlap")
        size_sum = col("sizes")
        return (
            candidates.distinct()
            .join(segments_b, "b")
            .join(segments_a, ["a", "fragment"])
            .groupBy("a", "b", "sizes")
            .agg(F.sum(size(array_intersect("of_a", "of_b"))).alias("overlap"))
            .filter(self._enough(overlap, size_sum))
            .select(
                "a", "b", "overlap", (overlap / (size_sum - overlap)).alias("jaccard")
            )
        )


def remove_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: str | float = "0.8"
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns."""
    clusters = JaccardJoin.of(docs, width, threshold).groups()
    duplicate_ids = staged(clusters.filter("doc_id != component_id").select("doc_id"))
    return deduplicate_by_id(docs).join(duplicate_ids, "doc_id", "anti")


def _meets_ratio(count: Column, min_ratio: Fraction, total: Column) -> Column:
    return count.cast("long") * min_ratio.denominator >= total * min_ratio.numerator


def _hash_ngram_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct n-gram hashes, and the count per text."""
    words, word_counts = hash_whitespace_words(texts)
    window_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    # Zero-pad each text so that one shorter than the width still fills a window.
    padded = np.insert(words, np.repeat(lengths_to_offsets(word_counts)[1:], width), 0)
    grams = padded[:-width]
    for offset in range(1, width):
        grams = joined(grams, padded[offset : offset - width])
    grams = grams[
        concat_ranges(lengths_to_offsets(word_counts + width)[:-1], window_counts)
    ]
    text_indices = lengths_to_segment_ids(window_counts)
    keys = grams + mix64(text_indices.view(np.uint64))
    order = np.argsort(keys)
    is_first = np.zeros(len(keys), bool)
    is_first[order[find_runs(keys[order])[0]]] = True
    return grams[is_first], np.bincount(text_indices[is_first], minlength=len(texts))


def _sizes(texts: DataFrame, width: int) -> DataFrame:
    def count_ngrams(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in slice_by_text_bytes(batch["text"]):
                _, sizes = _hash_ngram_sets(batch["text"][chunk], width)
                yield pa.record_batch({"doc_id": batch["doc_id"][chunk], "size": sizes})

    return map_batches(texts, count_ngrams, "doc_id long, size long")


def _find_shared_ngrams(texts: DataFrame, width: int, parts: int) -> DataFrame:
    """Return the n-grams that occur in multiple documents, bundled by document partition."""

    def partition_batches(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in slice_by_text_bytes(batch["text"], _ROUTING_BATCH_BYTES):
                yield _partition_ngrams(batch[chunk], width, parts)

    def filter_shared(partition: pa.Table) -> pa.Table:
        grams = flatten_list_array(partition["grams"])[0]
        doc_ids = flatten_list_array(partition["doc_ids"])[0]
        order = np.argsort(grams)
        _, doc_freqs = find_runs(grams[order])
        shared_indices = np.sort(order[np.repeat(doc_freqs > 1, doc_freqs)])
        partition_keys = mix64(doc_ids[shared_indices].view(np.uint64))
        return pa.table(
            _bundle_by_partition(
                partition_keys, parts, doc_ids[shared_indices], grams[shared_indices]
            )
        )

    bundles = map_batches(texts, partition_batches, _BUNDLES_SCHEMA).repartitionById(
        parts, "part"
    )
    return map_groups(bundles, "part", filter_shared, _BUNDLES_SCHEMA)


def _partition_ngrams(batch: pa.RecordBatch, width: int, parts: int) -> pa.RecordBatch:
    """Hash-partition the batch's n-grams, returning one row per target partition.

    Two postings in any partition prove that an n-gram is shared. To limit skew, an n-gram that is
    frequent in this batch sends only two to its hash partition and the rest to one salted partition.
    """
    sets = (
        _hash_ngram_sets(batch["text"][chunk], width)
        for chunk in slice_by_text_bytes(batch["text"])
    )
    grams, sizes = map(np.concatenate, zip(*sets))
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), sizes)
    order = np.argsort(grams)
    starts, doc_freqs = find_runs(grams[order])
    partition_keys = grams.copy()
    salted_indices = order[
        concat_ranges(starts[doc_freqs >= 4] + 2, doc_freqs[doc_freqs >= 4] - 2)
    ]
    partition_keys[salted_indices] = joined(
        grams[salted_indices], doc_ids[:1].view(np.uint64)
    )
    return _bundle_by_partition(partition_keys, parts, doc_ids, grams)


def _bundle_by_partition(
    partition_keys: np.ndarray, parts: int, doc_ids: np.ndarray, grams: np.ndarray
) -> pa.RecordBatch:
    partition_keys = (partition_keys % np.uint64(parts)).astype(
        np.min_scalar_type(parts)
    )
    order = np.argsort(partition_keys, kind="stable")
    starts, counts = find_runs(partition_keys[order])
    return pa.record_batch(
        {
            "part": partition_keys[order[starts]].astype(np.int32),
            "doc_ids": to_list_array(doc_ids[order], counts),
            "grams": to_list_array(grams[order].view(np.int64), counts),
        }
    )


def _build_candidate_sets(
    shared_ngrams: DataFrame, sizes: DataFrame, parts: int, threshold: Fraction
) -> DataFrame:
    """Return the documents with enough shared n-grams to reach the threshold.

    Documents whose n-grams are all shared also get a digest, for exact duplicate detection.
    """

    def group_by_document(partition: pa.Table) -> pa.Table:
        grams = flatten_list_array(partition["grams"])[0]
        doc_ids = flatten_list_array(partition["doc_ids"])[0]
        order = np.lexsort((grams, doc_ids))
        starts, counts = find_runs(doc_ids[order])
        return pa.table(
            {
                "doc_id": doc_ids[order[starts]],
                "grams": to_list_array(grams[order], counts),
            }
        )

    digest = struct(xxhash64("grams"), xxhash64("size", "grams"))
    by_document = shared_ngrams.repartitionById(parts, "part")
    return (
        map_groups(
            by_document, "part", group_by_document, "doc_id long, grams array<long>"
        )
        .join(sizes, "doc_id")
        .filter(_meets_ratio(size("grams"), threshold, col("size")))
        .withColumn("digest", when(size("grams") == col("size"), digest))
    )


def _find_exact_duplicate_pairs(sets: DataFrame) -> DataFrame:
    members = sets.filter("digest IS NOT NULL").select(
        "digest", col("doc_id").alias("b")
    )
    id_ranges = members.groupBy("digest").agg(
        F.min("b").alias("a"), F.max("b").alias("last")
    )
    return (
        members.join(staged(id_ranges.filter("a < last")), "digest")
        .filter("a < b")
        .select("a", "b")
    )


def _build_prefix_segments(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Collect the ``grams`` and ``prefix`` of each document and fragment.

    ``prefix`` holds the n-grams that could be the first one shared by a similar pair, and ``rest``
    counts the document's n-grams from that one onwards. Most n-grams are rare, so fragments widen
    with document frequency.
    """
    position = col("count") + col("gram") / 2.0**64 + 0.5
    fragment = floor(log2(position) * _FRAGMENTS_PER_DOUBLING)
    descending_window = Window.partitionBy("doc_id").orderBy(
        desc("count"), desc("gram")
    )
    in_prefix = _meets_ratio(col("rest"), threshold, col("size"))
    return (
        postings.withColumn("rest", row_number().over(descending_window))
        .groupBy("doc_id", "size", fragment.alias("fragment"))
        .agg(
            collect_list("gram").alias("grams"),
            collect_list(when(in_prefix, struct("gram", "rest"))).alias("prefix"),
        )
    )
