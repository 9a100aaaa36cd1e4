import hashlib
import random
import re

import pyarrow as pa

from spreadwatch.llm import queries, suffix_index, suffixes
from spreadwatch.llm.suffix_index import SuffixIndex, remove_duplicate_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_table,
    make_documents_df,
    replace_words,
    make_text,
    write_tables,
)


def brute_force_deduplicate(
    texts: list, window_size: int
) -> list[tuple[list[tuple], bytes]]:
    """Remove duplicate byte windows and return each text's removed spans and remaining bytes."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                duplicate_mask[start : start + window_size] = b"x" * window_size
            seen.add(data[start : start + window_size])
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                remaining_bytes,
            )
        )
    return results


def test_query_matches_brute_force_deduplication(spark, tmp_path):
    passage = make_text(30, 1)
    base_text = make_text(200, 2)
    ascii_bytes = make_text(99, 3).encode("ascii", "ignore")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"{make_text(15_000, 4)} {base_text} {make_text(300, 4)}",
    ]
    texts += [
        f"{make_text(n % 20, 100 + n)} {passage} {make_text(n % 7, -n)}"
        for n in range(900)
    ]
    texts += [replace_words(base_text, n % 5, n) for n in range(20)] + [
        make_text(25, 5)
    ] * 600
    texts += [
        f"{delimiter}{ascii_bytes[:99].decode()}{delimiter}" for delimiter in "<>"
    ]
    texts += [ascii_bytes[200:300].decode()] * 2 + [
        ascii_bytes[400:450].decode(),
        ascii_bytes[450:520].decode(),
    ] * 2
    random.Random(0).shuffle(texts)
    rows = [(3 * i - 50, text) for i, text in enumerate(texts)]
    folder = write_tables(tmp_path, documents=make_documents_table(rows[::-1]))
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, remaining_bytes) in zip(
            rows, brute_force_deduplicate(texts, 100)
        )
        for size in [len((text or "").encode())]
    ]
    assert sorted(queries.repeats_removed(spark, folder).collect()) == expected


def test_index_merges_equal_size_levels_and_recovers_from_interruption(spark, tmp_path):
    rng = random.Random(1)
    blocks = ["ab" * 9, "a" * 31, "é" * 7, *(make_text(3, seed) for seed in range(4))]
    texts = ["".join(rng.choices(blocks, k=rng.randrange(9))) for _ in range(60)]
    index, level_sizes = SuffixIndex(spark, str(tmp_path), 40), []
    for batch in range(4):
        rows = list(enumerate(texts[15 * batch : 15 * batch + 15]))
        index.add(
            make_documents_df(
                spark, [*rows, rows[0], (None, texts[-1])], "batch", "start"
            )
        )
        level_sizes.append([len(level) for level in index.levels])
        if batch == 1:
            (tmp_path / "length-40" / "batch-00000002-stopped" / "repeats").mkdir(
                parents=True
            )
            index = SuffixIndex(spark, str(tmp_path), 40)
    assert level_sizes == [[1], [2], [2, 1], [4]]
    cleaned_rows = index.cleaned().orderBy("batch", "doc_id").collect()
    assert [(row.removed, row.kept) for row in cleaned_rows] == brute_force_deduplicate(
        texts, 40
    )
    assert index.cleaned(first_batch=3).count() == 15


def test_texts_are_not_broadcast_despite_small_size_on_disk(
    spark, tmp_path, monkeypatch, capsys
):
    original_by_slices = suffix_index._by_slices

    def by_slices_with_explain(docs_df, *args):
        docs_df.explain()
        return original_by_slices(docs_df, *args)

    monkeypatch.setattr(suffix_index, "_by_slices", by_slices_with_explain)
    SuffixIndex(spark, str(tmp_path)).add(
        make_documents_df(spark, enumerate([make_text(50, 1)] * 100))
    )
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan


def test_duplicates_do_not_stage_one_row_per_suffix_before_comparison(
    spark, monkeypatch
):
    original_staged = suffix_index.staged
    row_counts = {}

    def stage_and_count(df, path):
        staged_df = original_staged(df, path)
        row_counts[path.rpartition("/")[2]] = staged_df.count()
        return staged_df

    monkeypatch.setattr(suffix_index, "staged", stage_and_count)
    texts = [make_text(20_000, 1)] * 2
    cleaned_df = remove_duplicate_substrings(
        make_documents_df(spark, enumerate(texts)), batches=1
    ).orderBy("doc_id")
    assert [
        (row.removed, row.kept) for row in cleaned_df.collect()
    ] == brute_force_deduplicate(texts, 100)
    assert row_counts.pop("findings") > 3 * max(row_counts.values())


def test_deduplicates_passage_too_frequent_for_one_tie_group(spark):
    texts = [
        f"{make_text(1, n)} {make_text(22, -1)} {make_text(1, 10_000 + n)}"
        for n in range(9000)
    ]
    cleaned_df = remove_duplicate_substrings(
        make_documents_df(spark, enumerate(texts)), batches=1
    ).orderBy("doc_id")
    assert [
        (row.removed, row.kept) for row in cleaned_df.collect()
    ] == brute_force_deduplicate(texts, 100)


def test_partial_tie_group_emits_bytes_once_per_row_not_per_window():
    texts = [make_text(40, seed).encode()[:150] for seed in range(50)]
    base_row = {
        "batch": 0,
        "start": 0,
        "length": 150,
        "tie": 1,
        "partial": True,
        "periodic": False,
    }
    rows = [{**base_row, "doc_id": n, "bytes": text} for n, text in enumerate(texts)]
    findings = suffixes.compare_windows(pa.RecordBatch.from_pylist(rows), 100)
    assert findings.columns[-1].to_pylist() == texts


def test_empty_corpus_produces_no_rows(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []
