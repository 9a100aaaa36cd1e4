import duckdb
import numpy as np
import pyarrow as pa
import pytest

from spreadwatch.llm import queries
from spreadwatch.llm.digests import DigestArray, probe
from spreadwatch.llm.url_filter import apply_url_rules
from tests.llm.support import write_tables
from tests.support.compare import assert_same_rows


def test_url_verdicts_match_reference_sql(spark, tmp_path):
    hosts = [
        "example.org",
        "A.Example.ORG",
        "badexample.org",
        "org",
        "x.com",
        "x.com:80",
        "É.net",
    ]
    paths = [
        "",
        "/",
        "/es/",
        "/es",
        "/ES/",
        "/en/12?q=/de/",
        "/fr/é",
        "/de/#x",
        "?a://b.org/",
    ]
    urls = [
        f"http://{host}{path}"
        for host in [*hosts, "", ".org", "a.org."]
        for path in paths
    ]
    urls += [
        None,
        "",
        "example.org/es/",
        "://org/\nx",
        urls[0],
        f"s://{'a.' * 5000}com/de/",
    ]
    pages = pa.table({"page_id": range(len(urls)), "url": urls})
    result_df = queries.url_verdicts(spark, write_tables(tmp_path, pages=pages))
    with duckdb.connect() as connection:
        expected = (
            connection.register("pages", pages).sql(queries.URL_VERDICTS_SQL).fetchall()
        )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("max_shipped_bytes", [0, 1 << 20])
def test_map_side_lookup_and_join_return_same_verdicts(spark, max_shipped_bytes):
    rules_df = spark.createDataFrame(
        [
            ("Spam.test", None, "block"),
            ("spam.test", "/ok", "allow"),
            ("a.spam.test", "/", "block"),
            ("both.test", "/", "allow"),
            ("both.test", "/", "block"),
            (None, "/", "block"),
            ("other.test", "/", None),
        ],
        "host string, path string, verdict string",
    )
    expected = [
        ("http://www.spam.test", "spam.test", "block"),
        ("http://spam.test/ok/1", "spam.test/ok", "allow"),
        ("http://spam.test/ok/1", "spam.test/ok", "allow"),
        ("http://a.spam.test/ok", "a.spam.test/", "block"),
        ("http://both.test/x", "both.test/", "block"),
        ("http://both.test", None, "unsure"),
        ("http://other.test/", None, "unsure"),
        (None, None, "unsure"),
    ]
    pages_df = spark.createDataFrame(expected, "url string, rule string, key string")
    result_df = apply_url_rules(pages_df, rules_df, "unsure", max_shipped_bytes)
    assert result_df.columns == ["url", "key", "host", "path", "rule", "verdict"]
    assert_same_rows(result_df.select("url", "rule", "verdict"), expected)
    assert (
        apply_url_rules(
            pages_df.limit(0), rules_df.limit(0), "allow", max_shipped_bytes
        ).collect()
        == []
    )


def test_probe_resolves_digest_collisions_by_key():
    entries = [{"key": key} for key in "abcd"]
    table = pa.record_batch({"digest": [1, 5, 5, 5], "entry": entries})
    matched_indices, matched_entries = probe(
        table, np.array([5, 5, 1, 9, 5]), pa.array([*"dxaab"])
    )
    assert (matched_indices.tolist(), matched_entries.field("key").to_pylist()) == (
        [0, 2, 4],
        [*"dab"],
    )


def test_lookup_covers_all_shards_including_empty_ones(spark):
    entries_df = spark.range(4).selectExpr("string(id) AS key", "id")
    digests = DigestArray.ship(entries_df, size=7, shard_bytes=1)
    keys_df = spark.range(6).selectExpr(
        "id", "array(string(id), 'none', string(id + 1)) AS keys"
    )
    result_df = (
        digests.with_entries(keys_df, "found", keys_df["keys"])
        .orderBy("id")
        .select("found.id")
    )
    assert [sorted(ids) for (ids,) in result_df.collect()] == [
        [0, 1],
        [1, 2],
        [2, 3],
        [3],
        [],
        [],
    ]
