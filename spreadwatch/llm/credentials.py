"""Detect and mask credentials in text using only built-in Spark functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong matches are
always reported. A weak match, such as a username, an address or a bare key, is reported if an
interval join finds a complementary part within ``max_distance`` characters in the same scope. A
weak secret is also reported if its scope contains an identifier at any distance. A scope is a
paragraph or a ``[section]`` of a config file.

Offsets are in code points, and end offsets are exclusive. Each row is evaluated on its own full
text, even if its ``doc_id`` is null or duplicated. Null text is treated as empty. Other columns
pass through, except that an existing column with the output column's name is replaced. Empty input
produces empty output.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from spreadwatch.llm.corpus import unique_column_name
from spreadwatch.llm.tasks import staged

_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_KEY_CHAR_CLASS = "[A-Za-z0-9/+]"

# Regex for each kind of credential part. Matches of one kind are leftmost and non-overlapping.
PATTERNS = {
    "assign": rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
    "bare_key": (
        rf"(?<!{_KEY_CHAR_CLASS})(?={_KEY_CHAR_CLASS}{{40}}(?!{_KEY_CHAR_CLASS}))"
        r"(?=.{0,39}[0-9])(?=.{0,39}[a-z])(?=.{0,39}[A-Z]).{40}"
    ),
    "url_password": r"(?<=://)[^\s/:@]+:[^\s/@]+(?=@)",
    "login": rf"(?i)(?:user(?:_?name)?|login|account|client_?id|key_?id){_ASSIGNMENT_PATTERN}[\w@.+-]+",
    "endpoint": (
        r"""(?i)\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]+"""
        rf"|(?:host|server|endpoint){_ASSIGNMENT_PATTERN}[\w.-]++(?!://)(?::[0-9]+)?"
    ),
    "new_scope": r"\n[\x20\t\r]*(?=\n|\[[^\]\n]{1,80}\][\x20\t\r]*\n)",
}
STRONG_KINDS = ("assign", "access", "hex")
WEAK_KINDS = ("short_assign", "bare_key", "url_password", "login", "endpoint")
_SECRET_KINDS = ("assign", "hex", "short_assign", "bare_key", "url_password")
_IDENTIFIER_KINDS = ("access", "login")
_MIN_STRONG_VALUE_LENGTH = 8

_SPANS_TYPE = "array<struct<kind:string,start:long,end:long>>"
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_BLOCK_SIZE = 1024


def extract_credential_parts(docs: DataFrame) -> DataFrame:
    """Return all candidate credential parts as ``doc_id, text_hash, scope, kind, start, end``.

    Texts with neither a secret nor a strong match cannot produce findings and are filtered out.
    """
    text = col("text")
    prefilter_patterns = [
        PATTERNS[kind] for kind in PATTERNS if kind in STRONG_KINDS + _SECRET_KINDS
    ]
    matches = (
        docs.select("doc_id", "text")
        .filter(reduce(or_, map(text.rlike, prefilter_patterns)))
        .select(
            "doc_id",
            xxhash64(text).alias("text_hash"),
            inline(concat(*(_extract_match_lengths(text, kind) for kind in PATTERNS))),
        )
        .distinct()
        .repartition(*_DOCUMENT_KEY)
    )
    kind_window = Window.partitionBy(*_DOCUMENT_KEY, "kind").orderBy("number")
    doc_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("end")
    return (
        matches.withColumn("end", F.sum(col("gap") + col("length")).over(kind_window))
        .withColumn("scope", count_if(col("kind") == "new_scope").over(doc_window))
        .filter("kind != 'new_scope'")
        .select(
            *_DOCUMENT_KEY,
            "scope",
            when(col("is_short"), "short_assign").otherwise(col("kind")).alias("kind"),
            (col("end") - col("length")).alias("start"),
            "end",
        )
    )


def _extract_match_lengths(text: Column, kind: str) -> Column:
    """Return the length of each match and of the gap before it. Their running sum gives the offsets."""
    pattern = PATTERNS[kind]
    matches = regexp_extract_all(text, lit(pattern), 0).alias("found")
    segments = arrays_zip(matches, split(text, pattern).alias("before"))

    def build_match_struct(segment: Column, index: Column) -> Column:
        is_short = lit(False)
        if kind == "assign":
            is_short = (
                length(regexp_extract(segment["found"], pattern, 2))
                < _MIN_STRONG_VALUE_LENGTH
            )
        return struct(
            lit(kind).alias("kind"),
            index.alias("number"),
            length(segment["before"]).alias("gap"),
            length(segment["found"]).alias("length"),
            is_short.alias("is_short"),
        )

    return transform(
        F.filter(segments, lambda segment: segment["found"].isNotNull()),
        build_match_struct,
    )


def join_nearby_parts(parts: DataFrame, max_distance: int = 200) -> DataFrame:
    """Pair each ``secret`` with every nearby identifier or endpoint (``other``) in the same scope.

    Paired parts are at most ``max_distance`` characters apart. The range join uses bins of that
    width, so each bin holds a bounded number of parts.
    """

    def explode_bins(df: DataFrame, name: str, margin: int) -> DataFrame:
        first_bin = (col("start") - margin) / max_distance
        last_bin = (col("end") + margin) / max_distance
        return df.select(
            struct(*_DOCUMENT_KEY, "scope").alias("place"),
            explode(sequence(floor(first_bin), floor(last_bin))).alias("cell"),
            struct("kind", "start", "end").alias(name),
        )

    is_secret = col("kind").isin(*_SECRET_KINDS)
    gap = greatest("secret.start", "other.start") - least("secret.end", "other.end")
    return (
        explode_bins(parts.filter(is_secret), "secret", max_distance)
        .join(explode_bins(parts.filter(~is_secret), "other", 0), ["place", "cell"])
        .filter(gap <= max_distance)
        .select("place.*", "secret", "other")
        .distinct()
    )


def filter_secrets_with_identifier(parts: DataFrame) -> DataFrame:
    """Return secrets whose scope contains an identifier, using a semi join on distinct scopes."""
    keyed_parts = parts.withColumn("place", struct(*_DOCUMENT_KEY, "scope"))
    identifier_scopes = (
        keyed_parts.filter(col("kind").isin(*_IDENTIFIER_KINDS))
        .select("place")
        .distinct()
    )
    secrets = keyed_parts.filter(col("kind").isin(*_SECRET_KINDS))
    return secrets.join(identifier_scopes, "place", "left_semi").drop("place")


def with_secret_spans(
    docs: DataFrame, max_distance: int = 200, name: str = "spans"
) -> DataFrame:
    """Add each text's findings as an array of ``kind, start, end``, sorted by start and then kind."""
    parts = staged(extract_credential_parts(docs))
    columns = [*_DOCUMENT_KEY, "kind", "start", "end"]
    nearby = join_nearby_parts(parts, max_distance).select(
        *_DOCUMENT_KEY, inline(array("secret", "other"))
    )
    kind_rank = array_position(lit([*STRONG_KINDS, *WEAK_KINDS]), col("kind"))
    sortable_span = struct(
        "start", kind_rank, struct("kind", "start", "end").alias("span")
    )
    join_key = unique_column_name(docs, f"{name}_key")
    spans_by_doc = (
        parts.filter(col("kind").isin(*STRONG_KINDS))
        .unionByName(filter_secrets_with_identifier(parts))
        .select(*columns)
        .unionByName(nearby)
        .groupBy(struct(*_DOCUMENT_KEY).alias(join_key))
        .agg(sort_array(collect_set(sortable_span))["span"].alias(name))
    )
    return (
        docs.drop(name)
        .withColumn(join_key, struct("doc_id", xxhash64("text").alias("text_hash")))
        .join(staged(spans_by_doc), join_key, "left")
        .withColumn(name, coalesce(name, array().cast(_SPANS_TYPE)))
        .drop(join_key)
    )


def masked(
    docs: DataFrame, mask: str = "[SECRET]", max_distance: int = 200
) -> DataFrame:
    """Replace each group of overlapping findings in ``text`` with ``mask``. Null text stays null."""
    spans_col = unique_column_name(docs, "spans")
    slices_col = unique_column_name(docs, "cuts")
    starts = sort_array(col(spans_col)["start"])
    ends = sort_array(col(spans_col)["end"])
    # Indexing a string by character scans from its start, so split the text into blocks first.
    # Emitting the blocks from a generator (explode) ensures they are computed only once.
    slices = struct(
        regexp_extract_all("text", lit(f"(?s).{{1,{_BLOCK_SIZE}}}"), 0).alias("blocks"),
        array_prepend(ends, lit(0).cast("long")).alias("starts"),
        array_append(starts, length("text").cast("long")).alias("ends"),
    )

    def extract_substring(start: Column, end: Column) -> Column:
        first_block = floor(start / _BLOCK_SIZE)
        last_block = floor(end / _BLOCK_SIZE)
        blocks = F.slice(
            col(slices_col)["blocks"], first_block + 1, last_block - first_block + 1
        )
        substring = array_join(blocks, "").substr(start % _BLOCK_SIZE + 1, end - start)
        return when(start <= end, substring)

    # The n-th sorted end precedes the next sorted start exactly where no span covers the text.
    unmasked_segments = zip_with(
        col(slices_col)["starts"], col(slices_col)["ends"], extract_substring
    )
    return (
        with_secret_spans(docs, max_distance, spans_col)
        .withColumn(slices_col, explode(array(when(size(spans_col) > 0, slices))))
        .withColumn("text", coalesce(array_join(unmasked_segments, mask), "text"))
        .drop(spans_col, slices_col)
    )
