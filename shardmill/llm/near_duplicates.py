"""Group and remove near-duplicate documents by their SimHash fingerprints."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    isnull,
    struct,
    xxhash64,
)

from shardmill.llm.anchor_join import find_spanning_edges
from shardmill.llm.columns import AliasedColumns
from shardmill.operators.connectivity import connected_components
from shardmill.operators.skew import Lookup
from shardmill.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long, keeping the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased, and words are split on ASCII whitespace. Every occurrence of a shingle is
    counted. Text shorter than a shingle is treated as one shingle, and null or blank text has fingerprint 0.
    """

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(value.as_py() or b"", shingle_words) for value in texts],
            pa.int64(),
        )

    return fingerprints(text.cast("binary"))


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and each
    connected component is identified by its smallest ``doc_id``. Texts without words share fingerprint 0
    and are therefore grouped together. Duplicate rows are preserved. ``component_id`` is null only if every
    id in the component is null. Empty input produces empty output.
    """
    fingerprints_df = materialize(
        docs.select("doc_id", simhash(col("text"), shingle_words).alias("fingerprint"))
    )
    grouped_df = _groups(fingerprints_df, col("doc_id"), max_distance).attach(
        fingerprints_df, "left"
    )
    return grouped_df.select(
        "doc_id", "fingerprint", coalesce("leader", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate each ``group_near_duplicates`` group, keeping the row with the smallest ``doc_id`` unchanged.

    Null ids sort last. Ties on ``doc_id`` are broken by a content hash.
    """
    aliased = AliasedColumns(docs)
    key_columns = ("doc_id", "text_hash")
    keyed_df = aliased.rows.withColumns(
        {"doc_id": aliased["doc_id"], "text_hash": xxhash64(aliased["text"])}
    )
    fingerprints_df = materialize(
        keyed_df.select(
            *key_columns, simhash(aliased["text"], shingle_words).alias("fingerprint")
        )
    )
    sort_key = struct(isnull("doc_id").alias("has_no_id"), *key_columns)
    members = (
        _groups(fingerprints_df, sort_key, max_distance)
        .attach(fingerprints_df)
        .withColumn("leads", sort_key == col("leader"))
    )
    duplicate_keys = Lookup(
        members.groupBy(*key_columns, "leads").count().filter("NOT leads OR count > 1"),
        *key_columns,
    )

    deduplicated_df = duplicate_keys.not_matching(keyed_df)
    tied_leaders = Lookup(duplicate_keys.table.filter("leads"), *key_columns)
    if not tied_leaders.is_empty:
        row_number = F.row_number().over(
            Window.partitionBy(*key_columns).orderBy(aliased.content_hash)
        )
        deduplicated_df = deduplicated_df.unionByName(
            tied_leaders.matching(keyed_df)
            .withColumn("copy", row_number)
            .filter("copy = 1")
            .drop("copy")
        )
    return aliased.restore(deduplicated_df)


def _groups(fingerprints_df: DataFrame, sort_key: Column, max_distance: int) -> Lookup:
    """Map each fingerprint in a multi-row group to its ``leader``, the group's minimum ``sort_key``.

    Fingerprints are deduplicated before the similarity search, so exact duplicates add no comparisons.
    """
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("copies")
        )
    )
    components = connected_components(
        find_spanning_edges(distinct_df.select("fingerprint"), max_distance)
    )
    joined_df = distinct_df.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    duplicates_df = joined_df.filter("copies > 1 OR component IS NOT NULL")
    members = materialize(
        duplicates_df.withColumn("component", coalesce("component", "fingerprint"))
    )
    leaders = Lookup(
        members.groupBy("component").agg(F.min("first").alias("leader")), "component"
    )
    return Lookup(
        leaders.attach(members).select("fingerprint", "leader"), "fingerprint"
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])
