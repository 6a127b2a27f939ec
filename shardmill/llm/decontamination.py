"""Detect benchmark contamination in documents using only built-in DataFrame functions.

An item's key shingles are its highest-weight shingles, chosen so that the rest cannot reach the similarity
threshold on their own (prefix filtering). Every match therefore contains one. Key shingles are indexed by their
SimHash windows. Documents are fingerprinted with a window width and stride small enough that every shingle
fully contains a window. A document window within the Hamming radius of an item's window gives a candidate
position for that item. If the key shingle occurs there, the passage is verified by exact weighted shingle overlap.

A match that meets the threshold is always found, wherever it was edited. The candidate passage is padded by the
item's length on both sides, so it allows for as many inserted words as the item has words.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    log1p,
    lower,
    min_by,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from shardmill.llm.columns import (
    AliasedColumns,
    compute_once,
    let,
    find_matches,
    shingles,
)
from shardmill.llm.window_index import (
    WIDTHS,
    index_bytes_per_window,
    join_similar_windows,
    window_fingerprints,
)
from shardmill.operators.skew import Lookup
from shardmill.sources.scratch import materialize

_MAX_STRIDE = 4
# A multiple of every possible stride and of every phrase length up to six words.
_REPEAT_PERIOD = 60
_TOLERANCE = 1e-9
_DOC_KEY = ("doc_id", "text_hash")


@dataclass(frozen=True)
class SearchConfig:
    """Match criteria and index settings for the contamination search.

    Words are lowercased runs of letters and digits. A passage's similarity is the IDF-weighted fraction of the
    item's distinct shingles (``shingle_words`` words each) that it contains, so shingles shared by many items
    count less. ``radius`` is the maximum Hamming distance at which a window is verified. The index is
    broadcast in blocks of about ``index_bytes``, plus at most a million keys, and each block requires one scan of
    the documents.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7
    index_bytes: int = 96_000_000

    def __post_init__(self):
        if self.shingle_words <= WIDTHS[0] or self.radius < 0 or self.index_bytes < 1:
            raise ValueError(
                f"Shingles need {WIDTHS[0] + 1} words, the radius 0 bits and the index 1 byte at least."
            )

    @property
    def width(self) -> int:
        """The largest window width that fits in a shingle along with the next word, which can affect its last hash."""
        return max(width for width in WIDTHS if width < self.shingle_words)

    @property
    def stride(self) -> int:
        """The step between document windows, small enough that every shingle contains a window and the next word."""
        return min(_MAX_STRIDE, self.shingle_words - self.width)


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``start_word`` and ``similarity`` for the best match per document and item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``start_word`` is the zero-based position of the
    first shingle that the match shares with the item. Ties go to the earliest match.

    Null texts, and items or documents shorter than a shingle, never match. Duplicate rows in either input count
    once, and items with identical words are all reported. The result is empty if either input is empty.
    """
    return _match_passages(docs, benchmark, config).drop("text_hash")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag, the matched item count ``n_items`` and the maximum ``similarity`` to each row.

    Rows with no match in ``find_benchmark_passages`` get false, 0 and 0.
    """
    aliased = AliasedColumns(docs)
    matches_by_doc = _match_passages(docs, benchmark, config).groupBy(*_DOC_KEY)
    summary = Lookup(
        matches_by_doc.agg(
            count("*").alias("n_items"), F.max("similarity").alias("similarity")
        ),
        *_DOC_KEY,
    )
    return aliased.restore(
        summary.attach(_with_doc_key(aliased), "left"),
        contaminated=isnotnull("n_items"),
        n_items=coalesce("n_items", lit(0)),
        similarity=coalesce("similarity", lit(0.0)),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the rows that contain no benchmark item, unchanged. Rows sharing an ID are distinguished by text."""
    aliased = AliasedColumns(docs)
    contaminated = Lookup(
        _match_passages(docs, benchmark, config).select(*_DOC_KEY).distinct(), *_DOC_KEY
    )
    return aliased.restore(contaminated.not_matching(_with_doc_key(aliased)))


def _with_doc_key(aliased: AliasedColumns) -> DataFrame:
    return aliased.rows.withColumns(
        {"doc_id": aliased["doc_id"], "text_hash": xxhash64(aliased["text"])}
    )


def _tokenize_texts(
    texts: DataFrame, config: SearchConfig, *extra_cols: Column | str
) -> DataFrame:
    words = compute_once(find_matches(lower("text"), r"[\p{L}\p{M}\p{N}]+"))
    return texts.select(*extra_cols, words.alias("words")).filter(
        size("words") >= config.shingle_words
    )


def _match_passages(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig
) -> DataFrame:
    tokenized_items = materialize(
        _tokenize_texts(benchmark, config, "item_id").withColumn(
            "item", xxhash64("words")
        )
    )
    distinct_items = tokenized_items.select("item", "words").distinct()
    tokenized_docs = _tokenize_texts(
        docs.select("doc_id", "text", xxhash64("text").alias("text_hash")),
        config,
        *_DOC_KEY,
    )

    shingle_weights = materialize(_compute_shingle_weights(distinct_items, config))
    candidates = Lookup(_group_shingles_by_weight(shingle_weights), "item").attach(
        _find_candidate_passages(tokenized_docs, shingle_weights, config)
    )
    scored = candidates.withColumn("similarity", compute_once(_similarity(config)))
    matches = scored.filter(col("similarity") >= config.min_similarity - _TOLERANCE)
    best_matches = (
        matches.withColumn("start_word", _first_shared_shingle(config))
        .groupBy(*_DOC_KEY, "item")
        .agg(
            min_by("start_word", struct(-col("similarity"), "start_word")).alias(
                "start_word"
            ),
            F.max("similarity").alias("similarity"),
        )
    )
    matches_with_ids = Lookup(
        tokenized_items.select("item", "item_id").distinct(), "item"
    ).attach(best_matches)
    return matches_with_ids.select(*_DOC_KEY, "item_id", "start_word", "similarity")


def _find_candidate_passages(
    tokenized_docs: DataFrame, shingle_weights: DataFrame, config: SearchConfig
) -> DataFrame:
    """Return each distinct document ``passage`` surrounding a key shingle of an ``item``."""
    index = materialize(
        _item_windows(_select_key_shingles(shingle_weights, config), config)
    )
    num_blocks = max(
        1,
        math.ceil(
            index.count() * index_bytes_per_window(config.radius) / config.index_bytes
        ),
    )
    probes = window_fingerprints(tokenized_docs, [config.width], config.stride)

    block_id = pmod(xxhash64("item", "fingerprint"), lit(num_blocks))
    block_results = [
        materialize(_probe(probes, index.filter(block_id == block), config))
        for block in range(num_blocks)
    ]
    return reduce(DataFrame.unionByName, block_results)


def _select_key_shingles(shingle_weights: DataFrame, config: SearchConfig) -> DataFrame:
    """Select each item's highest-weight shingles until the rest cannot reach ``min_similarity`` on their own."""
    item_window = Window.partitionBy("item")
    cumulative_window = item_window.orderBy("weight", desc("before")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    cumulative_shares = shingle_weights.withColumn(
        "share",
        F.sum("weight").over(cumulative_window) / F.sum("weight").over(item_window),
    )
    # Double the tolerance because a passage's weights are summed in a different order.
    return cumulative_shares.filter(
        col("share") >= config.min_similarity - 2 * _TOLERANCE
    )


def _item_windows(key_shingles: DataFrame, config: SearchConfig) -> DataFrame:
    """Return each key shingle's windows at every ``offset`` below the stride, so one aligns with a document probe."""
    tokenized = key_shingles.select(
        "item", "before", "after", split("shingle", " ").alias("words")
    )
    windows = window_fingerprints(
        tokenized, [config.width], stride=1
    ).withColumnRenamed("start", "offset")
    return (
        windows.filter(col("offset") < config.stride)
        .withColumn("shingle_hash", xxhash64("words"))
        .drop("words")
    )


def _probe(probes: DataFrame, index: DataFrame, config: SearchConfig) -> DataFrame:
    """Join probes to the index map-side, so only the passages around similar windows are shuffled.

    Narrow windows often collide by chance, so a position counts only if the window's full shingle matches.
    If a passage occurs several times in a document, only its first position is kept.
    """
    postings = index.groupBy("width", "fingerprint").agg(
        F.max(greatest("before", "after") + col("offset")).alias("reach"),
        collect_list(struct("item", "offset", "shingle_hash", "before", "after")).alias(
            "holders"
        ),
    )
    window_matches = join_similar_windows(probes, postings, config.radius).filter(
        ~_repeats_earlier_probe()
    )
    shingle_start = col("start") - col("offset")
    doc_shingle_hash = when(
        shingle_start >= 0,
        xxhash64(F.slice("words", shingle_start + 1, config.shingle_words)),
    )
    shingle_matches = window_matches.select(
        *_DOC_KEY, "words", "start", inline("holders")
    ).filter(doc_shingle_hash == col("shingle_hash"))

    passage_start = greatest(shingle_start - col("before"), lit(0))
    passage = F.slice(
        "words", passage_start + 1, shingle_start + col("after") - passage_start
    )
    return shingle_matches.groupBy(*_DOC_KEY, "item", passage.alias("passage")).agg(
        F.min(passage_start).alias("first_word")
    )


def _repeats_earlier_probe() -> Column:
    """Check whether the words within ``reach`` of a probe equal those around the probe one period earlier.

    The earlier probe yields the same passages, so a run of a repeated word or short phrase is only matched at its ends.
    """
    start = col("start") - col("reach")
    length = 2 * col("reach")
    current, previous = (
        F.slice("words", start + 1 - lag, length) for lag in (0, _REPEAT_PERIOD)
    )
    may_repeat = (start >= _REPEAT_PERIOD) & (
        get("words", start) == get("words", start - _REPEAT_PERIOD)
    )
    return when(may_repeat, current == previous).otherwise(False)


def _compute_shingle_weights(items: DataFrame, config: SearchConfig) -> DataFrame:
    """Return each item's distinct shingles, with their inverse document frequency across items as ``weight``.

    ``before`` and ``after`` bound a match in words from the shingle's start, including a margin for insertions.
    """
    shingle_cols = posexplode(shingles(col("words"), config.shingle_words)).alias(
        "offset", "shingle"
    )
    exploded = items.select("item", size("words").alias("length"), shingle_cols)
    offset = col("offset")
    length = col("length")
    margin = col("length")
    item_shingles = exploded.groupBy("item", "shingle").agg(
        F.max(offset + margin).alias("before"),
        F.max(length - offset + margin).alias("after"),
    )
    weights = item_shingles.groupBy("shingle").agg(
        log1p(items.count() / count("*")).alias("weight")
    )
    return Lookup(weights, "shingle").attach(item_shingles)


def _group_shingles_by_weight(shingle_weights: DataFrame) -> DataFrame:
    """Group each item's shingles into ``classes`` of equal weight."""
    grouped = shingle_weights.groupBy("item", "weight").agg(
        collect_list("shingle").alias("shingles")
    )
    return grouped.groupBy("item").agg(
        sort_array(collect_list(struct("weight", "shingles"))).alias("classes")
    )


def _similarity(config: SearchConfig) -> Column:
    def compute_containment(passage_shingles: Column) -> Column:
        def add_weights(acc: Column, group: Column) -> Column:
            num_shared = size(array_intersect(group["shingles"], passage_shingles))
            return array(
                acc[0] + group["weight"] * num_shared,
                acc[1] + group["weight"] * size(group["shingles"]),
            )

        return aggregate(
            "classes", lit([0.0, 0.0]), add_weights, lambda acc: acc[0] / acc[1]
        )

    return let(shingles(col("passage"), config.shingle_words), compute_containment)


def _first_shared_shingle(config: SearchConfig) -> Column:
    def find_position(passage_shingles: Column) -> Column:
        shared_shingles = array_intersect(
            passage_shingles, flatten(col("classes")["shingles"])
        )
        return (
            col("first_word")
            + array_position(passage_shingles, get(shared_shingles, 0))
            - 1
        )

    return let(shingles(col("passage"), config.shingle_words), find_position)
