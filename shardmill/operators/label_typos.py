"""Find misspelled regions and categories that survive normalization and fragment report groups.

Blocking avoids an all-pairs comparison: two labels within ``MAX_EDITS`` edits are guaranteed to
share a *block*. Blocks with many frequent labels, such as numbered codes, skip pairwise comparison.
Their labels are expanded into wildcard *patterns*, and only the most frequent label per pattern is
kept as a candidate. Both paths are exact, and the work per label does not grow with the number of
labels.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    count,
    explode,
    flatten,
    floor,
    greatest,
    left,
    levenshtein,
    lit,
    reverse,
    right,
    sequence,
    shiftright,
    split,
    struct,
    substr,
    transform,
    xxhash64,
    zip_with,
)

from shardmill.functions.parsing import has_text
from shardmill.operators.cleaning import normalize_category, normalize_region
from shardmill.operators.skew import Lookup
from shardmill.operators.tables import (
    filter_without_pushdown,
    repartition_for_parallelism,
    union_by_name,
)
from shardmill.sources.scratch import materialize

MAX_EDITS = 2
# A suggestion must be at least this many times as frequent as the label it corrects.
MIN_RATIO = 10
# Blocks with more than this many frequent labels use wildcard pattern matching.
MAX_BLOCK_LABELS = 100

_NORMALIZERS = {"region": normalize_region, "category": normalize_category}
_NUM_SEGMENTS = MAX_EDITS + 1
_TYPICAL_CORE_LENGTH = 8
_LABEL_COLUMNS = ("column_name", "label", "records")


def _label_counts(records: DataFrame) -> DataFrame:
    spelling_counts = [
        normalize(
            records.groupBy(
                lit(name).alias("column_name"), col(name).alias("label")
            ).count(),
            "label",
        )
        for name, normalize in _NORMALIZERS.items()
    ]
    return (
        union_by_name(*spelling_counts)
        .filter(has_text("label"))
        .groupBy("column_name", "label")
        .agg(F.sum("count").alias("records"), count("*").alias("spellings"))
    )


def _explode_range(start: Column | int, stop: Column | int) -> Column:
    """Generate one row per integer from ``start`` to ``stop``, inclusive."""
    return explode(sequence(lit(start), lit(stop)))


def _add_blocking_keys(labels: DataFrame, tolerance: int) -> DataFrame:
    """Return one row per label and ``block`` key, hashing segments for each length and shift within ``tolerance``.

    With ``MAX_EDITS + 1`` segments, at least one appears unchanged in any label within ``MAX_EDITS`` edits.
    """

    def hash_segments(length: Column, shift: Column) -> Column:
        width = floor(length / _NUM_SEGMENTS).cast("int")
        segments = [
            substr("label", width * index + shift + 1, width)
            for index in range(_NUM_SEGMENTS)
        ]
        return array(
            *[
                xxhash64("column_name", length, lit(index), text)
                for index, text in enumerate(segments)
            ]
        )

    offsets = sequence(lit(-tolerance), lit(tolerance))
    nested_keys = transform(
        offsets,
        lambda delta: transform(
            offsets, lambda shift: hash_segments(F.length("label") + delta, shift)
        ),
    )
    return labels.select(
        *_LABEL_COLUMNS,
        explode(array_distinct(flatten(flatten(nested_keys)))).alias("block")
    )


def _common_prefix_length(text: Column) -> Column:
    """Compute the common prefix length of a group of equal-length strings by comparing its min and max."""
    char_matches = zip_with(
        split(F.min(text), ""), split(F.max(text), ""), lambda low, high: low == high
    )
    return greatest(array_position(char_matches, False) - 1, lit(0)).cast("int")


def _find_oversized_blocks(frequent_labels: DataFrame, limit: int) -> DataFrame:
    """Return blocks with over ``limit`` frequent labels, with their common prefix (``head``) and suffix (``tail``).

    The pattern count is quadratic in the length of the *core* between the affixes, so the limit scales likewise.
    """
    blocks = frequent_labels.groupBy("block").agg(
        count("*").alias("labels"),
        F.max(F.length("label")).alias("length"),
        left(F.min("label"), _common_prefix_length(col("label"))).alias("head"),
        right(F.min("label"), _common_prefix_length(reverse("label"))).alias("tail"),
    )
    core_length = col("length") - F.length("head") - F.length("tail")
    scale_factor = greatest(core_length / _TYPICAL_CORE_LENGTH, lit(1)) ** 2
    return blocks.filter(col("labels") > limit * scale_factor).select(
        "block", "head", "tail"
    )


def _strip_common_affixes(block_labels: DataFrame, tolerance: int) -> DataFrame:
    """Enumerate ways to strip a block's affixes from a label, with the remainder (``rest``) and cost (``edits``)."""
    cores = block_labels.withColumns({"rest": col("label"), "edits": lit(0)})
    for affix, take_affix, take_rest in [("head", left, right), ("tail", right, left)]:
        cores = cores.withColumn(
            "size",
            _explode_range(F.length(affix) - tolerance, F.length(affix) + tolerance),
        )
        cores = cores.filter(col("size").between(0, F.length("rest")))
        cores = cores.withColumn(
            "cost", levenshtein(take_affix("rest", "size"), affix, MAX_EDITS)
        )
        cores = filter_without_pushdown(
            cores, col("cost").between(0, MAX_EDITS - col("edits"))
        ).withColumns(
            {
                "rest": take_rest("rest", F.length("rest") - col("size")),
                "edits": col("edits") + col("cost"),
            }
        )
    return cores


def _generate_wildcard_patterns(cores: DataFrame) -> DataFrame:
    """Return one row per hashed ``pattern`` of a core, with one wildcard per edit, up to ``MAX_EDITS``.

    A wildcard matches zero or one character, so a shared pattern bounds the edit distance between labels.
    """
    levels = [cores.withColumn("before", col("block"))]
    for _ in range(MAX_EDITS):
        # Even positions insert a wildcard between characters; odd positions replace a character.
        expanded = (
            levels[-1]
            .filter(col("edits") < MAX_EDITS)
            .withColumn("gap", _explode_range(0, 2 * F.length("rest")))
        )
        prefix_hash = xxhash64("before", left("rest", shiftright("gap", 1)))
        remainder = substr("rest", shiftright(col("gap") + 1, 1) + 1)
        levels.append(
            expanded.withColumns(
                {"before": prefix_hash, "rest": remainder, "edits": col("edits") + 1}
            )
        )
    return union_by_name(*levels).select(
        *_LABEL_COLUMNS, "edits", xxhash64("before", "rest").alias("pattern")
    )


def _find_candidate_matches(labels: DataFrame, crowded_block: int) -> DataFrame:
    """Pair labels with frequent candidates (``offer``) at most ``edits`` away, always including the best match."""
    candidate = struct(
        (-col("records")).alias("rarity"), col("label").alias("suggestion")
    )
    probe_labels = _add_blocking_keys(
        repartition_for_parallelism(labels, "label"), MAX_EDITS
    )
    frequent_labels = _add_blocking_keys(labels.filter(col("records") >= MIN_RATIO), 0)
    oversized_blocks = Lookup(
        _find_oversized_blocks(frequent_labels, crowded_block), "block"
    )
    block_lookup = Lookup(
        oversized_blocks.not_matching(frequent_labels).select(
            "block", candidate.alias("offer")
        ),
        "block",
    )
    block_matches = block_lookup.attach(probe_labels).withColumn(
        "edits", levenshtein("label", "offer.suggestion", MAX_EDITS)
    )
    if oversized_blocks.is_empty:
        return block_matches
    candidate_patterns = _generate_wildcard_patterns(
        _strip_common_affixes(oversized_blocks.attach(frequent_labels), 0)
    )
    pattern_lookup = Lookup(
        candidate_patterns.groupBy("pattern").agg(F.min(candidate).alias("offer")),
        "pattern",
    )
    return union_by_name(
        block_matches,
        pattern_lookup.attach(
            _generate_wildcard_patterns(
                _strip_common_affixes(oversized_blocks.attach(probe_labels), MAX_EDITS)
            )
        ),
    )


def label_typo_map(
    records: DataFrame, crowded_block: int = MAX_BLOCK_LABELS
) -> DataFrame:
    """Map each normalized region and category in the raw records to its likely correction, if any.

    The ``suggestion`` is chosen among labels at least ``MIN_RATIO`` times as frequent, by fewest
    ``edits``, then highest record count, then lexicographic order. Suggestions are not chained.
    """
    labels = materialize(_label_counts(records))
    meets_min_ratio = -col("offer.rarity") >= MIN_RATIO * col("records")
    candidates = _find_candidate_matches(labels, crowded_block).filter(
        meets_min_ratio & (col("edits") >= 0)
    )
    best_matches = candidates.groupBy("column_name", "label").agg(
        F.min(struct("edits", "offer")).alias("best")
    )
    return labels.join(best_matches, ["column_name", "label"], "left").select(
        *labels.columns, "best.offer.suggestion", "best.edits"
    )
