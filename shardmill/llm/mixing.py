"""Mix the sources of a corpus to target weights with exact word budgets, using only DataFrame functions.

Each source's documents are ordered by a hash key and assigned prefix sums of their word counts. A source
contributes as many full epochs as fit in its budget, followed by a partial epoch up to the cutoff.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    sequence,
    split,
    try_element_at,
    when,
)

from shardmill.llm.columns import SPACE, AliasedColumns, nested_literal, word_count
from shardmill.llm.prefix_sums import PrefixSums, random_key
from shardmill.operators.skew import Lookup, add_row_number
from shardmill.sources.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a mix.

    ``weights`` maps sources to weights, and unlisted sources are excluded. If it is a sequence, the weights
    are assigned cyclically to the sources in code point order, nulls last. The total budget is ``scale``
    times the corpus word count. Each source is capped at ``max_epochs`` epochs, and any shortfall is
    redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.scale < 0 or self.max_epochs < 1:
            raise ValueError(
                "A recipe needs weights and a scale of 0 or more, and at least one epoch."
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Annotate each row with its contribution to the mix.

    ``size`` is the row's word count and ``taken`` is the number of words sampled from it across all epochs.
    ``source_size`` and ``target`` describe its ``source``. Within a source, ``taken`` sums to the target
    rounded to the nearest word. A null source is its own group. Null or blank text has size 0 and contributes
    nothing. Duplicate rows and ids are counted separately. Empty input produces empty output.
    """
    aliased = AliasedColumns(docs)
    output_columns = {
        name: col(name) for name in ("size", "source_size", "target", "taken")
    }
    return aliased.restore(_build_plan(aliased, config), **output_columns)


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    *,
    epoch_column: str | None = None,
    length_column: str | None = None,
) -> DataFrame:
    """Build the mix described by ``plan_mix``, emitting each row once per epoch in which it is sampled.

    At most one copy per source crosses the budget, and it is truncated after the last word that fits. If
    ``docs`` contains ``length_column``, it is updated to the truncated length in code points. If
    ``epoch_column`` is set, it is added with the zero-based index of each copy of a document.
    """
    aliased = AliasedColumns(docs)
    last_epoch = expr("(taken - 1) div size").cast("int")
    copies = (
        _build_plan(aliased, config)
        .filter("taken > 0")
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
    )
    remaining_words = col("taken") - col("epoch") * col("size")
    is_truncated = remaining_words < col("size")
    truncated_text = _truncate_to_words(aliased["text"], remaining_words)

    output_columns = {
        "text": when(is_truncated, truncated_text).otherwise(aliased["text"])
    }
    if length_column in docs.columns:
        output_columns[length_column] = when(
            is_truncated, length(truncated_text)
        ).otherwise(aliased[length_column])
    if epoch_column:
        output_columns[epoch_column] = col("epoch")
    return aliased.restore(copies, **output_columns)


def _build_plan(aliased: AliasedColumns, config: MixConfig) -> DataFrame:
    sized_df = aliased.rows.withColumns(
        {
            "source": aliased["source"],
            "key": random_key(aliased["doc_id"], config.seed, "mix"),
            "size": word_count(aliased["text"]),
            "content": aliased.content_hash,
        }
    )
    prefix_sums = PrefixSums(sized_df, ["source"])
    sources = _with_weights(
        prefix_sums.group_totals.withColumnRenamed("total", "source_size"),
        config.weights,
    )
    targets = _with_targets(
        materialize(sources), config.scale * prefix_sums.total(), config.max_epochs
    )
    offsets_df = Lookup(targets, "source").attach(
        prefix_sums.with_offsets(sized_df, [aliased["doc_id"], "content"])
    )

    full_epochs = expr("budget div greatest(source_size, 1)")
    cutoff = col("budget") - full_epochs * col("source_size")
    partial_epoch_words = greatest(lit(0), least(col("size"), cutoff - col("offset")))
    return offsets_df.withColumn(
        "taken", full_epochs * col("size") + partial_epoch_words
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_map = nested_literal(
            {name: value for name, value in weights.items() if name is not None},
            "map<string, double>",
        )
        weight = when(isnull("source"), weights.get(None)).otherwise(
            try_element_at(weight_map, "source")
        )
        return sources.withColumn("weight", coalesce(weight, lit(0.0)))
    ranked_df = add_row_number(sources, [], [asc_nulls_last("source")], "rank")
    weight = get(
        nested_literal(list(weights), "array<double>"),
        ((col("rank") - 1) % len(weights)).cast("int"),
    )
    return ranked_df.withColumn("weight", weight).drop("rank")


def _with_targets(
    sources: DataFrame, total_budget: float, max_epochs: int
) -> DataFrame:
    """Allocate word budgets by water-filling, redistributing the excess from capped sources by weight."""
    weight = col("weight")
    capacity = max_epochs * col("source_size")
    words_per_weight, num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > capacity
        stats = sources.agg(
            count_if(is_capped).alias("exhausted"),
            F.sum(when(is_capped, capacity).otherwise(0)).alias("given"),
            F.sum(when(~is_capped, weight)).alias("free_weight"),
        ).first()
        if stats.exhausted == num_capped or not stats.free_weight:
            break
        words_per_weight = max(
            words_per_weight, (total_budget - stats.given) / stats.free_weight
        )
        num_capped = stats.exhausted
    target = least(weight * words_per_weight, capacity.cast("double"))
    return sources.select(
        "source",
        "source_size",
        target.alias("target"),
        F.round(target).cast("long").alias("budget"),
    )


def _truncate_to_words(text: Column, max_words: Column) -> Column:
    """Truncate the text after ``max_words`` words, preserving its original whitespace."""
    tokens = split(text, f"(?<=[^{SPACE}])(?=[{SPACE}])")
    return array_join(F.slice(tokens, 1, max_words.cast("int")), "")
