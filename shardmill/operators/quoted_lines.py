"""Reassemble CSV records with multiline quoted fields from files split across tasks.

Whether a line starts inside quotes depends on all preceding lines, which is why Spark's
``multiLine`` option reads each file in a single task. However, a line can only preserve the quote state,
toggle it, or reset it to a fixed value, and the same holds for a block of lines. The first pass summarizes
each block of the multi-block files, a window over the summaries derives each block's initial state, and
the second pass concatenates lines within the task that reads them. Only records that span blocks
are shuffled, and only after their fragments are known to add up to the expected field count.

``from_outside`` and ``from_inside`` indicate whether a line or block ends inside quotes when it
starts outside or inside quotes, respectively.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    isnull,
    last,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from shardmill.functions.csv_syntax import ends_inside_quotes, split_fields
from shardmill.operators.skew import Lookup
from shardmill.operators.tables import union_by_name
from shardmill.schemas import SHARD
from shardmill.sources.arrow_batches import Batches, group_consecutive_rows
from shardmill.sources.scratch import materialize, write_scratch_table
from shardmill.sources.text_files import is_first_line, read_blocks

_BLOCK_KEYS = (SHARD, "block")
_LAYOUT_COLUMNS = ("delimiter", "width", "positions")
_QUOTE_TRANSITION_COLUMNS = ("from_outside", "from_inside")
_BLOCK_DDL = "source_shard string, block bigint"
_SUMMARY_DDL = f"{_BLOCK_DDL}, from_outside boolean, from_inside boolean, closes boolean, cut_short boolean"
_TEXTS_DDL = f"{_BLOCK_DDL}, delimiter string, width int, positions array<int>, ends_in bigint, line_text string"


def read_quoted_records(blocks: DataFrame) -> DataFrame:
    """Read the ``line_text`` of each record after the header, dropping records with an unterminated quote.

    ``blocks`` include their file's ``delimiter``, ``width`` and ``positions``, which are passed through to the
    records. A read failure in any pass produces a null ``line_text`` for that file.
    """
    split_file_lines = _read_lines(
        blocks.filter("block > 0 OR block_end < size"), "delimiter"
    )
    summaries = materialize(
        split_file_lines.select(
            *_BLOCK_KEYS, *_QUOTE_TRANSITION_COLUMNS, "cut_short"
        ).mapInArrow(_summarize_blocks, _SUMMARY_DDL)
    )
    if summaries.isEmpty():
        return _assemble_records(
            blocks.withColumns({"starts_inside": lit(False), "next_close": lit(0)})
        )

    blocks_with_state = materialize(
        blocks.join(_find_spanned_blocks(summaries), list(_BLOCK_KEYS), "left")
    )
    complete_records = _assemble_records(blocks_with_state).filter(isnull("ends_in"))
    boundary_rows = _assemble_records(
        blocks_with_state.dropna(subset="starts_inside")
    ).filter("ends_in IS NOT NULL OR line_text IS NULL")
    parts = write_scratch_table(boundary_rows, "record-parts")
    failures = union_by_name(
        summaries.filter("cut_short").select(SHARD),
        parts.filter(isnull("line_text")).select(SHARD),
    )
    return union_by_name(
        complete_records, _gathered(parts.dropna(subset="line_text")), failures
    )


def _read_lines(blocks: DataFrame, *keep: str) -> DataFrame:
    text = col("line_text")
    delimiter = col("delimiter")
    transitions = {
        name: ends_inside_quotes(text, delimiter, starts_inside=name == "from_inside")
        for name in _QUOTE_TRANSITION_COLUMNS
    }
    return (
        read_blocks(blocks, *keep)
        .filter(~is_first_line())
        .withColumns({**transitions, "cut_short": isnull(text)})
    )


def _assemble_records(blocks_with_state: DataFrame) -> DataFrame:
    blocks = blocks_with_state.fillna({"starts_inside": False, "next_close": 0})
    return (
        _read_lines(blocks, *_LAYOUT_COLUMNS, "starts_inside", "next_close")
        .drop("position")
        .mapInArrow(_assemble_batches, _TEXTS_DDL)
    )


def _gathered(parts: DataFrame) -> DataFrame:
    """Merge well-formed cross-block records. Counts fields first to avoid collecting text between stray quotes."""
    is_continuation = col("block") > col("first_block")
    record_keys = (SHARD, "ends_in")
    first_blocks = Lookup(
        parts.groupBy(*record_keys).agg(F.min("block").alias("first_block")),
        *record_keys,
    )
    text = concat(when(is_continuation, '"').otherwise(""), "line_text")
    num_fields = size(split_fields(text, col("delimiter"))) - is_continuation.cast(
        "int"
    )
    field_counts = (
        first_blocks.attach(parts)
        .groupBy(*record_keys, "width")
        .agg(F.sum(num_fields).alias("fields"))
    )
    well_formed = Lookup(
        field_counts.filter("fields = width").select(*record_keys), *record_keys
    )

    sorted_parts = sort_array(collect_list(struct("block", "line_text")))["line_text"]
    return (
        well_formed.matching(parts)
        .groupBy(*record_keys, *_LAYOUT_COLUMNS)
        .agg(array_join(sorted_parts, "\n").alias("line_text"))
    )


def _quote_states(lines: pa.RecordBatch, starts_inside: bool) -> np.ndarray:
    """Return whether a quote is open before the first line and after each consecutive line."""
    from_outside, from_inside = (
        np.append(starts_inside, lines[name]) for name in _QUOTE_TRANSITION_COLUMNS
    )
    toggle_parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_reset_index = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(toggle_parity)), 0)
    )
    return (from_outside ^ toggle_parity)[last_reset_index] ^ toggle_parity


def _summarize_blocks(batches: Batches) -> Batches:
    """Yield each block's quote state transition and whether it ``closes`` a record that is open at its start."""
    for (shard, block), parts in group_consecutive_rows(batches, *_BLOCK_KEYS):
        from_outside = False
        from_inside = True
        closes_record = False
        is_truncated = False
        for lines in parts:
            from_outside = bool(_quote_states(lines, from_outside)[-1])
            from_inside = bool(_quote_states(lines, from_inside)[-1])
            closes_record = closes_record or lines["from_inside"].false_count > 0
            is_truncated = lines["cut_short"].true_count > 0
        summary = [
            [shard],
            [block],
            [from_outside],
            [from_inside],
            [closes_record],
            [is_truncated],
        ]
        yield pa.record_batch(
            summary,
            names=[*_BLOCK_KEYS, *_QUOTE_TRANSITION_COLUMNS, "closes", "cut_short"],
        )


def _find_spanned_blocks(summaries: DataFrame) -> DataFrame:
    """Return the blocks that contain part of a cross-block record, with ``starts_inside`` and ``next_close``."""
    file_window = Window.partitionBy(SHARD).rowsBetween(Window.unboundedPreceding, -1)
    preceding = file_window.orderBy("block")
    following = file_window.orderBy(desc("block"))
    from_outside, from_inside = map(col, _QUOTE_TRANSITION_COLUMNS)
    toggle_parity = count_if(from_outside & ~from_inside).over(preceding) % 2 == 1
    last_reset_state = last(
        when(from_outside == from_inside, from_outside != col("flipped")),
        ignorenulls=True,
    )
    blocks = summaries.withColumn("flipped", toggle_parity).withColumns(
        {
            "starts_inside": coalesce(last_reset_state.over(preceding), lit(False))
            != col("flipped"),
            "next_close": F.min(when(col("closes"), col("block"))).over(following),
        }
    )
    spans_next_block = from_outside & col("next_close").isNotNull()
    return blocks.filter(col("starts_inside") | spans_next_block).select(
        *_BLOCK_KEYS, "starts_inside", "next_close"
    )


def _texts(
    lines: pa.RecordBatch, end_block: int | None, texts: pa.Array
) -> pa.RecordBatch:
    """Build a record batch from ``texts``, copying the block and layout metadata from their source ``lines``."""
    metadata = lines.select([*_BLOCK_KEYS, *_LAYOUT_COLUMNS]).take(
        np.zeros(len(texts), np.int32)
    )
    end_blocks = pa.repeat(pa.scalar(end_block, pa.int64()), len(texts))
    return metadata.append_column("ends_in", end_blocks).append_column(
        "line_text", texts
    )


def _concat_lines(
    lines: list[pa.Array], end_offsets: np.ndarray | list[int]
) -> pa.Array:
    """Concatenate lines into record strings. ``end_offsets`` are relative to the start of the last array."""
    offsets = np.append(0, np.add(end_offsets, sum(map(len, lines[:-1]))))
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, pa.concat_arrays(lines)),
        pa.scalar("\n", lines[0].type),
    )


def _assemble_batches(batches: Batches) -> Batches:
    for (_, block, is_continuation, next_close), parts in group_consecutive_rows(
        batches, *_BLOCK_KEYS, "starts_inside", "next_close"
    ):
        yield from _assemble_block(parts, block, is_continuation, next_close)


def _assemble_block(
    parts: Batches, block: int, is_continuation: bool, next_close: int
) -> Iterator[pa.RecordBatch]:
    """Yield a block's records. Fragments of a cross-block record have ``ends_in`` set to its last block."""
    in_quotes, pending_lines = is_continuation, []
    for lines in parts:
        if lines["cut_short"].true_count:
            yield _texts(lines, None, lines["line_text"][-1:])
            return
        states = _quote_states(lines, in_quotes)
        in_quotes = states[-1]
        end_offsets = np.flatnonzero(~states[1:]) + 1
        pending_lines.append(lines["line_text"])
        if len(end_offsets):
            records = _concat_lines(pending_lines, end_offsets)
            pending_lines = [lines["line_text"][end_offsets[-1] :]]
            if is_continuation:
                yield _texts(lines, block, records[:1])
                records, is_continuation = records[1:], False
            yield _texts(lines, None, records)
    if in_quotes and next_close:
        yield _texts(
            lines, next_close, _concat_lines(pending_lines, [len(pending_lines[-1])])
        )
