"""Write a corpus as packed token sequences in training order.

Documents are tokenized once, concatenated in a seeded random order, and split into fixed-length
sequences. A keyed Feistel permutation assigns each sequence a global slot, and each range of slots is
written to a headerless file with a fixed stride. A trainer reads the files sequentially and can resume
from any step by computing its file and byte offset.
"""

from __future__ import annotations

import json
import math
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from shardmill.llm.feistel import FeistelPermutation
from shardmill.llm.prefix_sums import PrefixSums, random_key, sum_within_ranges
from shardmill.llm.tokenizing import Tokenizer
from shardmill.sources.filesystem import (
    list_names,
    escape_glob_path,
    resolve_arrow_filesystem,
    qualified_path,
)
from shardmill.sources.scratch import eager_shuffle_cleanup, write_scratch_table

LAYOUT_FILE = "layout.json"
INDEX_FOLDER = "index"

_CHUNK_SCHEMA = pa.schema(
    {"slot": pa.int64(), "at": pa.int32(), "doc_id": pa.int64(), "tokens": pa.binary()}
)
_INDEX_SCHEMA = pa.schema(
    {
        "slot": pa.int64(),
        "sequence": pa.int64(),
        "file": pa.string(),
        "byte_offset": pa.int64(),
        "n_tokens": pa.int32(),
        "crc32": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate a sequence in a shard folder."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_of_text: int
    seed: int

    @classmethod
    def read(cls, folder: str) -> ShardLayout:
        """Read a folder's layout file. It is written last, so it only exists once the output is complete."""
        files, root = resolve_arrow_filesystem(folder)
        with files.open_input_stream(f"{root}/{LAYOUT_FILE}") as stream:
            return cls(**json.loads(stream.read()))

    @property
    def n_sequences(self) -> int:
        """The number of sequences. The last one is padded to full length with ``end_of_text``."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """The number of shard files. Only the last may be partially filled."""
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def order(self) -> FeistelPermutation:
        """The permutation that maps a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.n_sequences, self.seed)

    def locate(self, slot: int) -> tuple[str, int]:
        """Return the file name and byte offset of a slot."""
        shard, row = divmod(slot, self.sequences_per_shard)
        return f"shard-{shard:07d}.bin", row * self.stride


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    *,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    seed: int = 0,
    passes: int = 2,
) -> DataFrame:
    """Write token shards and their index to a new or empty ``folder``, and return the index.

    The index has one row per sequence: its ``slot``, its position in the stream (``sequence``), its ``file`` and
    ``byte_offset``, its ``n_tokens`` before padding, the ``crc32`` of its bytes and the ``doc_ids`` it contains.

    The output depends only on the rows and the seed, and files become visible only when complete, so tasks
    are safe to retry. Null or empty texts add no tokens, long texts span multiple sequences, and rows are
    not deduplicated. Empty input produces a layout with no shard files.

    Writing is split into ``passes`` passes over the tokens, so each shuffle only needs space for a fraction
    of the data.
    """
    spark = docs.sparkSession
    if min(sequence_length, sequences_per_shard, passes) < 1:
        raise ValueError(
            "Sequences and shards cannot be empty, and writing takes at least one pass."
        )
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    folder = qualified_path(spark, folder)

    tokens_df, n_tokens = _build_token_stream(docs, tokenizer, seed)
    layout = ShardLayout(
        n_tokens,
        sequence_length,
        sequences_per_shard,
        tokenizer.dtype.str,
        tokenizer.end_of_text,
        seed,
    )
    shards_per_pass = max(1, math.ceil(layout.n_shards / passes))
    with eager_shuffle_cleanup(spark):
        for first_shard in range(0, max(1, layout.n_shards), shards_per_pass):
            index_df = _write_shards(
                tokens_df,
                folder,
                layout,
                range(first_shard, first_shard + shards_per_pass),
            )
            index_df.write.parquet(f"{folder}/{INDEX_FOLDER}", mode="append")

    files, root = resolve_arrow_filesystem(folder)
    with files.open_output_stream(f"{root}/{LAYOUT_FILE}") as output:
        output.write(json.dumps(asdict(layout), indent=2).encode())
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        escape_glob_path(f"{folder}/{INDEX_FOLDER}")
    )


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``first_slot``. Does not require a Spark session."""
    layout = ShardLayout.read(folder)
    files, root = resolve_arrow_filesystem(folder)
    slot = first_slot
    while slot < layout.n_sequences:
        name, offset = layout.locate(slot)
        count = min(
            layout.sequences_per_shard - offset // layout.stride,
            layout.n_sequences - slot,
        )
        with files.open_input_file(f"{root}/{name}") as stream:
            stream.seek(offset)
            for _ in range(count):
                yield np.frombuffer(
                    stream.read(layout.stride), layout.dtype, layout.sequence_length
                )
        slot += count


def _build_token_stream(
    docs: DataFrame, tokenizer: Tokenizer, seed: int
) -> tuple[DataFrame, int]:
    """Return each document's ``tokens`` and ``offset`` in the stream, along with the total token count."""
    encoded_df = docs.select(
        col("doc_id").cast("long"),
        random_key(col("doc_id"), seed, "packing").alias("key"),
        tokenizer.encode(col("text")).alias("tokens"),
    ).withColumn("size", expr(f"length(tokens) div {tokenizer.dtype.itemsize}"))
    staged_df = write_scratch_table(
        sum_within_ranges(encoded_df, ties=["doc_id", xxhash64("tokens")]), "tokens"
    )
    sums = PrefixSums(staged_df)
    return (
        sums.add_earlier_ranges(staged_df.where("size > 0")).select(
            "doc_id", "offset", "size", "tokens"
        ),
        sums.total(),
    )


def _write_shards(
    tokens_df: DataFrame, folder: str, layout: ShardLayout, shards: range
) -> DataFrame:
    """Return the index rows for ``shards``. Evaluating them writes the files as a side effect, one task per file."""
    chunks = tokens_df.mapInArrow(
        lambda batches: (
            _split_at_sequence_boundaries(batch, layout, shards) for batch in batches
        ),
        from_arrow_schema(_CHUNK_SCHEMA),
    )
    shard = expr(f"slot div {layout.sequences_per_shard:d}").cast("int")
    sorted_df = chunks.repartitionById(
        len(shards), shard - shards.start
    ).sortWithinPartitions("slot", "at")
    return sorted_df.mapInArrow(
        lambda batches: _write_files(batches, folder, layout),
        from_arrow_schema(_INDEX_SCHEMA),
    )


def _split_at_sequence_boundaries(
    docs: pa.RecordBatch, layout: ShardLayout, shards: range
) -> pa.RecordBatch:
    """Split documents at sequence boundaries and return the chunks in ``shards``, each with its ``slot`` and offset.

    Each chunk is compressed here because Spark's shuffle compression has little effect on token IDs.
    """
    length = layout.sequence_length
    width = np.dtype(layout.dtype).itemsize
    offsets = docs["offset"].to_numpy()
    sizes = docs["size"].to_numpy()
    last_sequence = (offsets + sizes - 1) // length
    chunk_counts = last_sequence - offsets // length + 1
    doc_idx = np.repeat(np.arange(len(docs)), chunk_counts)
    sequence = (last_sequence + 1 - np.cumsum(chunk_counts))[doc_idx] + np.arange(
        len(doc_idx)
    )
    slot = layout.order.forward(sequence)
    shard = slot // layout.sequences_per_shard
    mask = (shard >= shards.start) & (shard < shards.stop)

    doc_idx, starts = doc_idx[mask], (sequence * length - offsets[doc_idx])[mask]
    compress = zstandard.ZstdCompressor(level=1).compress
    tokens = docs["tokens"].to_pylist()
    chunks = [
        compress(tokens[i][max(start, 0) * width : (start + length) * width])
        for i, start in zip(doc_idx, starts)
    ]
    return pa.record_batch(
        [slot[mask], np.maximum(-starts, 0), docs["doc_id"].take(doc_idx), chunks],
        schema=_CHUNK_SCHEMA,
    )


def _write_files(
    batches: Iterable[pa.RecordBatch], folder: str, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    files, root = resolve_arrow_filesystem(folder)
    for name, chunks in groupby(
        _iter_rows(batches), lambda chunk: layout.locate(chunk[0])[0]
    ):
        index = _write_file(chunks, files, root, name, layout)
        sequences = layout.order.backward([entry["slot"] for entry in index])
        rows = [
            entry | {"file": name, "sequence": sequence}
            for entry, sequence in zip(index, sequences)
        ]
        yield pa.RecordBatch.from_pylist(rows, _INDEX_SCHEMA)


def _write_file(
    pieces: Iterable[tuple],
    files: FileSystem,
    root: str,
    name: str,
    layout: ShardLayout,
) -> list[dict]:
    """Write to a hidden temporary file and rename it, so an executor failure never exposes a partial shard."""
    decompress = zstandard.ZstdDecompressor().decompress
    padding = np.full(layout.sequence_length, layout.end_of_text, layout.dtype)
    temp_path = f"{root}/.{uuid.uuid4().hex}.partial"
    index = []
    with files.open_output_stream(temp_path, buffer_size=1 << 20) as output:
        for slot, slot_chunks in groupby(pieces, itemgetter(0)):
            _, _, doc_ids, compressed = zip(*slot_chunks)
            tokens = b"".join(map(decompress, compressed))
            n_tokens = len(tokens) // padding.itemsize
            sequence = tokens + padding[n_tokens:].tobytes()
            metadata = {
                "n_tokens": n_tokens,
                "crc32": zlib.crc32(sequence),
                "doc_ids": doc_ids,
            }
            index.append({"slot": slot, "byte_offset": output.tell(), **metadata})
            output.write(sequence)
    files.move(temp_path, f"{root}/{name}")
    return index


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))
