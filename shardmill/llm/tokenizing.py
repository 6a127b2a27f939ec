"""Tokenize text with a pretrained byte-level BPE vocabulary."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from shardmill.sources.filesystem import read_bytes

# GPT-2-style pre-tokenization pattern, applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CHUNK_CHARS = 20_000


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer with a broadcast vocabulary. ``end_of_text`` is the first ID after the vocabulary."""

    ranks: Broadcast
    end_of_text: int
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Load a rank file with a base64 token and its ID on each line. Only the driver needs access to it."""
        lines = map(bytes.split, filter(None, read_bytes(spark, path).splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return cls(
            spark.sparkContext.broadcast(ranks), max(ranks.values()) + 1, pattern
        )

    @property
    def dtype(self) -> np.dtype:
        """The smallest little-endian unsigned type (16 or 32 bits) that fits every token ID."""
        return np.dtype("<u2" if self.end_of_text < 2**16 else "<u4")

    def encode(self, text: Column) -> Column:
        """Encode text as packed ``dtype`` token IDs ending in ``end_of_text``. Null or empty text yields no IDs."""

        @arrow_udf("binary")
        def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoding = tiktoken.Encoding(
                "corpus",
                pat_str=self.pattern,
                mergeable_ranks=self.ranks.value,
                special_tokens={},
            )
            for texts in batches:
                yield pa.array(
                    (self._pack(encoding, value.as_py()) for value in texts),
                    pa.binary(),
                )

        return token_ids(text)

    def _pack(self, encoding: tiktoken.Encoding, text: str | None) -> bytes:
        if not text:
            return b""
        token_arrays = [
            np.array(encoding.encode_ordinary(chunk), self.dtype)
            for chunk in _chunk_text(text)
        ]
        return np.concatenate(
            [*token_arrays, np.array([self.end_of_text], self.dtype)]
        ).tobytes()


def _chunk_text(text: str) -> Iterator[str]:
    """Split long text at word boundaries, leaving its tokenization unchanged.

    A run of 20,000 characters with no word boundary is split at the limit. Its token IDs still decode to the
    same text, and the split bounds the cost of BPE merging, which can be quadratic in the run length.
    """
    start = 0
    while len(text) - start > _MAX_CHUNK_CHARS:
        chunk = text[start : start + _MAX_CHUNK_CHARS]
        chunk = chunk[: max(chunk.rfind(" "), chunk.rfind("\n"), 0)].rstrip() or chunk
        yield chunk
        start += len(chunk)
    yield text[start:]
