"""SimHash fingerprints of word windows, and the blocks that index them, in built-in expressions only.

A fingerprint bit is the majority of that bit among the hashes of a window's words. A short word is hashed
together with the next, or else "the" and "of" would outvote the rest and make unrelated windows alike.

Windows are one word short of a power of two, so a vote has no ties and its outcome is the top bit of the
count. A tree of bitwise adders counts all 64 bits at once, and the tree of the widest window contains the
narrower ones.

For the search, a fingerprint is cut into four blocks. Two fingerprints within radius ``r`` have a block
that differs in at most ``r // 4`` bits, so indexing those variants of every block finds them all
(Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    octet_length,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    size,
    transform,
    when,
    xxhash64,
)

from shardmill.llm.columns import nested_literal

WIDTHS = (3, 7, 15, 31)
BLOCKS = 4

_BLOCK_BITS = 64 // BLOCKS
_SHORT_WORD_BYTES = 3
_FINGERPRINT_BYTES, _WINDOW_BYTES = 8, 168


def window_fingerprints(
    texts: DataFrame, widths: Sequence[int], stride: int
) -> DataFrame:
    """Repeat each row for every ``start`` that ``stride`` divides and every ``width``, with its ``fingerprint``.

    ``texts`` has the non-empty array ``words``. A window that runs past the end is filled with zeros.
    """

    def feature(word: Column, at: Column) -> Column:
        return xxhash64(
            word, when(octet_length(word) <= _SHORT_WORD_BYTES, get("words", at + 1))
        )

    hashed = texts.withColumn("_hashes", transform("words", feature))
    starts = sequence(lit(0), size("_hashes") - 1, lit(stride))
    hashes = {
        f"_word_{at}": coalesce(get("_hashes", col("start") + at), lit(0))
        for at in range(max(widths))
    }
    counter = _BitCounter(
        hashed.withColumn("start", explode(starts)).withColumns(hashes)
    )
    majorities = array(*[counter.count(tuple(hashes)[:width])[-1] for width in widths])
    windows = counter.rows.select(
        *texts.columns, "start", posexplode(majorities).alias("width", "fingerprint")
    )
    return windows.withColumn("width", lit(list(widths))[col("width")])


def join_similar_windows(
    probes: DataFrame, indexed: DataFrame, radius: int
) -> DataFrame:
    """Join each probe to the ``indexed`` windows of its ``width`` whose ``fingerprint`` is within ``radius`` bits.

    A pair comes once, from the first block in which it meets. ``indexed`` is broadcast, so the caller bounds it by
    ``index_bytes_per_window``. A key holds a packed list of distinct fingerprints, and a window's other columns
    are looked up only once it has proved near.
    """
    keyed = with_index_keys(indexed.select("width", "fingerprint").distinct(), radius)
    postings = keyed.groupBy("key").agg(collect_list("fingerprint").alias("_postings"))
    met = (
        with_probe_keys(probes)
        .join(broadcast(postings), "key")
        .withColumn("_indexed", explode("_postings"))
    )
    differing = col("fingerprint").bitwiseXOR(col("_indexed"))
    meetings = [
        when(bit_count(_bits(differing, block)) <= radius // BLOCKS, block)
        for block in range(BLOCKS)
    ]
    is_first_meeting = shiftright("key", _BLOCK_BITS) % BLOCKS == coalesce(*meetings)
    near = met.filter((bit_count(differing) <= radius) & is_first_meeting)
    windows = indexed.withColumnRenamed("fingerprint", "_indexed")
    return near.join(broadcast(windows), ["width", "_indexed"]).drop(
        "key", "_postings", "_indexed"
    )


def with_probe_keys(windows: DataFrame) -> DataFrame:
    """Repeat each window for its blocks, each a ``key`` made of the width, the block's number and its bits."""

    def key(block: int) -> Column:
        return shiftleft(col("width") * BLOCKS + block, _BLOCK_BITS) + _bits(
            col("fingerprint"), block
        )

    return windows.withColumn(
        "key", explode(array(*[key(block) for block in range(BLOCKS)]))
    )


def with_index_keys(windows: DataFrame, radius: int) -> DataFrame:
    """Repeat each window for enough keys that every window within ``radius`` bits probes one of them."""
    flipped = with_probe_keys(windows).withColumn(
        "_flip", explode(nested_literal(_bit_flip_masks(radius), "array<long>"))
    )
    return flipped.withColumn("key", col("key").bitwiseXOR(col("_flip"))).drop("_flip")


def index_bytes_per_window(radius: int) -> int:
    """What one indexed window adds to the broadcasts of ``near_windows``: its own row, and a posting per key."""
    return _WINDOW_BYTES + BLOCKS * len(_bit_flip_masks(radius)) * _FINGERPRINT_BYTES


def _bits(fingerprint: Column, block: int) -> Column:
    return shiftright(fingerprint, block * _BLOCK_BITS).bitwiseAND(2**_BLOCK_BITS - 1)


def _bit_flip_masks(radius: int) -> list[int]:
    counts = range(radius // BLOCKS + 1)
    return [
        sum(1 << bit for bit in bits)
        for count in counts
        for bits in combinations(range(_BLOCK_BITS), count)
    ]


class _BitCounter:
    """Adds columns to ``rows`` that count, for each of the 64 bits, in how many of some columns it is set."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self._counts: dict[tuple[str, ...], list[str]] = {}
        self._adders = 0

    def count(self, columns: tuple[str, ...]) -> list[str]:
        """The columns that hold the count's binary digits, lowest first, for ``2**n - 1`` inputs."""
        if len(columns) == 1:
            return list(columns)
        if columns not in self._counts:
            half = len(columns) // 2
            digits, carry = [], columns[-1]
            for left, right in zip(
                self.count(columns[:half]), self.count(columns[half:-1])
            ):
                digit, carry = self._add(col(left), col(right), col(carry))
                digits.append(digit)
            self._counts[columns] = [*digits, carry]
        return self._counts[columns]

    def _add(self, a: Column, b: Column, c: Column) -> tuple[str, str]:
        self._adders += 1
        digit = f"_digit_{self._adders}"
        carry = f"_carry_{self._adders}"
        self.rows = self.rows.withColumns(
            {
                digit: a.bitwiseXOR(b).bitwiseXOR(c),
                carry: a.bitwiseAND(b).bitwiseOR(c.bitwiseAND(a.bitwiseOR(b))),
            }
        )
        return digit, carry
