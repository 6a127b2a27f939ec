"""Helpers for building small, synthetic test corpora."""

import random
import re

from pyspark.sql import DataFrame

from tests.support import table

DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()
_FUNCTION_WORDS = "the of and to in is".split()

# Edge cases for text operators: null, blank, non-Latin scripts, non-BMP characters, unusual whitespace and casing.
ODD_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One two",
    "a b c d",
    "İstanbul ǅ ẞ ÉCOLE école K Σίσυφος ΣΊΣΥΦΟΣ",
    "漢字 かな 😀 😀😀 é no break wide　space \x1cseparator\x85next",
    "\x00 nul \x00\x00 inside",
    "12345 67890 !!! ???",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic synthetic text in which about a quarter of the words are function words."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents(spark, texts, ids=None, sources=None, langs=None) -> DataFrame:
    """Create a documents table. By default, IDs start at 0 and all documents share one source."""
    count = len(texts)
    columns = (
        ids or range(count),
        texts,
        langs or ["en"] * count,
        sources or ["web"] * count,
    )
    return table(
        spark,
        DOCUMENTS_DDL,
        [(*row, row[1] and len(row[1]) or 0) for row in zip(*columns, strict=True)],
    )


def write_corpus(folder, **tables: DataFrame) -> str:
    """Write tables as Parquet to a corpus folder and return its path."""
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
