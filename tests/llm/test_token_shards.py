import os
import zlib
from contextlib import suppress

import numpy as np
import pytest
import tiktoken

from shardmill.llm import queries, token_shards
from shardmill.llm.token_shards import ShardLayout, read_sequences, write_token_shards
from shardmill.llm.tokenizing import SPLIT_PATTERN, Tokenizer
from tests.llm.corpus import ODD_TEXTS, create_documents, generate_text
from tests.support import (
    LARGE_DATA_SETTINGS,
    read_dataset_rows,
    get_sample_dataset_path,
    settings,
)

TEXTS = [
    *ODD_TEXTS,
    "<|endoftext|> stays text",
    *[generate_text(seed % 30, 40) for seed in range(40)],
    generate_text(1, 9000).replace("a ", "a  \n"),
]
SMALL_SHARD_OPTIONS = {"sequence_length": 64, "sequences_per_shard": 50}


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer.load(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY)
    )


@pytest.fixture(scope="module")
def encoding(tokenizer):
    return tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks.value,
        special_tokens={},
    )


def read_tokenized_documents(shard_dir):
    """Restore the original sequence order and split the token stream into documents at end-of-text tokens."""
    layout = ShardLayout.read(str(shard_dir))
    shuffled_sequences = np.stack(list(read_sequences(str(shard_dir))))
    tokens = shuffled_sequences[layout.order.forward(range(layout.n_sequences))].ravel()
    assert (tokens[layout.n_tokens - 1 :] == layout.end_of_text).all()
    eot_positions = np.flatnonzero(tokens[: layout.n_tokens] == layout.end_of_text)
    return [
        doc_tokens[:-1].tolist()
        for doc_tokens in np.split(tokens, eot_positions + 1)[:-1]
    ]


def read_shard_bytes(shard_dir):
    return {file.name: file.read_bytes() for file in sorted(shard_dir.glob("shard-*"))}


def test_shards_match_reference_tokenization(spark, tmp_path, tokenizer, encoding):
    index = (
        write_token_shards(
            create_documents(spark, TEXTS),
            str(tmp_path),
            tokenizer,
            **SMALL_SHARD_OPTIONS,
        )
        .orderBy("slot")
        .collect()
    )
    assert sorted(read_tokenized_documents(tmp_path)) == sorted(
        encoding.encode_ordinary(text) for text in TEXTS if text
    )

    files = read_shard_bytes(tmp_path)
    assert {len(content) for content in list(files.values())[:-1]} == {50 * 64 * 2}
    assert (
        [row.slot for row in index]
        == sorted(row.sequence for row in index)
        != [row.sequence for row in index]
    )
    assert all(
        zlib.crc32(files[row.file][row.byte_offset : row.byte_offset + 128])
        == row.crc32
        for row in index
    )
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        i for i, text in enumerate(TEXTS) if text
    }


def test_reading_resumes_at_any_slot(spark, tmp_path, tokenizer):
    shard_dir = str(tmp_path / "odd name 100%")
    write_token_shards(
        create_documents(spark, TEXTS), shard_dir, tokenizer, **SMALL_SHARD_OPTIONS
    )
    all_sequences = [sequence.tolist() for sequence in read_sequences(shard_dir)]
    for slot in (1, 49, 50, 137, len(all_sequences) - 1, len(all_sequences)):
        assert [
            sequence.tolist() for sequence in read_sequences(shard_dir, slot)
        ] == all_sequences[slot:]
    with pytest.raises(FileExistsError):
        write_token_shards(create_documents(spark, TEXTS), shard_dir, tokenizer)


def test_output_depends_on_seed_but_not_partitioning(spark, tmp_path, tokenizer):
    docs_df = create_documents(
        spark, TEXTS, ids=[i % 20 or None for i in range(len(TEXTS))]
    )
    write_token_shards(
        docs_df, str(tmp_path / "first"), tokenizer, **SMALL_SHARD_OPTIONS
    )
    write_token_shards(
        docs_df, str(tmp_path / "reseeded"), tokenizer, seed=1, **SMALL_SHARD_OPTIONS
    )
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 5,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        },
    ):
        write_token_shards(
            docs_df.repartition(3),
            str(tmp_path / "again"),
            tokenizer,
            **SMALL_SHARD_OPTIONS,
        )
    assert (
        read_shard_bytes(tmp_path / "again")
        == read_shard_bytes(tmp_path / "first")
        != read_shard_bytes(tmp_path / "reseeded")
    )


def test_hot_key_splitting_does_not_change_output(spark, tmp_path, tokenizer):
    docs_df = create_documents(
        spark, TEXTS * 2, ids=[*range(len(TEXTS)), *[None] * len(TEXTS)]
    )
    write_token_shards(
        docs_df, str(tmp_path / "whole"), tokenizer, **SMALL_SHARD_OPTIONS
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        write_token_shards(
            docs_df, str(tmp_path / "split"), tokenizer, **SMALL_SHARD_OPTIONS
        )
    assert read_shard_bytes(tmp_path / "split") == read_shard_bytes(tmp_path / "whole")


def test_shard_writes_are_idempotent_across_retries(
    spark, tmp_path, tokenizer, monkeypatch
):
    write_file = token_shards._write_file

    def write_with_simulated_retries(chunks, *args):
        chunks = list(chunks)
        # Make the first attempt fail partway through by appending an invalid chunk.
        with suppress(TypeError):
            write_file([*chunks, None], *args)
        write_file(chunks, *args)
        return write_file(chunks, *args)

    write_token_shards(
        create_documents(spark, TEXTS),
        str(tmp_path / "calm"),
        tokenizer,
        **SMALL_SHARD_OPTIONS,
    )
    monkeypatch.setattr(token_shards, "_write_file", write_with_simulated_retries)
    write_token_shards(
        create_documents(spark, TEXTS),
        str(tmp_path / "retried"),
        tokenizer,
        **SMALL_SHARD_OPTIONS,
    )
    assert list((tmp_path / "retried").glob("*.partial"))
    assert read_shard_bytes(tmp_path / "retried") == read_shard_bytes(tmp_path / "calm")


def test_long_character_runs_round_trip(spark, tmp_path, tokenizer, encoding):
    text = "a" * 50_000 + " " * 50_000 + "end"
    write_token_shards(create_documents(spark, [text]), str(tmp_path), tokenizer)
    assert [
        encoding.decode(tokens) for tokens in read_tokenized_documents(tmp_path)
    ] == [text]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_corpus_writes_layout_without_shards(spark, tmp_path, tokenizer, texts):
    assert (
        write_token_shards(
            create_documents(spark, texts), str(tmp_path), tokenizer
        ).count()
        == 0
    )
    assert list(read_sequences(str(tmp_path))) == [] and not read_shard_bytes(tmp_path)


def test_index_token_count_matches_corpus(spark, encoding):
    data_dir = get_sample_dataset_path("sf0.001")
    expected = sum(
        len(encoding.encode_ordinary(row["text"])) + 1
        for row in read_dataset_rows(data_dir, "documents")
    )
    assert (
        sum(row.n_tokens for row in queries.token_sequences(spark, data_dir).collect())
        == expected
    )
