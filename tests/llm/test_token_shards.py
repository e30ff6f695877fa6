"""Test the Feistel permutation and check that binary token shards round-trip exactly."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException

from tagflow.llm.feistel import permute
from tagflow.llm.packing import assemble_sequences, pack_documents
from tagflow.llm.token_shards import (
    split_into_sequences,
    read_manifest,
    read_shard_index,
    read_token_shards,
    stream_sequences,
    write_token_shards,
)
from tests.llm.corpus import make_corpus, encode_with_reference_tokenizer
from tests.rows import make_df_from_tuples

END, PAD = 50_000, 50_001
SEQUENCE_SCHEMA = "tokens binary, doc_ids array<long>"


def collect_streamed_sequences(path, start_slot=0):
    return [
        ids for batch in stream_sequences(path, start_slot) for ids in batch.tolist()
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 3, 4, 5, 16, 17, 1_000, 65_537])
def test_permute_is_bijective(count):
    assert sorted(permute(np.arange(count), count, "key")) == list(range(count))


def test_permute_is_deterministic_per_key_and_uncorrelated():
    indices = np.arange(10_000)
    epoch1_slots = permute(indices, 10_000, "epoch 1")
    epoch2_slots = permute(indices, 10_000, "epoch 2")
    assert (
        permute(indices[7::9], 10_000, "epoch 1").tolist()
        == epoch1_slots[7::9].tolist()
    )
    assert (
        np.abs(
            np.triu(
                np.corrcoef(
                    [indices, epoch1_slots, np.roll(epoch1_slots, 1), epoch2_slots]
                ),
                1,
            )
        ).max()
        < 0.05
    )
    assert 0 <= permute(np.array([10**15 - 1]), 10**15, "key")[0] < 10**15


def test_shards_round_trip_and_resume_from_start_slot(
    spark, texts, vocabulary, tmp_path
):
    path = str(tmp_path / "my shards")
    sequences = split_into_sequences(
        make_corpus(spark, texts), vocabulary, END, length=500
    )
    manifest = write_token_shards(
        sequences, path, "key", PAD, length=500, sequences_per_shard=30
    )
    stored = collect_streamed_sequences(path)
    index = read_shard_index(spark, path).orderBy("sequence_no").collect()
    assert read_manifest(path) == manifest
    assert [row.slot for row in index] == permute(
        np.arange(len(stored)), manifest.sequences, "key"
    ).tolist()
    file_sizes = [file.stat().st_size for file in sorted(Path(path).glob("*.bin"))]
    assert file_sizes == [
        1_000 * len(stored[start : start + 30]) for start in range(0, len(stored), 30)
    ]

    token_stream = np.array(
        [token for row in index for token in stored[row.slot][: row.n_tokens]]
    )
    documents = Counter(
        tuple(ids)
        for ids in np.split(token_stream, np.flatnonzero(token_stream == END) + 1)[:-1]
    )
    assert documents == Counter(
        (*ids, END)
        for ids in encode_with_reference_tokenizer([text for _, text in texts])
    )
    assert all(set(stored[row.slot][row.n_tokens :]) <= {PAD} for row in index)
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        doc_id for doc_id, _ in texts
    }

    resumed = read_token_shards(spark, path, start_slot=47).orderBy("slot").collect()
    assert (
        collect_streamed_sequences(path, 47)
        == [np.frombuffer(row.tokens, "<u4").tolist() for row in resumed]
        == stored[47:]
    )
    assert [row[:3] for row in resumed] == [
        (slot, slot // 30, slot % 30 * 1_000) for slot in range(47, len(stored))
    ]


def test_output_is_independent_of_writer_count_and_truncated_shard_is_rejected(
    spark, tmp_path
):
    sequences = make_df_from_tuples(
        spark,
        [(np.array([i], "<u4").tobytes(), [i]) for i in range(50)],
        SEQUENCE_SCHEMA,
    )

    def write_and_read_shards(max_writers):
        path = tmp_path / str(max_writers)
        write_token_shards(
            sequences,
            str(path),
            "key",
            PAD,
            length=2,
            sequences_per_shard=8,
            max_writers=max_writers,
        )
        return {file.name: file.read_bytes() for file in path.glob("*.bin")}

    files = write_and_read_shards(3)
    assert len(files) == 7 and files == write_and_read_shards(100)
    # Truncate one shard to simulate corruption.
    (tmp_path / "3/shard-000002.bin").write_bytes(files["shard-000002.bin"][:-4])
    with pytest.raises(ValueError, match="has 28 bytes, not 32"):
        collect_streamed_sequences(f"{tmp_path}/3")


def test_packed_sequences_can_be_written_as_shards(spark, vocabulary, tmp_path):
    texts = ["a longer first text", "then more"]
    pieces = pack_documents(
        make_corpus(spark, list(enumerate(texts))), vocabulary, capacity=10, end_id=END
    )
    write_token_shards(assemble_sequences(pieces), str(tmp_path), "key", PAD, length=10)
    first_ids, second_ids = encode_with_reference_tokenizer(texts)
    assert collect_streamed_sequences(str(tmp_path)) == [
        [*first_ids, END, *second_ids, END, PAD, PAD]
    ]


def test_write_pads_null_sequences_and_rejects_id_overflow_and_existing_output(
    spark, tmp_path
):
    sequences = make_df_from_tuples(
        spark,
        [(None, None), (np.array([70_000], "<u4").tobytes(), [1])],
        SEQUENCE_SCHEMA,
    )
    with pytest.raises(PythonException, match="an id above 65535"):
        write_token_shards(sequences, f"{tmp_path}/narrow", "key", 0, length=2)
    write_token_shards(sequences, f"{tmp_path}/wide", "key", 0, length=2, id_bytes=4)
    assert sorted(collect_streamed_sequences(f"{tmp_path}/wide")) == [
        [0, 0],
        [70_000, 0],
    ]
    with pytest.raises(FileExistsError):
        write_token_shards(sequences, f"{tmp_path}/wide", "key", 0)
