import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException

from cinelake.llm.packing import pack_by_retrieval, assemble_sequences
from cinelake.llm.training_order import (
    feistel_slots,
    read_training_shards,
    write_packed_shards,
    write_training_shards,
)
from cinelake.session import materialize, settings
from cinelake.sources.tables import Table
from tests.llm.corpus import (
    document_token_ids,
    documents,
    edge_case_texts,
    random_text,
    with_clashing_columns,
)
from tests.support import make_df

SMALL_CONFIG = {
    "sequence_length": 64,
    "shard_sequences": 10,
    "block_bytes": 3000,
    "waves": 2,
}


def read_shard_files(directory) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(directory.glob("shard-*.bin"))
    }


@pytest.mark.parametrize("count", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_slots_are_a_permutation(count):
    assert sorted(feistel_slots(np.arange(count), count, key=-7)) == list(range(count))


def test_permutation_depends_on_key_not_input_order():
    indices = np.arange(50_000)
    slots_a, slots_b = (feistel_slots(indices, len(indices), key) for key in (0, 1))
    assert (
        np.abs(
            np.corrcoef([indices[1:], slots_a[1:], slots_a[:-1], slots_b[1:]])
            - np.eye(4)
        ).max()
        < 0.02
    )
    assert (feistel_slots(indices[::-9], len(indices), 0) == slots_a[::-9]).all()
    assert 0 <= feistel_slots(np.array([10**15]), 10**15 + 1, 0)[0] <= 10**15


def test_edge_case_rows_round_trip_through_shards(spark, tmp_path):
    docs = with_clashing_columns(documents(spark, edge_case_texts()))
    index = write_training_shards(
        docs, str(tmp_path), 128, shard_sequences=500, block_bytes=10**5
    )
    rows = sorted(index.collect())
    records = list(read_training_shards(str(tmp_path)))
    assert [row.slot for row in rows] == list(range(len(records)))
    files = read_shard_files(tmp_path)
    token_stream = []
    for row in sorted(rows, key=lambda row: row.sequence_id):
        ids, padding = np.split(records[row.slot], [row.n_tokens])
        assert row.ids_crc32 == zlib.crc32(ids.astype("<u4")) and not padding.any()
        assert files[f"shard-{row.shard:06d}.bin"].startswith(
            ids.tobytes(), row.byte_offset
        )
        assert len(row.doc_ids) == 1 + (ids[:-1] == 1).sum()
        token_stream += ids.tolist()
    doc_tokens = np.split(
        token_stream, np.flatnonzero(np.equal(token_stream, 1))[:-1] + 1
    )
    assert Counter(map(tuple, doc_tokens)) == Counter(
        tuple(document_token_ids(t)) for _, t in edge_case_texts()
    )
    for slot in (499, 500, 777, len(records)):
        assert np.array_equal(
            list(read_training_shards(str(tmp_path), slot)), records[slot:]
        )


def test_packed_sequences_round_trip_through_shards(spark, tmp_path):
    docs = documents(spark, [(n, random_text(n, 30)) for n in range(40)])
    packed = materialize(
        assemble_sequences(pack_by_retrieval(docs, 64, shard_bytes=9000))
    )
    write_packed_shards(packed, str(tmp_path / "all"), 64, pad_id=2**20, waves=1)
    assert Counter(map(tuple, read_training_shards(str(tmp_path / "all")))) == Counter(
        (*row.ids, *[2**20] * (64 - len(row.ids))) for row in packed.collect()
    )
    with pytest.raises(ValueError, match="without gaps"):
        write_packed_shards(
            packed.filter("sequence_id != 1"), str(tmp_path / "some"), 64
        )


def test_reading_truncated_shard_raises(spark, tmp_path):
    write_training_shards(
        documents(spark, [(1, random_text(1, 100))]), str(tmp_path), **SMALL_CONFIG
    )
    # Simulate corruption by truncating the shard by exactly one record.
    shard = tmp_path / "shard-000000.bin"
    shard.write_bytes(shard.read_bytes()[: -2 * SMALL_CONFIG["sequence_length"]])
    with pytest.raises(OSError, match="Shard 0"):
        next(read_training_shards(str(tmp_path)))


def test_rejects_out_of_range_arguments_before_writing_shards(spark, tmp_path):
    docs = documents(spark, [(1, "One")])
    path = str(tmp_path)
    packed = make_df(
        spark, [(0, [1], [-1])], "sequence_id long, doc_ids array<long>, ids array<int>"
    )
    with pytest.raises(ValueError, match="one wave"):
        write_training_shards(docs, path, waves=0)
    with pytest.raises(ValueError, match="end id"):
        write_training_shards(docs, path, end_id=-1)
    with pytest.raises(PythonException, match="does not fit"):
        write_packed_shards(packed, path)
    with pytest.raises(ValueError, match="count from 0"):
        next(read_training_shards(path, first_slot=-1))
    assert not list(tmp_path.iterdir())


def test_failed_write_resumes_and_produces_identical_files(
    spark, tmp_path, monkeypatch
):
    texts = [(n, random_text(n, 30)) for n in range(40)]
    baseline_dir = tmp_path / "whole"
    resumed_dir = tmp_path / "resumed"
    original_replace = Table.replace
    write_training_shards(documents(spark, texts, 1), str(baseline_dir), **SMALL_CONFIG)

    def fail_after_first_wave(table, df):
        if read_shard_files(resumed_dir):
            raise OSError("the cluster is gone")
        original_replace(table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "replace", fail_after_first_wave)
        write_training_shards(
            documents(spark, texts, 4), str(resumed_dir), **SMALL_CONFIG
        )
    with pytest.raises(FileNotFoundError):
        next(read_training_shards(str(resumed_dir)))
    original_mtime = (resumed_dir / "shard-000000.bin").stat().st_mtime_ns
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        write_training_shards(
            documents(spark, texts, 4), str(resumed_dir), **SMALL_CONFIG
        )
    assert read_shard_files(resumed_dir) == read_shard_files(baseline_dir)
    assert (resumed_dir / "shard-000000.bin").stat().st_mtime_ns == original_mtime
    with pytest.raises(FileExistsError):
        write_training_shards(
            documents(spark, texts[1:]), str(resumed_dir), **SMALL_CONFIG
        )
