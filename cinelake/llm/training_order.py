"""Write token sequences to binary shards in training order.

A keyed permutation assigns each sequence a *slot* (its position in the training order) without
a global sort. Consecutive slots are stored in a shard of fixed-width records, so a trainer can
read sequentially and resume from any step with a single seek::

    layout.json          sizes, shuffle key and content checksum
    shard-000000.bin     slots 0, 1, ... as little-endian unsigned token ids, padded to the stride
    index/               Parquet index with one row per slot
    _SUCCESS             completion marker, written last
"""

from __future__ import annotations

import json
import math
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)

from cinelake.llm.support import arrays
from cinelake.llm.support.documents import (
    DOCUMENT_KEYS,
    with_document_keys,
    text_or_empty,
)
from cinelake.llm.support.skew import repartition_by_index
from cinelake.llm.support.staging import SHUFFLE_CLEANUP_CONF, staging_area
from cinelake.llm.support.tasks import (
    Batches,
    Columns,
    batch_udf,
    document_udf,
    iter_groups,
    list_array,
    map_batches,
)
from cinelake.llm.support.tokenizer import Vocabulary
from cinelake.operators.frames import compute_once, union_all
from cinelake.session import settings
from cinelake.sources.files import Location
from cinelake.sources.tables import Table

FEISTEL_ROUNDS = 8
# Sequences are numbered within blocks, and the size of every block is broadcast.
MAX_BLOCKS = 2**23
RECORDS_SCHEMA = "block bigint, number bigint, doc_ids array<bigint>, ids binary"
INDEX_SCHEMA = (
    "slot bigint, shard bigint, byte_offset bigint, sequence_id bigint, n_tokens bigint,"
    " ids_crc32 bigint, doc_ids array<bigint>"
)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata a reader needs to locate a slot. ``checksum`` identifies the corpus."""

    sequence_length: int
    shard_sequences: int
    id_type: str
    pad_id: int
    key: int
    sequences: int = 0
    checksum: int = 0

    @classmethod
    def fitting(
        cls,
        max_token_id: int,
        sequence_length: int,
        shard_sequences: int,
        pad_id: int,
        key: int,
    ) -> ShardLayout:
        """Create an empty layout with the narrowest supported dtype that fits every token id."""
        if min(sequence_length, shard_sequences) < 1 or pad_id < 0:
            raise ValueError("Sizes must be positive, and ids must not be negative")
        id_type = "<u2" if max(max_token_id, pad_id) < 2**16 else "<u4"
        return cls(sequence_length, shard_sequences, id_type, pad_id, key)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.id_type).itemsize

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    def shard_bytes(self, shard: int) -> int:
        remaining = self.sequences - shard * self.shard_sequences
        return min(remaining, self.shard_sequences) * self.stride


def write_training_shards(
    docs: DataFrame,
    path: str,
    sequence_length: int = 2048,
    key: int = 0,
    shard_sequences: int = 4096,
    vocabulary: str | None = None,
    end_id: int = 1,
    pad_id: int = 0,
    block_bytes: int = 20 * 2**20,
    waves: int = 4,
) -> DataFrame:
    """Tokenize documents, write shuffled shards to ``path``, and return the slot index.

    Documents are hash-partitioned into blocks of about ``block_bytes``. Within a block, each
    document's tokens are terminated with ``end_id``, concatenated and split into sequences; only
    the block's last sequence is padded. The output depends only on the rows and the arguments,
    not on the input partitioning. The index follows ``INDEX_SCHEMA``.

    Shards are written in up to ``waves`` sequential jobs to limit shuffle disk usage. Retrying
    the same call after a failure skips completed waves. Other content at ``path`` raises an error.

    Every row is written, including duplicates. A null text becomes just ``end_id``, and a long
    text spans multiple sequences. A null id stays null in ``doc_ids``. Other columns are ignored,
    and empty input produces a layout with no shards.
    """
    if end_id < 0:
        raise ValueError("The end id must not be negative")
    tokenizer = Vocabulary(docs.sparkSession, vocabulary)
    max_token_id = max(tokenizer.size - 1, end_id)
    layout = ShardLayout.fitting(
        max_token_id, sequence_length, shard_sequences, pad_id, key
    )
    keyed_df = with_document_keys(docs).select(
        *DOCUMENT_KEYS, col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    total_bytes = keyed_df.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    num_blocks = min(math.ceil(total_bytes / block_bytes), MAX_BLOCKS)
    doc_hash = xxhash64(lit(key), *DOCUMENT_KEYS)
    bucketed_df = keyed_df.withColumn("block", pmod(doc_hash, lit(num_blocks)))
    sorted_df = repartition_by_index(
        bucketed_df, "block", num_blocks
    ).sortWithinPartitions("block", doc_hash, *DOCUMENT_KEYS)
    split_fn = partial(
        _split_into_sequences,
        partial(tokenizer.encode_documents, end_id=end_id),
        layout,
    )
    records = map_batches(
        sorted_df.select("block", "doc_id", "text"), split_fn, RECORDS_SCHEMA
    )
    return _write_records(records, path, layout, waves)


def write_packed_shards(
    sequences: DataFrame,
    path: str,
    sequence_length: int = 2048,
    key: int = 0,
    shard_sequences: int = 4096,
    max_token_id: int = 2**16 - 1,
    pad_id: int = 0,
    waves: int = 4,
) -> DataFrame:
    """Like ``write_training_shards``, but for the complete output of ``assemble_sequences``."""
    layout = ShardLayout.fitting(
        max_token_id, sequence_length, shard_sequences, pad_id, key
    )

    def serialize_ids(ids: np.ndarray) -> bytes:
        if len(ids) > sequence_length or ((ids < 0) | (ids > max_token_id)).any():
            raise ValueError(
                f"A sequence does not fit {sequence_length} ids of 0 to {max_token_id}"
            )
        return ids.astype(layout.id_type).tobytes()

    records = sequences.select(
        shiftright("sequence_id", 32).alias("block"),
        col("sequence_id").bitwiseAND(2**32 - 1).alias("number"),
        "doc_ids",
        document_udf(serialize_ids, "binary")("ids").alias("ids"),
    )
    return _write_records(records, path, layout, waves)


def read_training_shards(uri: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield padded sequences starting at ``first_slot``. Runs in the trainer, without Spark.

    Raises an error if a shard has the wrong size, since continuing would misalign later slots.
    """
    if first_slot < 0:
        raise ValueError("Slots count from 0")
    fs, root = _file_system(uri)
    if fs.get_file_info(f"{root}/_SUCCESS").type == FileType.NotFound:
        raise FileNotFoundError(f"There are no complete training shards at {uri}")
    with fs.open_input_stream(f"{root}/layout.json") as stream:
        layout = ShardLayout(**json.loads(stream.read()))
    for shard in range(first_slot // layout.shard_sequences, layout.shards):
        with fs.open_input_file(_shard_path(root, shard)) as stream:
            if stream.size() != (expected_size := layout.shard_bytes(shard)):
                raise OSError(
                    f"Shard {shard} at {uri} has {stream.size()} bytes, not {expected_size}"
                )
            num_skipped = max(0, first_slot - shard * layout.shard_sequences)
            stream.seek(min(num_skipped * layout.stride, stream.size()))
            while record := stream.read(layout.stride):
                yield np.frombuffer(record, layout.id_type)


def feistel_slots(indices: np.ndarray, count: int, key: int) -> np.ndarray:
    """Map ``indices`` through a keyed permutation of ``range(count)``.

    A Feistel network permutes a domain rounded up to the next power of four. Out-of-range values
    are permuted again until they are below ``count`` (cycle walking; Black and Rogaway 2002).
    """
    half_bits = max(1, ((count - 1).bit_length() + 1) // 2)
    mask = np.uint64(2**half_bits - 1)
    rounds = np.arange(1, FEISTEL_ROUNDS + 1, dtype=np.uint64)
    subkeys = arrays.pair_hashes(rounds, np.uint64(key % 2**64))
    slots = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & mask
        for subkey in subkeys:
            left, right = right, left ^ (arrays.pair_hashes(right, subkey) & mask)
        slots[pending] = left << half_bits | right
        pending = pending[slots[pending] >= count]
    return slots.view(np.int64)


def _split_into_sequences(
    encode: Callable, layout: ShardLayout, batches: Batches
) -> Iterator[Columns]:
    """Split each block's tokens into sequences, carrying any remainder over to its next batch."""
    length = layout.sequence_length
    id_type = layout.id_type
    for block, block_batches in groupby(
        iter_groups(batches, ["block"]), lambda b: b["block"][0].as_py()
    ):
        ids, doc_ids, doc_ends = (
            np.empty(0, id_type),
            pa.array([], pa.int64()),
            np.empty(0, np.int64),
        )
        num_emitted, batch = 0, next(block_batches)
        while batch is not None:
            new_ids, doc_lengths = encode(batch["text"])
            doc_ends = np.concatenate([doc_ends, len(ids) + np.cumsum(doc_lengths)])
            ids = np.concatenate([ids, new_ids.astype(id_type)])
            doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
            batch = next(block_batches, None)
            consumed = len(ids) if batch is None else len(ids) // length * length
            starts = np.arange(0, consumed, length)
            first_docs = np.searchsorted(doc_ends, starts, "right")
            doc_counts = (
                np.searchsorted(doc_ends, np.minimum(starts + length, consumed))
                + 1
                - first_docs
            )
            yield {
                "block": np.full(len(starts), block),
                "number": num_emitted + np.arange(len(starts)),
                "doc_ids": list_array(
                    doc_ids.take(arrays.concat_ranges(first_docs, doc_counts)),
                    doc_counts,
                ),
                "ids": [
                    ids[start : start + length].tobytes() for start in starts.tolist()
                ],
            }
            next_doc = np.searchsorted(doc_ends, consumed, "right")
            ids, doc_ids, doc_ends = (
                ids[consumed:],
                doc_ids[next_doc:],
                doc_ends[next_doc:] - consumed,
            )
            num_emitted += len(starts)


def _write_records(
    records: DataFrame, path: str, layout: ShardLayout, waves: int
) -> DataFrame:
    """Assign global ids to ``RECORDS_SCHEMA`` rows, permute them into slots, and write shards."""
    if waves < 1:
        raise ValueError("Shards are written in at least one wave")
    spark = records.sparkSession
    with staging_area(spark) as stage:
        records = stage(records)
        block_offsets, checksum = _block_starts(records)
        layout = replace(layout, sequences=int(block_offsets[-1]), checksum=checksum)
        offsets_bc = spark.sparkContext.broadcast(block_offsets)

        def assign_slots(block: pa.Array, index_in_block: pa.Array) -> pa.StructArray:
            sequence_ids = (
                offsets_bc.value[block.to_numpy()] + index_in_block.to_numpy()
            )
            slots = feistel_slots(sequence_ids, layout.sequences, layout.key)
            return pa.StructArray.from_arrays(
                [sequence_ids, slots], ["sequence_id", "slot"]
            )

        assignment = batch_udf(assign_slots, "sequence_id bigint, slot bigint")(
            "block", "number"
        )
        assigned_df = compute_once(records, "place", assignment).select(
            "place.*", "doc_ids", "ids"
        )
        return _write_waves(assigned_df, Location(spark, path), layout, waves)


def _block_starts(records: DataFrame) -> tuple[np.ndarray, int]:
    """Return the blocks' start offsets, ending with the sequence count, and a content checksum."""
    block_stats = records.groupBy(least("block", lit(MAX_BLOCKS))).agg(
        F.count("*"), F.max("number"), bit_xor(xxhash64("block", "number", "ids"))
    )
    blocks, counts, max_indices, checksums = (
        column.to_numpy() for column in block_stats.toArrow()
    )
    if (blocks == MAX_BLOCKS).any() or (counts != max_indices + 1).any():
        raise ValueError(
            f"Sequences must be numbered without gaps in at most {MAX_BLOCKS} blocks"
        )
    sizes = np.zeros(blocks.max(initial=0) + 2, np.int64)
    sizes[blocks + 1] = counts
    return np.cumsum(sizes), int(np.bitwise_xor.reduce(checksums))


def _write_waves(
    assigned_df: DataFrame, root: Location, layout: ShardLayout, waves: int
) -> DataFrame:
    layout_file = root.child("layout.json")
    if not layout_file.exists():
        if root.names("*"):
            raise FileExistsError(f"{root.path} is not empty")
        layout_file.write_text(json.dumps(asdict(layout)))
    elif json.loads(layout_file.read_text()) != asdict(layout):
        raise FileExistsError(f"{root.path} holds other training shards")

    index_dfs = []
    shards_per_wave = max(1, math.ceil(layout.shards / waves))
    sharded_df = assigned_df.withColumn(
        "shard", expr(f"slot div {layout.shard_sequences}")
    )
    for first_shard in range(0, max(1, layout.shards), shards_per_wave):
        last_shard = first_shard + shards_per_wave - 1
        index = Table(
            root.spark,
            root.child(f"index/{first_shard}-{last_shard}").path,
            INDEX_SCHEMA,
        )
        if not index.exists():
            # Slots are contiguous, so the partition boundaries are known without sampling.
            wave_df = sharded_df.filter(col("shard").between(first_shard, last_shard))
            sorted_df = repartition_by_index(
                wave_df, "shard", shards_per_wave
            ).sortWithinPartitions("slot")
            with settings(root.spark, SHUFFLE_CLEANUP_CONF):
                index.replace(
                    map_batches(
                        sorted_df,
                        partial(_write_shards, root.uri, layout),
                        INDEX_SCHEMA,
                    )
                )
        index_dfs.append(index.read())
    if not root.child("_SUCCESS").exists():
        root.child("_SUCCESS").write_text("")
    return union_all(index_dfs)


def _write_shards(uri: str, layout: ShardLayout, batches: Batches) -> Iterator[Columns]:
    """Write each shard to a temp file and rename it, so a failed task leaves no partial shard."""
    fs, root = _file_system(uri)
    padding = np.full(layout.sequence_length, layout.pad_id, layout.id_type).tobytes()
    for shard, shard_batches in groupby(
        iter_groups(batches, ["shard"]), lambda b: b["shard"][0].as_py()
    ):
        temp_path = f"{root}/_attempt-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream:
            for batch in shard_batches:
                records = batch["ids"].to_pylist()
                stream.write(
                    b"".join(record + padding[len(record) :] for record in records)
                )
                sequences = [
                    np.frombuffer(record, layout.id_type) for record in records
                ]
                yield {
                    **{
                        name: batch[name]
                        for name in ("slot", "shard", "sequence_id", "doc_ids")
                    },
                    "byte_offset": batch["slot"].to_numpy()
                    % layout.shard_sequences
                    * layout.stride,
                    "n_tokens": list(map(len, sequences)),
                    "ids_crc32": [
                        zlib.crc32(sequence.astype("<u4")) for sequence in sequences
                    ],
                }
        fs.move(temp_path, _shard_path(root, shard))


def _file_system(uri: str) -> tuple[FileSystem, str]:
    # Arrow uses the s3 scheme instead of Hadoop's s3a.
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/shard-{shard:06d}.bin"
