"""Pack related documents into the same training window using BM25 retrieval.

This follows structured packing (Staniszewski et al. 2023). The set of unpacked documents is
mutable state that a single task must own, so the index is sharded by document. Sharding is not
random: each document is assigned by its routing term, the highest-weighted term it shares with
any other document. A routing term is split across shards only if its documents would overload
one. All shards score with corpus-wide statistics.
"""

import math
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    least,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from cinelake.llm.bm25 import CorpusStatistics, InvertedIndex
from cinelake.llm.support import arrays
from cinelake.llm.support.documents import (
    DOCUMENT_KEYS,
    with_document_keys,
    text_or_empty,
)
from cinelake.llm.support.skew import repartition_by_index, lookup, with_duplicate_index
from cinelake.llm.support.staging import staged
from cinelake.llm.support.tasks import (
    Batches,
    Columns,
    batch_udf,
    iter_groups,
    list_array,
    map_batches,
)
from cinelake.llm.support.tokenizer import Vocabulary

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint,"
    " sequence_id bigint, offset bigint, copy bigint"
)
# Per-document overhead added to the text size, so many tiny documents cannot overload a shard.
DOCUMENT_BYTES = 512
# Texts with more duplicates than this are spread across shards, so they need not share windows.
COPIES_PER_SHARD = 128
ROW_KEYS = [*DOCUMENT_KEYS, "twin"]


def pack_by_retrieval(
    docs: DataFrame,
    window: int = 2048,
    vocabulary: str | None = None,
    end_id: int = 1,
    query_terms: int = 32,
    shard_bytes: int = 16 * 2**20,
    term_bits: int = 22,
    with_ids: bool = True,
) -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens and return one row per piece.

    Each document is encoded as its token ids followed by ``end_id``. A window starts with a seed
    document and is filled with the unpacked documents that score highest for the seed's top
    ``query_terms`` terms by weight. The document that overflows is split and seeds the next
    window, so only the last window of each shard (about ``shard_bytes``) can be partial.
    Retrieval skips duplicates of any text already in the window.

    A piece is a slice of ``length`` ids beginning at ``start`` in a document of ``doc_tokens``
    tokens, placed at ``offset`` in sequence ``sequence_id``. ``ids`` holds those ids (omitted if
    ``with_ids`` is false), and ``ids_crc32`` is their checksum as little-endian 32-bit integers.
    The high 32 bits of a sequence id are the shard id, and the low 32 are a zero-based counter.

    Every row is packed: a null text becomes just ``end_id``, and a long text spans multiple
    windows. Rows with the same id and text are distinguished by the zero-based ``copy`` index.
    Null ids stay null, other columns are ignored, and empty input produces no pieces.
    """
    if min(window, query_terms, shard_bytes) < 1:
        raise ValueError("The window, the query and the shards must not be empty")
    spark = docs.sparkSession
    keyed_docs = with_document_keys(docs).select(
        *DOCUMENT_KEYS, col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    statistics = CorpusStatistics.of(keyed_docs.select("text"), term_bits)
    corpus = spark.sparkContext.broadcast(statistics)
    total_bytes = statistics.text_bytes + statistics.documents * DOCUMENT_BYTES
    num_shards = max(1, math.ceil(total_bytes / shard_bytes))

    route_udf = batch_udf(partial(_select_routing_terms, corpus), "int")
    routed = staged(
        with_duplicate_index(keyed_docs, above=COPIES_PER_SHARD).withColumns(
            {"route": route_udf("text"), "bytes": octet_length("text") + DOCUMENT_BYTES}
        )
    )
    # A shard may exceed its target size by 50%, which is the budget for one routing term. Shards
    # that are still too large are split in routing term order.
    assigned = _with_shards(routed, num_shards, route_bytes=shard_bytes / 2)
    sharded = repartition_by_index(assigned, "shard", num_shards).sortWithinPartitions(
        "shard", "route", *ROW_KEYS
    )
    encode = partial(Vocabulary(spark, vocabulary).encode_documents, end_id=end_id)

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        grouped_batches = iter_groups(_with_copy_numbers(batches), ["shard"])
        for shard_id, shard_batches in groupby(
            grouped_batches, lambda batch: batch["shard"][0].as_py()
        ):
            sequence_id = shard_id << 32
            for shard_docs in _split_oversized_shards(
                shard_batches, 3 * shard_bytes // 2
            ):
                ids, lengths = encode(shard_docs["text"])
                index = InvertedIndex(shard_docs["text"], corpus.value)
                order = _compute_packing_order(
                    index,
                    lengths,
                    shard_docs["text_hash"].to_pylist(),
                    window,
                    query_terms,
                )
                del index
                pieces = _split_into_pieces(
                    shard_docs, ids, lengths, order, window, sequence_id, with_ids
                )
                del ids
                sequence_id = pieces["sequence_id"][-1] + 1
                yield pieces

    return map_batches(
        sharded, pack_partition, PIECES_SCHEMA + ", ids array<int>" * with_ids
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Combine pieces into one row per sequence, with ``sequence_id``, ``doc_ids`` and ``ids``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            flatten("pieces.ids").alias("ids"),
        )
    )


def _select_routing_terms(corpus: Broadcast, texts: pa.Array) -> np.ndarray:
    """Return each text's highest-weighted term shared with another document, or -1 if none."""
    statistics = corpus.value
    routes = np.full(len(texts), -1, np.int32)
    for doc_indices, terms, weights in statistics.weigh(texts):
        shared = np.flatnonzero(statistics.frequencies(terms) > 1)
        starts = np.flatnonzero(arrays.run_start_mask(doc_indices[shared]))
        # Positive floats sort like their bit patterns, so one max finds the weight and its term.
        sort_keys = (
            weights[shared].view(np.int32).astype(np.int64) << 32 | terms[shared]
        )
        top_terms = np.maximum.reduceat(sort_keys, starts).astype(np.int32)
        routed_indices = doc_indices[shared[starts]]
        routes[routed_indices] = top_terms
    return routes


def _with_shards(routed: DataFrame, num_shards: int, route_bytes: float) -> DataFrame:
    """Add a ``shard`` column, giving each routing term one shard per ``route_bytes`` of data.

    Excess duplicates of a text go to additional shards, so they do not count toward that size.
    """
    text_counts = routed.groupBy("route", "text_hash", "bytes").count()
    route_size = F.sum(least("count", lit(COPIES_PER_SHARD)) * col("bytes"))
    skewed_routes = (
        text_counts.groupBy("route")
        .agg(ceil(route_size / route_bytes).alias("ways"))
        .filter("ways > 1")
    )
    skewed_texts = (
        routed.groupBy("text_hash")
        .agg(ceil(count("*") / COPIES_PER_SHARD).alias("lots"))
        .filter("lots > 1")
    )
    route_splits, text_splits = (coalesce(name, lit(1)) for name in ("ways", "lots"))
    salt = pmod("text_hash", route_splits) + route_splits * pmod(
        xxhash64(*ROW_KEYS), text_splits
    )
    return (
        lookup(
            lookup(routed, skewed_routes, ["route"], ROW_KEYS),
            skewed_texts,
            ["text_hash"],
            ROW_KEYS,
        )
        .withColumn("shard", pmod(F.hash("route") + salt, lit(num_shards)))
        .drop("bytes", "ways", "lots")
    )


def _with_copy_numbers(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Add a ``copy`` column that numbers each document's duplicate rows.

    The duplicates must either be numbered by ``twin`` already or be contiguous in this partition.
    """
    previous_key, copy_number = None, 0
    for batch in batches:
        copy_numbers = []
        for row_key in zip(*(batch[name].to_pylist() for name in ROW_KEYS)):
            previous_key, copy_number = row_key, (
                copy_number + 1 if row_key == previous_key else 0
            )
            copy_numbers.append(copy_number)
        yield batch.append_column(
            "copy", pc.add(batch["twin"], pa.array(copy_numbers, pa.int64()))
        )


def _split_oversized_shards(
    batches: Batches, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard as a single batch, or as batches of about ``max_bytes`` if it is oversized."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).to_numpy() + DOCUMENT_BYTES
        for chunk in arrays.chunk_slices(row_sizes, max_bytes // 8 + 1):
            buffer.append(batch[chunk])
            buffered_bytes += row_sizes[chunk].sum()
            if buffered_bytes >= max_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _compute_packing_order(
    index: InvertedIndex,
    lengths: np.ndarray,
    texts: list[int],
    window: int,
    query_terms: int,
) -> np.ndarray:
    """Return a shard's document indices in the order they are packed into windows."""
    unused, sizes = np.ones(len(lengths), bool), lengths.tolist()
    order, window_offset, hashes_in_window = [], 0, set()

    def append_document(doc_index: int) -> bool:
        """Append a document and return whether it reached the end of the window."""
        nonlocal window_offset
        order.append(doc_index)
        unused[doc_index] = False
        completed_windows, window_offset = divmod(
            window_offset + sizes[doc_index], window
        )
        if completed_windows:
            hashes_in_window.clear()
        hashes_in_window.add(texts[doc_index])
        return completed_windows > 0

    def fill_window(seed: int) -> int | None:
        for neighbour in index.search(seed, query_terms, unused).tolist():
            if texts[neighbour] not in hashes_in_window and append_document(neighbour):
                return neighbour
        return None

    # When neighbours run out, pick the next seed in hash order to keep duplicates apart.
    doc_indices = np.arange(len(sizes), dtype=np.uint64)
    for seed in np.argsort(arrays.pair_hashes(doc_indices, doc_indices)).tolist():
        if unused[seed]:
            append_document(seed)
            while seed is not None:
                seed = fill_window(seed)
    return np.array(order)


def _split_into_pieces(
    shard_docs: pa.RecordBatch,
    ids: np.ndarray,
    lengths: np.ndarray,
    order: np.ndarray,
    window: int,
    first_sequence_id: int,
    with_ids: bool,
) -> Columns:
    """Concatenate the documents in ``order`` and split at every document and window boundary."""
    doc_ends = np.cumsum(lengths[order])
    doc_starts = doc_ends - lengths[order]
    boundaries = np.union1d(doc_starts, np.arange(0, doc_ends[-1], window))
    order_indices = np.searchsorted(doc_ends, boundaries, "right")
    doc_indices = order[order_indices]
    starts = boundaries - doc_starts[order_indices]
    sizes = np.diff(boundaries, append=doc_ends[-1])
    token_offsets = (np.cumsum(lengths) - lengths)[doc_indices] + starts
    ids = ids.astype("<i4", copy=False)
    piece_tokens = [
        ids[offset : offset + size]
        for offset, size in zip(token_offsets.tolist(), sizes.tolist())
    ]
    pieces = {
        "doc_id": shard_docs["doc_id"].take(doc_indices),
        "start": starts,
        "length": sizes,
        "ids_crc32": list(map(zlib.crc32, piece_tokens)),
        "doc_tokens": lengths[doc_indices],
        "sequence_id": first_sequence_id + boundaries // window,
        "offset": boundaries % window,
        "copy": shard_docs["copy"].take(doc_indices),
    }
    if with_ids:
        pieces["ids"] = list_array(np.concatenate(piece_tokens), sizes)
    return pieces
