"""SimHash near-duplicate detection using the anchor points algorithm (Afrati et al. 2014).

Anchors are the codewords of a covering code: every bit string is within the covering radius of
one, its *home* anchor. If two strings differ in at most ``t`` bits, each is within the radius plus
``t`` of the other's home anchor. Each string is therefore replicated to all anchors within that
distance and compared with the strings that have that anchor as their home.

A Hamming code over all 64 bits would need about 130,000 replicas per fingerprint. Instead,
fingerprints are split into segments, each with its own code, and the distance threshold is divided
so that any two similar fingerprints meet it in at least one segment. No matching pair is missed.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    from_json,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from cinelake.llm.support.arrays import chunk_slices, concat_ranges
from cinelake.llm.support.components import UnionFind, with_components
from cinelake.llm.support.documents import (
    DOCUMENT_KEYS,
    with_document_keys,
    text_bytes,
    restore_documents,
)
from cinelake.llm.support.skew import lookup
from cinelake.llm.support.staging import staged, staging_area
from cinelake.llm.support.tasks import (
    Batches,
    Columns,
    document_udf,
    group_starts,
    map_batches,
    rebatch_by_group,
)

BITS = 64
SHINGLE_SEED = 42
SHINGLES_PER_BATCH = 2**15
PAIRS_PER_BATCH = 2**20
COVERING_RADIUS = 1
# Approximate cost of shuffling one extra fingerprint replica, measured in comparisons.
COMPARISONS_PER_COPY = 100
BUCKET_KEYS = ["segment", "anchor"]
TILE_KEYS = ["home_block", "guest_block"]


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    num_segments: int | None = None,
    block_rows: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, a 64-bit ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is
    the smallest id in the connected component. ``num_segments`` and ``block_rows`` only affect
    performance. Fewer segments mean more replicas per fingerprint but fewer comparisons: at
    distance 4, three segments give about 32 replicas and two give about 190. By default, the
    cheapest option is chosen from the number of distinct fingerprints. Anchor buckets with more
    than ``block_rows`` fingerprints are split across tasks.

    Null and blank texts have fingerprint 0 and are clustered like any other. ``component_id`` is
    null only if every id in the component is null. Other columns are ignored.
    """
    clustered = _assign_components(
        with_document_keys(docs), shingle_words, max_distance, num_segments, block_rows
    )
    return clustered.select("doc_id", col("node").alias("fingerprint"), "component_id")


def drop_simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    num_segments: int | None = None,
    block_rows: int = 2048,
) -> DataFrame:
    """Keep only the row with the smallest id in each ``cluster_by_simhash`` cluster.

    Ties are broken by text hash. If rows match on both, an arbitrary one is kept.
    """
    keyed_docs = with_document_keys(docs)
    representatives = (
        _assign_components(
            keyed_docs, shingle_words, max_distance, num_segments, block_rows
        )
        .groupBy("root")
        .agg(F.min(struct(*DOCUMENT_KEYS)).alias("first"))
        .select("first.*")
    )
    return restore_documents(
        keyed_docs.dropDuplicates(DOCUMENT_KEYS).join(representatives, DOCUMENT_KEYS),
        docs,
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: the bits set in over half of the shingle hashes."""
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, num_shingles, SHINGLES_PER_BATCH):
        shifted_words = [
            words[start + offset : start + offset + SHINGLES_PER_BATCH]
            for offset in range(shingle_size)
        ]
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


@dataclass(frozen=True)
class CoveringCode:
    """A code with covering radius 1 over ``width`` fingerprint bits, starting at bit ``shift``.

    The low bits use the largest Hamming code that fits; the remaining bits are unconstrained.
    """

    shift: int
    width: int
    threshold: int

    @classmethod
    def for_segments(cls, num_segments: int, max_distance: int) -> list["CoveringCode"]:
        """Build segment codes such that the sum of ``threshold + 1`` exceeds ``max_distance``."""
        if not 2 <= num_segments <= BITS or max_distance < 0:
            raise ValueError(
                "There must be 2 to 64 segments, and a distance of 0 or more"
            )
        bounds = [BITS * i // num_segments for i in range(num_segments + 1)]
        codes = [
            cls(
                bounds[i],
                bounds[i + 1] - bounds[i],
                (max_distance + 1 + i) // num_segments - 1,
            )
            for i in range(num_segments)
        ]
        return [code for code in codes if code.threshold >= 0]

    @property
    def parity_bits(self) -> int:
        return (self.width + 1).bit_length() - 1

    def cost(self, num_fingerprints: int) -> float:
        """Estimate the cost per fingerprint in comparisons, assuming a uniform distribution."""
        distances = range(COVERING_RADIUS + self.threshold + 1)
        num_replicas = (
            sum(math.comb(self.width, distance) for distance in distances)
            / 2**self.parity_bits
        )
        return num_replicas * (
            COMPARISONS_PER_COPY
            + num_fingerprints / 2 ** (self.width - self.parity_bits)
        )

    def anchors(self, fingerprints: Column) -> Column:
        """Return codewords within covering radius plus threshold of the segment, nearest first."""
        segment = shiftrightunsigned(fingerprints, self.shift).bitwiseAND(
            2**self.width - 1
        )
        syndrome = lit(0)
        for parity in range(self.parity_bits):
            parity_mask = sum(
                (self._syndrome(bit) >> parity & 1) << bit for bit in range(self.width)
            )
            syndrome += bit_count(segment.bitwiseAND(parity_mask)) % 2 * 2**parity
        flip_masks = from_json(lit(json.dumps(self._flips())), "array<array<bigint>>")
        return transform(flip_masks[syndrome], lambda mask: segment.bitwiseXOR(mask))

    def _flips(self) -> list[list[int]]:
        """Return the XOR masks that clear each syndrome, in order of increasing Hamming weight."""
        flip_masks = [[] for _ in range(2**self.parity_bits)]
        for weight in range(COVERING_RADIUS + self.threshold + 1):
            for bits in combinations(range(self.width), weight):
                flip_masks[reduce(xor, map(self._syndrome, bits), 0)].append(
                    sum(1 << b for b in bits)
                )
        return flip_masks

    def _syndrome(self, bit: int) -> int:
        return bit + 1 if bit + 1 < 2**self.parity_bits else 0


def choose_segment_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the lowest-cost segment count for the given number of distinct fingerprints."""

    def estimate_cost(num_segments: int) -> float:
        codes = CoveringCode.for_segments(num_segments, max_distance)
        return sum(code.cost(num_fingerprints) for code in codes)

    return min(range(2, max(3, max_distance // 2 + 2)), key=estimate_cost)


def find_fingerprint_edges(
    nodes: DataFrame, max_distance: int, num_segments: int, block_rows: int
) -> DataFrame:
    """Return edges (``node``, ``other``) that form the same components as all similar pairs."""
    codes = CoveringCode.for_segments(num_segments, max_distance)
    anchors = array(*[code.anchors(col("node")) for code in codes])
    replicas = (
        nodes.select("node", posexplode(anchors).alias("segment", "anchors"))
        .select("node", "segment", posexplode("anchors").alias("nearness", "anchor"))
        .select("node", *BUCKET_KEYS, (col("nearness") == 0).alias("at_home"))
    )
    tiles = tile_buckets(replicas, block_rows)
    return map_batches(
        tiles, partial(_find_similar_pairs, max_distance), "node bigint, other bigint"
    )


def tile_buckets(replicas: DataFrame, block_rows: int) -> DataFrame:
    """Split each bucket into a grid of bounded tiles, sorted by ``BUCKET_KEYS`` and ``TILE_KEYS``.

    Fingerprints marked ``at_home`` are hashed to grid rows, and all fingerprints to grid columns.
    Most are not ``at_home``, and those need no further replication if the grid has only one row.
    """
    counts = {"guest_blocks": F.count("*"), "home_blocks": count_if("at_home")}
    block_counts = [
        ceil(count / block_rows).cast("int").alias(name)
        for name, count in counts.items()
    ]
    skewed_buckets = (
        replicas.groupBy(*BUCKET_KEYS)
        .agg(*block_counts)
        .filter(col("guest_blocks") > 1)
    )
    num_columns, num_rows = (greatest(name, lit(1)) for name in counts)
    column = pmod(F.hash("node"), num_columns)
    row = pmod(xxhash64("node"), num_rows).cast("int")
    # Non-negative steps replicate a fingerprint down its column; negative steps, along its row.
    steps = sequence(when(col("at_home"), 1 - num_columns).otherwise(0), num_rows - 1)
    return (
        lookup(replicas, skewed_buckets, BUCKET_KEYS, ["node"])
        .withColumn("step", explode(steps))
        .withColumn("home_block", when(col("step") < 0, row).otherwise(col("step")))
        .withColumn("guest_block", pmod(column + least("step", lit(0)), num_columns))
        .withColumn("at_home", col("at_home") & (col("home_block") == row))
        .select("node", "at_home", *BUCKET_KEYS, *TILE_KEYS)
        .repartition(*BUCKET_KEYS, *TILE_KEYS)
        .sortWithinPartitions(*BUCKET_KEYS, *TILE_KEYS)
    )


def _assign_components(
    keyed_docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    num_segments: int | None,
    block_rows: int,
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    fingerprint_udf = document_udf(
        partial(fingerprint, shingle_words=shingle_words), "bigint"
    )
    fingerprints = staged(
        keyed_docs.select(
            *DOCUMENT_KEYS, "doc_id", fingerprint_udf(text_bytes()).alias("node")
        )
    )
    with staging_area(keyed_docs.sparkSession) as stage:
        nodes = stage(
            fingerprints.groupBy("node").agg(
                F.min("doc_id").alias("first_id"), F.count("*").alias("n")
            )
        )
        if num_segments is None:
            num_segments = choose_segment_count(nodes.count(), max_distance)
        edges = find_fingerprint_edges(nodes, max_distance, num_segments, block_rows)
        components = with_components(nodes, edges)
    is_single_doc_root = (col("n") == 1) & (col("root") == col("node"))
    component_overrides = components.filter(
        ~(is_single_doc_root & col("component_id").eqNullSafe(col("first_id")))
    )
    return (
        lookup(
            fingerprints,
            component_overrides.select("node", "root", "component_id"),
            ["node"],
            DOCUMENT_KEYS,
        )
        .withColumn("root", coalesce("root", "node"))
        .withColumn("component_id", coalesce("component_id", "doc_id"))
    )


def _find_similar_pairs(max_distance: int, batches: Batches) -> Iterator[Columns]:
    """Compare each ``at_home`` fingerprint with all others in its tile and yield edges to roots."""
    for batch in rebatch_by_group(batches, [*BUCKET_KEYS, *TILE_KEYS]):
        nodes = batch["node"].to_numpy()
        tile_starts = group_starts(batch, [*BUCKET_KEYS, *TILE_KEYS])
        home_indices = np.flatnonzero(batch["at_home"].to_numpy(zero_copy_only=False))
        tile_indices = np.searchsorted(tile_starts, home_indices, "right") - 1
        offsets = tile_starts[tile_indices]
        sizes = np.diff(tile_starts, append=len(nodes))[tile_indices]
        union_find = UnionFind(nodes)
        for chunk in chunk_slices(sizes, PAIRS_PER_BATCH):
            left = np.repeat(home_indices[chunk], sizes[chunk])
            right = concat_ranges(offsets[chunk], sizes[chunk])
            is_similar = (
                np.bitwise_count((nodes[left] ^ nodes[right]).view(np.uint64))
                <= max_distance
            )
            union_find.connect(left[is_similar], right[is_similar])
        roots = union_find.roots()
        yield {"node": nodes[roots != nodes], "other": roots[roots != nodes]}
