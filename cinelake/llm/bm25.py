"""BM25 over hashed terms, with corpus-wide statistics and a per-shard inverted index."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cinelake.llm.support import arrays
from cinelake.llm.support.tasks import (
    Batches,
    Columns,
    cells,
    list_array,
    map_batches,
    release_memory,
)

# Standard BM25 parameters: term frequency saturation (K1) and length normalization (B).
K1, B = 1.2, 0.75
# Tokenization lowercases ASCII letters and treats punctuation as whitespace.
TERM_BYTES = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)
CHUNK_BYTES = 2**18
COUNTERS_PER_BLOCK = 2**14
# Indices of the corpus totals, stored after the per-term counters.
DOCUMENTS, WORDS, BYTES = -3, -2, -1


class Postings(NamedTuple):
    """One entry per distinct (document, term) pair, sorted by document."""

    texts: np.ndarray
    terms: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide BM25 statistics. Memory use depends only on the number of term hash bits."""

    documents: int
    words: int
    text_bytes: int
    idf: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame, term_bits: int) -> CorpusStatistics:
        """Compute statistics over non-null ``text`` values, summing per-task counters by block."""
        if not 1 <= term_bits <= 26:
            raise ValueError("A term has 1 to 26 bits")
        size = 2**term_bits - DOCUMENTS
        schema = "block int, at array<int>, count array<bigint>"
        partial_counts = map_batches(
            texts, partial(_count_terms, term_bits, size), schema
        )
        totals = map_batches(
            partial_counts.repartition("block"), partial(_merge_counters, size), schema
        )
        counters = _sum_blocks(size, totals.toArrow().to_batches())
        idf = np.log((counters[DOCUMENTS] + 1) / (counters[:DOCUMENTS] + 0.5))
        return cls(*counters[DOCUMENTS:].tolist(), idf.astype(np.float32))

    def frequencies(self, terms: np.ndarray) -> np.ndarray:
        """Return the document frequency of each term."""
        return np.rint((self.documents + 1) * np.exp(-self.idf[terms]) - 0.5)

    def weigh(self, texts: pa.Array) -> Iterator[Postings]:
        """Yield per-document BM25 term weights, one chunk of documents at a time."""
        for doc_ids, terms, counts in term_counts(
            texts, len(self.idf).bit_length() - 1
        ):
            relative_lengths = (
                np.bincount(doc_ids, counts) * self.documents / max(self.words, 1)
            )
            length_norms = (K1 * (1 - B + B * relative_lengths)).astype(np.float32)
            weights = (
                self.idf[terms] * counts * (K1 + 1) / (counts + length_norms[doc_ids])
            )
            yield Postings(doc_ids, terms, weights)


class InvertedIndex:
    """BM25-weighted posting lists for the documents in one shard."""

    def __init__(self, texts: pa.Array, corpus_stats: CorpusStatistics):
        doc_ids, terms, weights = map(np.concatenate, zip(*corpus_stats.weigh(texts)))
        release_memory()
        order, starts = _sort_by_term(terms)
        del terms
        lengths = np.diff(starts, append=np.int32(len(order)))
        self._texts = doc_ids[order]
        self._weights = weights[order]
        self._list_starts = starts
        self._list_lengths = lengths
        # The forward index maps each document to its terms' posting lists and weights.
        self._bounds = np.searchsorted(doc_ids, np.arange(len(texts) + 1)).tolist()
        self._own_lists = np.empty_like(order)
        self._own_lists[order] = np.repeat(
            np.arange(len(starts), dtype=np.int32), lengths
        )
        self._own_weights = np.multiply(
            weights, (lengths > 1)[self._own_lists], out=weights
        )

    def search(
        self, query_doc_id: int, max_query_terms: int, allowed_mask: np.ndarray
    ) -> np.ndarray:
        """Return all allowed documents matching the query document, by descending BM25 score.

        The query uses the document's highest-weighted terms that also occur elsewhere in the
        shard. If those return no hits, it falls back to all of the document's terms.
        """
        doc_slice = slice(self._bounds[query_doc_id], self._bounds[query_doc_id + 1])
        list_ids = self._own_lists[doc_slice]
        if len(list_ids) > max_query_terms:
            top_indices = self._own_weights[doc_slice].argpartition(-max_query_terms)[
                -max_query_terms:
            ]
            if len(hits := self._ranked(list_ids[top_indices], allowed_mask)):
                return hits
        return self._ranked(list_ids, allowed_mask)

    def _ranked(self, list_ids: np.ndarray, allowed_mask: np.ndarray) -> np.ndarray:
        postings = arrays.concat_ranges(
            self._list_starts[list_ids], self._list_lengths[list_ids]
        )
        scores = np.bincount(
            self._texts[postings], self._weights[postings], len(allowed_mask)
        )
        hits = np.flatnonzero((scores > 0) & allowed_mask)
        return hits[(-scores[hits]).argsort(kind="stable")]


def term_counts(texts: pa.Array, term_bits: int) -> Iterator[Postings]:
    """Yield per-document term frequencies, one chunk of documents at a time."""
    sizes = pc.binary_length(texts).to_numpy() + 1
    for chunk in arrays.chunk_slices(sizes, CHUNK_BYTES):
        joined = b" ".join(texts[chunk].view(pa.binary()).to_pylist()).translate(
            TERM_BYTES
        )
        hashes, offsets = arrays.word_hashes(joined)
        word_counts = np.diff(
            np.searchsorted(offsets, np.cumsum(sizes[chunk])), prepend=0
        )
        shifted_doc_ids = np.repeat(
            np.arange(chunk.start, chunk.stop) << 32, word_counts
        )
        terms = (hashes >> np.uint64(64 - term_bits)).view(np.int64)
        pairs, counts = np.unique(shifted_doc_ids | terms, return_counts=True)
        yield Postings(
            (pairs >> 32).astype(np.int32), pairs.astype(np.int32), counts.astype("f4")
        )


def _sort_by_term(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a stable argsort of ``terms`` and each term's offset, sorting packed keys in place."""
    keys = terms.astype(np.int64)
    keys <<= 32
    keys |= np.arange(len(terms), dtype=np.int32)
    keys.sort()
    order = keys.astype(np.int32)
    keys >>= 32
    return order, np.flatnonzero(arrays.run_start_mask(keys)).astype(np.int32)


def _count_terms(term_bits: int, size: int, batches: Batches) -> Iterator[Columns]:
    counters = np.zeros(size, np.int64)
    for batch in batches:
        counters[DOCUMENTS] += batch.num_rows
        counters[BYTES] += pc.binary_length(batch["text"]).to_numpy().sum()
        for postings in term_counts(batch["text"], term_bits):
            np.add.at(counters, postings.terms, 1)
            counters[WORDS] += int(postings.values.sum(dtype=np.float64))
    yield _to_sparse_blocks(counters)


def _merge_counters(size: int, batches: Batches) -> Iterator[Columns]:
    yield _to_sparse_blocks(_sum_blocks(size, batches))


def _to_sparse_blocks(counters: np.ndarray) -> Columns:
    nonzero = np.flatnonzero(counters != 0).astype(np.int32)
    lengths = np.bincount(nonzero // COUNTERS_PER_BLOCK)
    blocks = np.flatnonzero(lengths)
    indices, counts = (
        list_array(values, lengths[blocks]) for values in (nonzero, counters[nonzero])
    )
    return {"block": blocks, "at": indices, "count": counts}


def _sum_blocks(size: int, batches: Batches) -> np.ndarray:
    counters = np.zeros(size, np.int64)
    for batch in batches:
        for indices, counts in zip(cells(batch["at"]), cells(batch["count"])):
            counters[indices] += counts
    return counters
