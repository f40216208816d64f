"""Quality rules: remove boilerplate lines repeated within a host and flag low-quality documents.

Implemented entirely with built-in Spark functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from cinelake.functions.binding import bind
from cinelake.llm.support.documents import (
    DOCUMENT_KEYS,
    with_document_keys,
    text_or_empty,
    restore_documents,
)
from cinelake.llm.support.skew import lookup
from cinelake.llm.support.staging import staged, staging_area
from cinelake.operators.frames import compute_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
MIN_WORDS = 20
REPEAT_WINDOW_WORDS = 8
MAX_REPEAT_PERCENT = 30


def apply_quality_rules(
    docs: DataFrame,
    host: str | Column = "source",
    max_line_documents: int = 5,
    max_line_share: float = 0.0,
    min_share_left: float = 0.3,
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and add quality metrics and a ``kept`` flag.

    Lines are compared after lowercasing and normalizing numbers and whitespace. A line is
    boilerplate for a ``host`` if it appears in more than ``max_line_documents`` of the host's
    documents, regardless of host size. If ``max_line_share`` is above 0, the line must also appear
    in more than that fraction of them. Exact duplicates count as one document and are left for
    deduplication. A document is ``depleted`` if lines were removed and it has fewer than
    ``MIN_WORDS`` words or less than ``min_share_left`` of its words remaining.

    The ``compute_text_metrics`` columns describe the original text. ``base_failed`` is true if
    that text is too short or too repetitive, and ``kept`` is true if neither ``base_failed`` nor
    ``depleted`` is.

    Documents with a null host are grouped as one host. Blank lines are never removed. A null text
    stays null and fails like an empty one. See ``support.documents`` for other edge cases.
    """
    host = col(host) if isinstance(host, str) else host
    keyed_docs = with_document_keys(docs, host=xxhash64(host))
    boilerplate = _find_boilerplate(keyed_docs, max_line_documents, max_line_share)
    docs_with_metrics = compute_once(
        keyed_docs, "measures", compute_text_metrics(text_or_empty())
    )
    metrics = {
        name: col("measures")[name]
        for name in docs_with_metrics.select("measures.*").columns
    }

    n_words = metrics["n_words"]
    n_removed = coalesce("removed_words", lit(0))
    base_failed = (n_words < MIN_WORDS) | (
        100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )
    min_remaining_words = greatest(lit(MIN_WORDS), min_share_left * n_words)
    depleted = (n_removed > 0) & (n_words - n_removed < min_remaining_words)
    return restore_documents(
        docs_with_metrics.join(boilerplate, ["host", *DOCUMENT_KEYS], "left"),
        docs,
        text=_remove_lines(col("text"), col("removed_lines")),
        **metrics,
        base_failed=base_failed,
        n_removed_lines=coalesce(array_size("removed_lines"), lit(0)).cast("bigint"),
        n_removed_words=n_removed,
        depleted=depleted,
        kept=~base_failed & ~depleted,
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of per-document metrics for a non-null text.

    The fields are ``n_words``; ``word_chars``, the number of code points in words; ``n_symbols``;
    ``n_dup_lines``, the number of non-blank lines that duplicate an earlier line; and
    ``n_repeat_words``, the number of words covered by a window of ``REPEAT_WINDOW_WORDS`` words
    that occurs more than once in the text.
    """

    def build_metrics(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        values = {
            "n_words": F.size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": bind(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *[value.cast("bigint").alias(name) for name, value in values.items()]
        )

    return bind(regexp_extract_all(text, lit(WORD_PATTERN), 0), build_metrics)


def _find_boilerplate(
    keyed_docs: DataFrame, max_documents: int, max_share: float
) -> DataFrame:
    """Return ``removed_lines`` (indices) and ``removed_words`` for documents with boilerplate."""
    digits_normalized = regexp_replace(lower(text_or_empty()), "[0-9]+", "0")
    normalized_text = regexp_replace(
        digits_normalized, r"[\x20\x09\x0B-\x0D]{2,}|[\x09\x0B-\x0D]", " "
    )
    line = trim("line")
    word_count = octet_length(line) - octet_length(replace(line, lit(" "))) + 1
    doc_count = count_distinct("text_hash")
    with staging_area(keyed_docs.sparkSession) as stage:
        lines = stage(
            keyed_docs.select(
                "host",
                *DOCUMENT_KEYS,
                posexplode(split(normalized_text, "\n")).alias("at", "line"),
            )
            .filter(line != "")
            .select(
                "host",
                *DOCUMENT_KEYS,
                "at",
                xxhash64(line).alias("line"),
                word_count.alias("words"),
            )
        )
        line_counts = lines.groupBy("host", "line").agg(doc_count.alias("documents"))
        frequent_lines = line_counts.filter(col("documents") > max_documents)
        if max_share > 0:
            host_counts = keyed_docs.groupBy("host").agg(
                doc_count.alias("host_documents")
            )
            frequent_lines = lookup(
                frequent_lines, host_counts, ["host"], ["line"]
            ).filter(col("documents") > max_share * col("host_documents"))
        return staged(
            lookup(lines, frequent_lines, ["host", "line"], DOCUMENT_KEYS)
            .filter(col("documents").isNotNull())
            .groupBy("host", *DOCUMENT_KEYS)
            .agg(collect_set(struct("at", "words")).alias("lines"))
            .select(
                "host",
                *DOCUMENT_KEYS,
                col("lines.at").alias("removed_lines"),
                _array_sum(col("lines.words")).alias("removed_words"),
            )
        )


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), line_indices
        )
        return concat_ws("\n", transform(remaining_indices, lambda i: lines[i]))

    return when(line_indices.isNull(), text).otherwise(
        bind(split(text, "\n"), join_remaining_lines)
    )


def _count_repeated_words(words: Column) -> Column:
    size = REPEAT_WINDOW_WORDS

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                [get(sorted_windows, i + step)["hash"] for step in (-1, 1)]
            )

        return sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return _array_sum(transform(gaps, lambda gap: least(gap, lit(size))))

    def count_words_in_repeats(windows: Column) -> Column:
        indexed_windows = transform(
            windows, lambda w, i: struct(w.alias("hash"), i.alias("start"))
        )
        starts = bind(sort_array(indexed_windows), find_duplicate_starts)
        return when(
            _count_duplicates(windows) > 0, bind(starts, count_covered_words)
        ).otherwise(0)

    return when(
        F.size(words) > size, bind(_window_hashes(words, size), count_words_in_repeats)
    ).otherwise(0)


def _window_hashes(words: Column, size: int) -> Column:
    """Compute a 64-bit hash of each ``size``-word window from the hashes of its two halves."""
    if size == 1:
        return words
    half_size = (size + 1) // 2

    def combine_halves(half_hashes: Column) -> Column:
        num_windows = F.size(words) - size + 1
        left = F.slice(half_hashes, 1, num_windows)
        right = F.slice(half_hashes, 1 + size - half_size, num_windows)
        return zip_with(left, right, lambda x, y: xxhash64(x, y))

    return bind(_window_hashes(words, half_size), combine_halves)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(array_distinct(values))


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("bigint"), lambda acc, x: acc + x)
