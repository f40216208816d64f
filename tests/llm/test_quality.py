from collections import Counter

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, translate

from cinelake.llm.quality import apply_quality_rules, compute_text_metrics
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    random_text,
    uses_python_udf,
    count_rows,
    with_clashing_columns,
    words_of,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_expected_metrics(text: str | None) -> tuple:
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a ", "a\n", "#🙂 ", "\r\n"])), min_size=30
    )
)
def test_metrics_match_brute_force(spark, parts):
    texts = list(enumerate("".join(part * 2) for part in parts))
    result = documents(spark, texts).select("doc_id", compute_text_metrics(col("text")))
    assert dict(result.collect()) == {
        doc_id: compute_expected_metrics(text) for doc_id, text in texts
    }


def test_computes_metrics_and_kept_flag_for_edge_case_rows(spark):
    result = apply_quality_rules(
        with_clashing_columns(documents(spark, edge_case_texts()))
    )
    expected = Counter()
    for doc_id, text in edge_case_texts():
        n_words, *_, n_repeated = metrics = compute_expected_metrics(text)
        expected[
            doc_id,
            text,
            "extra",
            *metrics,
            n_words >= 20 and 100 * n_repeated <= 30 * n_words,
        ] += 1
    assert (
        count_rows(result, "doc_id", "text", "host", *METRIC_COLUMNS, "kept")
        == expected
    )
    assert not uses_python_udf(result)


def test_boilerplate_removal_is_scoped_per_host(spark):
    texts = [
        (n, f"{random_text(n, 30)}\n\n Page {n}  OF\tthe site", "a") for n in range(6)
    ]
    texts += [
        (n, f"{random_text(n, 30)}\npage 1 of the site", "b") for n in range(6, 11)
    ]
    texts += [(11, f"{random_text(11, 17)}\npage 2024 of the site", "a")]
    texts += [(n, random_text(12, 30), "a") for n in range(12, 30)]
    rows = {
        row.doc_id: row
        for row in apply_quality_rules(documents(spark, texts)).collect()
    }
    for doc_id, text, _ in texts:
        if doc_id < 6:
            assert rows[doc_id].text == f"{random_text(doc_id, 30)}\n"
            assert rows[doc_id].n_removed_words == 5
        elif doc_id != 11:
            assert rows[doc_id].text == text
    assert [doc_id for doc_id, row in rows.items() if not row.kept] == [11]
    assert rows[11].depleted and not rows[11].base_failed


def test_boilerplate_is_removed_only_above_max_line_share(spark):
    texts = [(n, random_text(n, 30) + "\nfooter" * (n < 10)) for n in range(40)]
    for share, expected_count in [(0.2, 10), (0.25, 0)]:
        result = apply_quality_rules(documents(spark, texts), max_line_share=share)
        assert result.filter("n_removed_lines > 0").count() == expected_count


def test_boilerplate_is_still_removed_when_host_grows(spark):
    footer = random_text(99, 25)
    texts = [(n, f"{random_text(n, 30 if n else 5)}\n{footer}", "a") for n in range(50)]
    base_docs = documents(spark, texts).select("doc_id", "text", "source")
    id_as_letters = translate(col("id").cast("string"), "0123456789", "ghijklmnop")
    unrelated_docs = spark.range(50, 100_050).select("id", id_as_letters, lit("a"))
    expected = Counter((n, random_text(n, 30 if n else 5), n > 0) for n in range(50))
    for docs in (base_docs, base_docs.union(unrelated_docs)):
        edited = apply_quality_rules(docs).filter("n_removed_lines > 0")
        assert count_rows(edited, "doc_id", "text", "kept") == expected
