"""Small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from cinelake.llm.support.tokenizer import DEFAULT_VOCABULARY
from cinelake.sources.vocabulary import read_vocabulary
from tests.support import make_df

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Names that collide with the operators' intermediate or output columns.
CLASHING_NAMES = (
    "order_id text_hash rest host salt count node root owner unique start end cut pos col kept"
    " copy row shard block route measures n_words n_bytes given before a.b"
).split()
TO_LETTERS = str.maketrans("0123456789", "ghijklmnop")


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_text(seed: int, n_words: int, topic: str = "") -> str:
    """Generate random words prefixed with ``topic``, so different topics share no words."""
    rng = random.Random(seed)
    syllables = ["an", "be", "ço", "dü", "el", "Fo", "gi", "ha", "ju", "ké", "lo", "mi"]
    return " ".join(
        topic + "".join(rng.choices(syllables, k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return nulls, blanks, a very long text and word, periodic texts and duplicate texts/rows/ids."""
    passage = random_text(1, 70)
    base_text = random_text(2, 120)
    return [
        (-5, base_text),
        (0, None),
        (1, ""),
        (2, " \t\r\n\x0b\x0c "),
        (3, "One"),
        (4, f"{random_text(3, 30)} {passage}\n{random_text(4, 30)}"),
        (5, f"{passage}\t{random_text(5, 10)}"),
        (6, base_text),
        (6, base_text),
        (7, random_text(6, 60)),
        (7, random_text(7, 60)),
        (8, "é" * 400),
        (9, "ab cd " * 150),
        (10, f"{random_text(8, 60_000)} {passage} {random_text(8, 80)}"),
        (11, "日本語 🙂 x  y\x00z  it's   <|endoftext|> 12\n\n İ ẞ \x1c\x85 end "),
        (12, base_text.replace(" ", "\n", 3) + " tail"),
        (
            13,
            f"one {random.Random(13).randbytes(100_000).hex().translate(TO_LETTERS)} word",
        ),
        (2**62, passage),
        (None, f"{base_text} {random_text(9, 20)}"),
        (None, None),
    ]


def documents(
    spark: SparkSession, texts: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` tuples; ``source`` defaults to null."""
    return make_df(spark, document_rows(texts), DOCUMENTS).repartition(n_partitions)


def document_rows(texts: list[tuple]) -> list[tuple]:
    return [
        (
            doc_id,
            text,
            None,
            source[0] if source else None,
            None if text is None else len(text),
        )
        for doc_id, text, *source in texts
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("extra").alias(name) for name in CLASHING_NAMES])


def count_rows(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow", plan))


@cache
def tokenizer(literal_specials: bool = False) -> Tokenizer:
    hf_tokenizer = Tokenizer.from_str(
        read_vocabulary(None, DEFAULT_VOCABULARY).decode()
    )
    hf_tokenizer.encode_special_tokens = literal_specials
    return hf_tokenizer


def document_token_ids(text: str | None) -> list[int]:
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 1]
