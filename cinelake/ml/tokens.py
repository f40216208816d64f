"""Encode examples as fixed-length sequences of subword ids for transformer input."""

import base64
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    lit,
    pandas_udf,
    size,
)

from cinelake.ml.examples import build_label_index
from cinelake.operators.dimensions import join_dimension
from cinelake.sources.vocabulary import read_vocabulary

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"


def encode_examples(
    examples: DataFrame, vocabulary: str | None = None, max_len: int = 256
) -> DataFrame:
    """Return ``id``, ``input_ids``, ``attention_mask`` and ``label_id`` for each example.

    ``vocabulary`` is a file of byte-level BPE ranks and defaults to ``DEFAULT_VOCABULARY`` in
    ``TOKENIZER_DIR``. The first id after the ranks serves as the BOS, EOS and padding token.
    Long texts are truncated to leave room for the EOS token.
    """
    ranks = read_vocabulary(vocabulary, DEFAULT_VOCABULARY)
    special_id = lit(len(ranks.split()) // 2)
    seq_len = size("tokens") + 2
    eos_and_padding = array_repeat(special_id, max_len - seq_len + 1)
    mask = concat(
        array_repeat(lit(1), seq_len), array_repeat(lit(0), max_len - seq_len)
    )
    tokens = _subword_ids(examples.sparkSession, col("text"), ranks, max_len - 2)
    label_index = build_label_index(examples).select(
        col("label").alias("name"), "label_id"
    )
    return (
        join_dimension(examples, label_index, [col("label") == col("name")], ["id"])
        .withColumn("tokens", tokens)
        .select(
            "id",
            concat(array(special_id), "tokens", eos_and_padding).alias("input_ids"),
            mask.alias("attention_mask"),
            col("label_id").cast("bigint"),
        )
    )


def _subword_ids(
    spark: SparkSession, text: Column, ranks: bytes, max_tokens: int
) -> Column:
    ranks_bc = spark.sparkContext.broadcast(ranks)

    @pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import tiktoken
        from tiktoken_ext.openai_public import r50k_pat_str

        fields = ranks_bc.value.split()
        merges = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        encoding = tiktoken.Encoding(
            "subwords", pat_str=r50k_pat_str, mergeable_ranks=merges, special_tokens={}
        )
        for texts in batches:
            yield pd.Series(
                [encoding.encode_ordinary(text)[:max_tokens] for text in texts]
            )

    return encode(text)
