"""Document schema and conventions shared by the operators.

A document DataFrame has an integer ``doc_id`` and a string ``text``. Unless an operator states
otherwise:

- null text is treated as an empty string;
- a null ``doc_id`` stays null and sorts last;
- ids need not be unique, and rows with the same id and text get the same result;
- other columns pass through unchanged, unless overwritten by a result column of the same name;
- empty input produces an empty result with the usual schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

MAX_DOC_ID = 2**63 - 1
# Composite key used to identify and sort documents. Neither column is ever null.
DOCUMENT_KEYS = ["order_id", "text_hash"]


def with_document_keys(docs: DataFrame, **derived: Column) -> DataFrame:
    """Select ``DOCUMENT_KEYS``, ``doc_id``, ``text`` and the ``derived`` columns.

    All non-text input columns are preserved in the ``rest`` struct.
    """
    return docs.select(
        order_id("doc_id").alias("order_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
        "doc_id",
        "text",
        *[column.alias(name) for name, column in derived.items()],
        non_text_struct(docs).alias("rest"),
    )


def restore_documents(
    keyed_docs: DataFrame, docs: DataFrame, **results: Column
) -> DataFrame:
    """Restore the original columns after ``with_document_keys(docs)`` and apply ``results``."""
    columns = {name.lower(): col("rest")[name].alias(name) for name in docs.columns}
    columns["text"] = col("text")
    columns.update({name: column.alias(name) for name, column in results.items()})
    return keyed_docs.select(*columns.values())


def non_text_struct(docs: DataFrame) -> Column:
    """Pack all columns except ``text`` into a struct."""
    escaped_names = [
        name.replace("`", "``") for name in docs.columns if name.lower() != "text"
    ]
    return struct(*[f"`{name}`" for name in escaped_names])


def order_id(id_col: str) -> Column:
    return coalesce(col(id_col).cast("bigint"), lit(MAX_DOC_ID))


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")
