"""Build chat training examples from multi-speaker dialogues, one per speaker's perspective.

A turn is rendered in the ChatML style::

    <|im_start|>user name=Ada
    Hello<|im_end|>

The two special tokens use the first two ids after the vocabulary. No text tokenizes to those ids,
so a turn that contains a literal special token cannot impersonate another speaker.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    floor,
    lit,
    nullif,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from cinelake.llm.support.documents import order_id, text_or_empty
from cinelake.llm.support.skew import lookup
from cinelake.llm.support.tokenizer import Vocabulary
from cinelake.operators.ordering import with_run_number

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
UNKNOWN_SPEAKER = "unknown"
TURN_COLUMNS = ["turn", "speaker", "text"]


def rotate_perspectives(
    turns: DataFrame,
    speaker: str = "role",
    system_speaker: str = "system",
    vocabulary: str | None = None,
    max_turns: int = 256,
    context_turns: int = 64,
) -> DataFrame:
    """Build one example per conversation participant, with that participant as the assistant.

    ``turns`` has ``conv_id``, ``turn``, ``text`` and the ``speaker`` column. Other participants
    appear as named users. The ``system_speaker`` keeps its role and is not a participant.

    An example has ``conv_id``, ``part``, ``assistant``, ``messages`` (``role``, ``name``,
    ``content``), the rendered ``text``, its ``input_ids``, and a ``loss_mask`` that is 1 on the
    assistant's content and end-of-turn tokens.

    A conversation longer than ``max_turns`` is split into parts, each rendered for the participants
    who speak in it. Later parts begin with ``n_context`` messages with a loss mask of 0: the
    earlier system turns (the first ``max_turns`` only) and the preceding ``context_turns`` turns.

    Turns are ordered by ``turn`` with nulls last, then by speaker and text. Rows are deduplicated.
    Null text is treated as empty, a null or blank speaker becomes ``UNKNOWN_SPEAKER``, and rows
    with a null ``conv_id`` form one conversation. System turns alone produce no example. Other
    columns are ignored, and empty input returns an empty result.
    """
    if max_turns < 1:
        raise ValueError("A part needs at least one turn")
    if context_turns < 0:
        raise ValueError("The number of context turns must not be negative")
    tokenizer = Vocabulary(turns.sparkSession, vocabulary, literal_specials=True)
    speaker_name = trim(regexp_replace(col(speaker).cast("string"), r"\s+", " "))
    normalized_df = turns.select(
        "conv_id",
        xxhash64("conv_id").alias("conversation"),
        order_id("turn").alias("turn"),
        coalesce(nullif(speaker_name, lit("")), lit(UNKNOWN_SPEAKER)).alias("speaker"),
        text_or_empty().alias("text"),
    )
    is_system = col("speaker") == system_speaker
    user_header = concat(lit("user name="), "speaker", lit("\n"))
    # Tokenize before exploding by participant, so each turn is tokenized only once per part.
    tokenized_df = (
        _chunk_conversations(normalized_df, is_system, max_turns, context_turns)
        .withColumn("role", when(is_system, "system").otherwise("user"))
        .withColumn("header", when(is_system, "system\n").otherwise(user_header))
        .withColumns(
            {"header_ids": tokenizer.ids("header"), "text_ids": tokenizer.ids("text")}
        )
    )
    turn_struct = struct(
        *TURN_COLUMNS, "role", "header", "header_ids", "text_ids", "is_context"
    )
    new_turns = F.filter("turns", lambda turn: ~turn["is_context"])
    participants = array_remove(array_distinct(new_turns["speaker"]), system_speaker)
    perspectives_df = (
        tokenized_df.groupBy("conv_id", "part")
        .agg(sort_array(collect_set(turn_struct)).alias("turns"))
        .withColumn("n_context", size("turns") - size(new_turns))
        .withColumn("assistant", explode(participants))
    )
    return perspectives_df.select(
        "conv_id", "part", "assistant", *_build_example_columns(tokenizer), "n_context"
    )


def _chunk_conversations(
    df: DataFrame, is_system: Column, max_turns: int, context_turns: int
) -> DataFrame:
    """Assign each turn a ``part`` and copy it, flagged ``is_context``, to later parts that need it.

    Only long conversations are numbered, and no task holds one in full.
    """
    long_counts_df = df.groupBy("conversation").count().filter(col("count") > max_turns)
    with_counts_df = lookup(df, long_counts_df, ["conversation"], TURN_COLUMNS)
    long_df = with_counts_df.filter(col("count").isNotNull()).withColumn(
        "content", xxhash64(*TURN_COLUMNS)
    )
    numbered_df = with_run_number(
        long_df, ["conversation"], TURN_COLUMNS, "content", "number"
    ).distinct()
    turn_window = Window.partitionBy("conversation").orderBy("number")
    prompt_ends_df = (
        numbered_df.filter(is_system)
        .withColumn("nth", row_number().over(turn_window))
        .filter(col("nth") <= max_turns)
        .groupBy("conversation")
        .agg(F.max("number").alias("prompt_end"))
    )
    in_prompt = is_system & (col("number") <= col("prompt_end"))
    context_end = when(in_prompt, col("count")).otherwise(col("number") + context_turns)
    first_part, last_part = (
        floor((n - 1) / max_turns) for n in (col("number"), context_end)
    )
    chunked_df = (
        lookup(numbered_df, prompt_ends_df, ["conversation"], ["number"])
        .withColumn("part", explode(sequence(first_part, last_part)))
        .select(
            "conv_id",
            *TURN_COLUMNS,
            "part",
            (col("part") > first_part).alias("is_context"),
        )
    )
    return (
        with_counts_df.filter(col("count").isNull())
        .select("conv_id", *TURN_COLUMNS, lit(0).cast("bigint").alias("part"))
        .withColumn("is_context", lit(False))
        .unionByName(chunked_df)
    )


def _build_example_columns(tokenizer: Vocabulary) -> list[Column]:
    """Build an example's output columns from the ``turns`` and ``assistant`` columns."""
    assistant_header = "assistant\n"
    assistant_header_ids, newline_ids = (
        lit(tokenizer.constant(text)) for text in (assistant_header, "\n")
    )
    start_ids = lit([tokenizer.size])
    end_ids = lit([tokenizer.size + 1])

    def when_assistant(
        turn: Column, value: Column | str | int | None, default: Column | int
    ) -> Column:
        return when(turn["speaker"] == col("assistant"), value).otherwise(default)

    def build_message(turn: Column) -> Column:
        name = when_assistant(turn, None, when(turn["role"] == "user", turn["speaker"]))
        role = when_assistant(turn, "assistant", turn["role"])
        return struct(
            role.alias("role"), name.alias("name"), turn["text"].alias("content")
        )

    def render_turn(turn: Column) -> Column:
        header = when_assistant(turn, assistant_header, turn["header"])
        return concat(lit(TURN_START), header, turn["text"], lit(f"{TURN_END}\n"))

    def build_prefix_ids(turn: Column) -> Column:
        return concat(
            start_ids, when_assistant(turn, assistant_header_ids, turn["header_ids"])
        )

    def build_input_ids(turn: Column) -> Column:
        return concat(build_prefix_ids(turn), turn["text_ids"], end_ids, newline_ids)

    def build_loss_mask(turn: Column) -> Column:
        mask_value = when(turn["is_context"], 0).otherwise(when_assistant(turn, 1, 0))
        return concat(
            array_repeat(lit(0), size(build_prefix_ids(turn))),
            array_repeat(mask_value, size(turn["text_ids"]) + 1),
            array_repeat(lit(0), size(newline_ids)),
        )

    return [
        transform("turns", build_message).alias("messages"),
        concat_ws("", transform("turns", render_turn)).alias("text"),
        flatten(transform("turns", build_input_ids)).alias("input_ids"),
        flatten(transform("turns", build_loss_mask))
        .cast("array<tinyint>")
        .alias("loss_mask"),
    ]
