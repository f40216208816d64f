"""Fast corpus-scale tokenization using a ``tokenizers`` file."""

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from cinelake.llm.support.arrays import chunk_slices
from cinelake.llm.support.tasks import batch_udf, list_array, raw_bytes, release_memory
from cinelake.sources.vocabulary import read_vocabulary

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
CHUNK_BYTES = 24 * 2**20
SCAN_BYTES = 2**18
WORDS_AT_ONCE = 2**15
TOKEN_IDS_TYPE = pa.list_(pa.int32())

# One space or newline followed by Latin characters. All regex engines split these identically.
PLAIN_WORD_PATTERN = r"\A[ \n][!-~\x{A1}-\x{24F}]+\z"
# ``tiktoken`` runtime is quadratic in word length.
MAX_PLAIN_BYTES = 128
# The byte-level BPE pre-tokenization pattern, without the lookahead rule for whitespace runs.
PLAIN_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
)


class Vocabulary:
    """A size-validated tokenizer file, broadcast to the executors.

    ``path`` defaults to ``DEFAULT_VOCABULARY`` in the ``TOKENIZER_DIR`` directory. If
    ``literal_specials`` is set, special tokens in the input are encoded as ordinary text.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, literal_specials=False
    ):
        tokenizer_json = read_vocabulary(path, DEFAULT_VOCABULARY).decode()
        self.size = max(Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
        self._content = spark.sparkContext.broadcast(tokenizer_json)
        self._literal_specials = literal_specials

    def constant(self, text: str) -> list[int]:
        """Return the token ids of a constant string, such as a template fragment."""
        return (
            Tokenizer.from_str(self._content.value)
            .encode(text, add_special_tokens=False)
            .ids
        )

    def ids(self, text: Column | str) -> Column:
        """Return the token ids of a non-null text column."""
        return batch_udf(self.encode, "array<int>")(text)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as ``tokenizers`` would, without adding special tokens."""
        encoder = _encoder(self._content.value, self._literal_specials)
        release_memory()
        chunks = chunk_slices(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)
        return pa.concat_arrays(
            [
                pa.array([], TOKEN_IDS_TYPE),
                *(encoder.encode(texts[chunk]) for chunk in chunks),
            ]
        )

    def encode_documents(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text counts, with ``end_id`` appended to each text."""
        encoded = self.encode(texts)
        release_memory()
        lengths = encoded.value_lengths().to_numpy().astype(np.int64)
        ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(lengths), end_id)
        del encoded
        release_memory()
        return ids, lengths + 1


class _Encoder:
    """Encode each distinct word once, since byte-level BPE never merges across word boundaries.

    Plain words use ``tiktoken``, which applies the same merges several times faster. Other words,
    and all input for other tokenizer types, fall back to ``tokenizers``.
    """

    def __init__(self, tokenizer_json: str, literal_specials: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = literal_specials
        config = json.loads(self._tokenizer.to_str())
        self._specials = [token["content"] for token in config["added_tokens"]]
        ranks = _merge_ranks(config)
        self._plain = ranks and tiktoken.Encoding(
            "plain",
            pat_str=PLAIN_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._token_bytes = np.zeros(max(ranks.values(), default=0) + 1, np.int32)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._plain:
            return self._encode_each(texts)
        words, text_offsets = _split_into_words(texts)
        words = words.dictionary_encode()
        release_memory()
        starts = range(0, len(words.dictionary), WORDS_AT_ONCE)
        chunks = (
            self._encode_words(words.dictionary.slice(start, WORDS_AT_ONCE))
            for start in starts
        )
        encoded = pa.concat_arrays([pa.array([], TOKEN_IDS_TYPE), *chunks]).take(
            words.indices
        )
        del words
        release_memory()
        return pa.ListArray.from_arrays(
            encoded.offsets.take(text_offsets), encoded.values
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        is_plain &= pc.binary_length(words).to_numpy() <= MAX_PLAIN_BYTES
        for special_token in self._specials:
            is_plain &= ~pc.match_substring(words, special_token).to_numpy(
                zero_copy_only=False
            )
        data, offsets = raw_bytes(words.filter(is_plain))
        ids = self._plain.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        )
        bounds = np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, "right")
        fallback_ids = self._encode_each(words.filter(~is_plain))
        parts = [list_array(ids.view(np.int32), np.diff(bounds)), fallback_ids]
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(parts).take(indices)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        decoded = (
            text.decode(errors="replace")
            for text in texts.view(pa.binary()).to_pylist()
        )
        encode = self._tokenizer.encode
        return pa.array(
            [encode(text, add_special_tokens=False).ids for text in decoded],
            TOKEN_IDS_TYPE,
        )


_encoder = lru_cache(maxsize=2)(_Encoder)


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space or newline that follows a visible character.

    Returns the words and the offsets of each text in the word array.
    """
    data, offsets = raw_bytes(texts)
    offset_chunks = []
    for start in range(0, len(data) + 1, SCAN_BYTES):
        chunk = data[start : start + SCAN_BYTES]
        separators = np.flatnonzero((chunk == 0x20) | (chunk == 0x0A)) + start
        separators = separators[separators >= 2]
        prev_byte = data[separators - 1]
        lead_byte = data[separators - 2]
        after_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
            (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
        )
        text_starts = offsets[
            slice(*np.searchsorted(offsets, [start, start + SCAN_BYTES]))
        ]
        is_boundary = np.zeros(len(chunk) + 1, bool)
        is_boundary[separators[after_visible] - start] = is_boundary[
            text_starts - start
        ] = True
        offset_chunks.append(np.flatnonzero(is_boundary).astype(np.int32) + start)
    word_offsets = np.concatenate(offset_chunks)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(word_offsets, offsets)


def _merge_ranks(config: dict) -> dict[bytes, int]:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order, else return {}."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    required_options = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    crosses_word_boundary = (
        token["lstrip"]
        or token["rstrip"]
        or token["content"].split() != [token["content"]]
        for token in config["added_tokens"]
    )
    if (
        model["type"] != "BPE"
        or config["normalizer"]
        or not required_options.items() <= pre_tokenizer.items()
        or any(map(model.get, unsupported_options))
        or any(crosses_word_boundary)
    ):
        return {}
    # Visible Latin-1 bytes map to themselves; the rest map to code points starting at U+0100.
    visible_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(0x100)) - set(visible_bytes)), 0x100)
    )
    alphabet = [chr(codepoint) for codepoint in (*visible_bytes, *codepoint_to_byte)]
    vocab = model["vocab"]
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    if not vocab.keys() >= set(alphabet) or any(
        vocab[a] >= vocab[b] for a, b in zip(merged_tokens, merged_tokens[1:])
    ):
        return {}
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): vocab[token]
        for token in alphabet + merged_tokens
    }
