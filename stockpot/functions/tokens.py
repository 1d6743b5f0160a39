"""GPT-2 byte-pair encoding (BPE) and helpers for building fixed-length language model inputs."""

from __future__ import annotations

import json
import os
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from stockpot.functions.arrays import chunked_arrow_udf

TOKENIZER_DIR_CONFIG_KEY = "spark.stockpot.tokenizerDir"
VOCABULARY_FILE = "byte_bpe_50k.json"
VOCABULARY_SIZE = 50_257
END_OF_TEXT = "<|endoftext|>"
END_OF_TEXT_ID = 50_256
IGNORED_LABEL = -100

# Byte-level pre-tokenizer regex. It consumes whitespace 64 characters at a time to avoid a stack overflow on long runs.
_PRETOKENIZE_PATTERN = r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|(?:\s{64}(?=\s\s))*\s+(?!\S)|\s+"
# UTF-8 leading bytes that never start a whitespace character.
_VISIBLE_BYTE_MASK = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
# Sentinel that delimits words. It cannot occur inside a word, because the text would be split at its space.
_WORD_END, _WORD_END_ID = "| !", 2**31 - 1
_TEXTS_PER_CHUNK = 2500


def resolve_vocabulary_path(filename: str = VOCABULARY_FILE) -> str:
    """Resolve a file in the directory set by the session config or else ``TOKENIZER_DIR``. It must exist on every node."""
    spark = SparkSession.getActiveSession()
    tokenizer_dir = (
        spark and spark.conf.get(TOKENIZER_DIR_CONFIG_KEY, None)
    ) or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Set {TOKENIZER_DIR_CONFIG_KEY} or TOKENIZER_DIR to the folder that holds {filename}."
        )
    return os.path.join(tokenizer_dir, filename)


def _build_byte_unicode_map() -> dict[int, int]:
    """Map code points from U+0100 to the unprintable bytes they encode. Printable Latin-1 bytes encode as themselves."""
    unprintable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(unprintable, start=256))


class Tokenizer:
    """Byte-level BPE tokenizer for Arrow batches, loaded from the JSON format of the ``tokenizers`` library."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_bytes())
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE")
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        unicode_to_byte = _build_byte_unicode_map()
        vocab = {
            token: token_id
            for token, token_id in config["model"]["vocab"].items()
            if token not in special_tokens
        }
        ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): token_id
            for token, token_id in vocab.items()
        }
        self.size = max([*ranks.values(), *special_tokens.values()]) + 1
        id_to_token = {token_id: token for token, token_id in ranks.items()}
        self._token_bytes = pa.array(
            [id_to_token.get(token_id, b"") for token_id in range(self.size)]
        )
        self._encoding = tiktoken.Encoding(
            path,
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens | {_WORD_END: _WORD_END_ID},
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token IDs.

        A space before a visible character always starts a new token, so each distinct word is encoded only once.
        """
        texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_string())])
        text_offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1)
        data = np.frombuffer(texts.buffers()[2], np.uint8, text_offsets[-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        space_positions = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[space_positions] = _VISIBLE_BYTE_MASK[data[space_positions + 1]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), texts.buffers()[2]
        )
        words = words.dictionary_encode()
        joined_words = _WORD_END.join(
            [*words.dictionary.to_numpy(zero_copy_only=False), ""]
        )
        flat_ids = self._encoding.encode_to_numpy(
            joined_words, allowed_special="all"
        ).view(np.int32)
        word_ends = np.flatnonzero(flat_ids == _WORD_END_ID)
        token_offsets = np.append(0, word_ends - np.arange(len(word_ends))).astype(
            np.int32
        )
        ids = pa.ListArray.from_arrays(
            token_offsets, flat_ids[flat_ids != _WORD_END_ID]
        ).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes, skipping special tokens."""
        token_bytes = pa.ListArray.from_arrays(
            ids.offsets, self._token_bytes.take(ids.values)
        )
        return pc.if_else(ids.is_valid(), pc.binary_join(token_bytes, b""), None)


@cache
def load_tokenizer(path: str) -> Tokenizer:
    """Load the tokenizer at ``path``, cached per process."""
    return Tokenizer(path)


def encode_text(text: Column | str) -> Column:
    """Encode text to token IDs without truncating or adding special tokens. Null is treated as empty."""
    path = resolve_vocabulary_path()

    def encode(texts: pa.Array) -> pa.Array:
        return load_tokenizer(path).encode(texts)

    return chunked_arrow_udf(encode, "array<int>", _TEXTS_PER_CHUNK)(text)


def decode_ids(ids: Column | str) -> Column:
    """Decode an array of token IDs to text, skipping end-of-text tokens."""
    path = resolve_vocabulary_path()

    def decode(id_lists: pa.Array) -> pa.Array:
        return load_tokenizer(path).decode(id_lists)

    return F.make_valid_utf8(F.arrow_udf(decode, "binary")(ids).cast("string"))


def _pad_or_truncate(array_expr: str, length: int, pad_value: int) -> Column:
    return F.expr(
        f"slice(concat({array_expr}, array_repeat({pad_value}, {length})), 1, {length})"
    )


def pad_ids(ids_col: str, length: int) -> Column:
    """Truncate or pad the token IDs in ``ids_col`` to ``length``, padding with the end-of-text ID."""
    return _pad_or_truncate(ids_col, length, END_OF_TEXT_ID)


def attention_mask(ids_col: str, length: int) -> Column:
    """Build the attention mask for :func:`pad_ids`: 1 for input tokens and 0 for padding."""
    return _pad_or_truncate(f"array_repeat(1, size({ids_col}))", length, 0)


def build_masked_labels(ids_col: str, length: int) -> Column:
    """Build labels like :func:`pad_ids`, with ``IGNORED_LABEL`` for every end-of-text ID, even within the text."""
    masked_expr = (
        f"transform({ids_col}, id -> if(id = {END_OF_TEXT_ID}, {IGNORED_LABEL}, id))"
    )
    return _pad_or_truncate(
        f"if(array_contains({ids_col}, {END_OF_TEXT_ID}), {masked_expr}, {ids_col})",
        length,
        IGNORED_LABEL,
    )
