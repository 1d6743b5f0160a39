"""Encode and decode documents with a unigram or BPE SentencePiece model."""

from __future__ import annotations

from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stockpot.functions.arrays import list_lengths, chunked_arrow_udf, to_list_array
from stockpot.functions.tokens import resolve_vocabulary_path
from stockpot.llm.corpus import text_or_empty
from stockpot.llm.expressions import expand_struct
from stockpot.llm.piece_lattice import BytePairLattice, Lattice, UnigramLattice
from stockpot.llm.suffix_array import SEPARATOR
from stockpot.llm.token_ids import TOKENIZE_SLICE_BYTES
from stockpot.llm.words import slice_by_bytes, text_udf
from stockpot.session import ship_package

MODEL_FILE = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"
_INDEXED_BYTES = 2**18


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its support for n-best encoding, since the library does not expose the model type."""
    try:
        return bool(processor.nbest_encode_as_ids("a", 1))
    except RuntimeError:
        return False


def _lattice(processor: SentencePieceProcessor, scores: dict[str, float]) -> Lattice:
    if " " not in scores or any(" " in piece.lstrip(" ") for piece in scores):
        raise ValueError(
            "The model needs a piece for the space, and pieces that stay within a word"
        )
    if any(map(processor.is_unused, range(processor.vocab_size()))):
        raise ValueError("The model's vocabulary must not be restricted")
    if _is_unigram(processor):
        return UnigramLattice(scores)
    if not set("".join(scores)) <= scores.keys():
        raise ValueError(
            "A byte-pair model needs a piece for each character of its pieces"
        )
    return BytePairLattice(scores)


class SentencePieceModel:
    """Tokenizer for Arrow batches. Uses the SentencePiece library to load the model file and normalize text."""

    def __init__(self, path: str):
        self._library = processor = SentencePieceProcessor(model_file=path)
        ids = range(processor.vocab_size())
        regular_ids = [
            i
            for i in ids
            if not (
                processor.is_byte(i)
                or processor.is_control(i)
                or processor.is_unknown(i)
            )
        ]
        scores = {
            processor.id_to_piece(i).replace(_SPACE_MARKER, " "): processor.get_score(i)
            for i in regular_ids
        }
        self._piece_ids = np.array(regular_ids, np.int32)
        # Without byte fallback, every byte maps to the unknown token ID.
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self._lattice = _lattice(processor, scores)

        surfaces = {
            token_id: bytes([byte])
            for byte, token_id in enumerate(self._byte_ids.tolist())
        }
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        surfaces |= dict(zip(regular_ids, map(str.encode, scores)))
        # The second half of the table holds each piece's surface form at the start of a text, where the model adds a
        # dummy prefix space.
        initial_surfaces = surfaces | {
            token_id: processor.decode([token_id]).encode() for token_id in regular_ids
        }
        self._surfaces = pa.array(
            [
                table.get(token_id, b"")
                for table in (surfaces, initial_surfaces)
                for token_id in ids
            ]
        )
        self._is_silent = np.array([token_id not in surfaces for token_id in ids])

        sample_texts = [
            "".join(pieces) for pieces in zip(list(scores)[::37], list(scores)[::-41])
        ]
        if self.encode(
            pa.array(sample_texts, pa.string())
        ).to_pylist() != processor.encode(sample_texts, num_threads=1):
            raise ValueError(
                f"{path} segments neither by unigram scores nor by byte-pair merges"
            )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        text = SEPARATOR.join([*words.to_numpy(zero_copy_only=False), b""])
        ends, pieces = self._lattice.segment(text)
        last_bytes = np.frombuffer(text, np.uint8)[ends - 1]
        ids = np.where(pieces < 0, self._byte_ids[last_bytes], self._piece_ids[pieces])
        is_separator = last_bytes == SEPARATOR[0]
        is_unknown = (ids == self._library.unk_id()) & ~is_separator
        # Collapse consecutive unknown bytes into a single token.
        is_token = ~is_separator & ~(is_unknown & np.append(False, is_unknown[:-1]))
        return to_list_array(
            ids[is_token], np.diff(np.cumsum(is_token)[is_separator], prepend=0)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token IDs. Pieces never cross word boundaries, so each distinct word is encoded once."""
        normalized = [
            self._library.normalize(text).replace(_SPACE_MARKER, " ").encode()
            for text in texts.to_pylist()
        ]
        text_offsets = np.cumsum([0, *map(len, normalized)])
        data = b"".join(normalized)
        is_space = np.frombuffer(data, np.uint8) == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
        )
        words = words.dictionary_encode()
        encoded_chunks = [
            self._encode_words(words.dictionary[chunk])
            for chunk in slice_by_bytes(words.dictionary, _INDEXED_BYTES)
        ]
        ids = (
            pa.chunked_array(encoded_chunks, pa.list_(pa.int32()))
            .combine_chunks()
            .take(words.indices)
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        id_lists = id_lists.fill_null([])
        vocab_size = len(self._is_silent)
        ids = np.asarray(id_lists.flatten().fill_null(-1))
        lengths = list_lengths(id_lists)
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._library.unk_id())
        control_positions = np.flatnonzero(self._is_silent[ids])
        offsets = np.append(0, np.cumsum(lengths))
        ids = np.delete(ids, control_positions)
        offsets = offsets - np.searchsorted(control_positions, offsets)
        ids[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
        return pc.binary_join(
            to_list_array(self._surfaces.take(ids), np.diff(offsets)), b""
        )


@cache
def load_model(path: str) -> SentencePieceModel:
    """Load the model at ``path``, cached per process."""
    return SentencePieceModel(path)


def _encode_batch(texts: pa.Array, model_path: str) -> dict:
    model = load_model(model_path)
    ids = model.encode(texts)
    return {
        "ids": ids,
        "round_trip": pc.equal(model.decode(ids), texts.cast(pa.binary())),
    }


def encode_pieces(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add each text's token ``ids``, matching the SentencePiece library's output without BOS or EOS tokens.

    Each task concatenates the distinct words in a batch and builds a suffix array over them. Binary search finds the
    occurrences of each vocabulary piece, and the resulting lattice edges are sorted by position and relaxed.
    Out-of-vocabulary characters become byte pieces or, without byte fallback, one unknown token per run. ``round_trip``
    indicates whether the IDs decode back to the text. It is false if the model normalizes or cannot represent a
    character, or if the text contains the space marker U+2581.

    Unigram scores are summed per word in double precision. The library sums over the whole text in single precision,
    so it may choose a different segmentation when two scores are within its rounding error.

    A null or empty text has no IDs. Every row is encoded, including duplicates, and other columns are preserved. No
    shuffle is required, and empty input produces empty output. Models with pieces that span multiple words are
    rejected. Long texts and words are encoded in linear time, without truncation.
    """
    ship_package(docs.sparkSession)
    encode = partial(
        _encode_batch, model_path=model_path or resolve_vocabulary_path(MODEL_FILE)
    )
    return expand_struct(
        docs,
        text_udf(encode, "ids array<int>, round_trip boolean", TOKENIZE_SLICE_BYTES)(
            text_or_empty()
        ),
    )


def decode_pieces(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column.

    Control tokens and null lists decode to an empty string. Null or out-of-range IDs are treated as the unknown token,
    and byte pieces that form invalid UTF-8 are replaced with U+FFFD.
    """
    ship_package(df.sparkSession)
    model_path = model_path or resolve_vocabulary_path(MODEL_FILE)

    def decode(id_lists: pa.Array) -> pa.Array:
        return load_model(model_path).decode(id_lists)

    return df.withColumn(
        "text",
        F.make_valid_utf8(
            chunked_arrow_udf(decode, "binary", 1000)("ids").cast("string")
        ),
    )
