"""Write and read binary shards of token ids, pre-shuffled into training order."""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpot.functions.tokens import (
    END_OF_TEXT_ID,
    load_tokenizer,
    resolve_vocabulary_path,
)
from stockpot.llm.corpus import select_id_and_text
from stockpot.llm.feistel import permute
from stockpot.llm.token_ids import (
    TOKENIZE_SLICE_BYTES,
    slice_ids_to_binary,
    tokenize_with_end_id,
)
from stockpot.llm.words import slice_by_bytes
from stockpot.operators.ordering import SEED, pick
from stockpot.operators.partitioning import filter_without_pushdown
from stockpot.session import ship_package
from stockpot.sources.files import resolve_file_system
from stockpot.storage import (
    Store,
    materialize,
    qualify_path,
    temporary_tables,
    write_bytes,
)

_CHUNK_TOKENS = 2**12
# Split the write into this many jobs so that only a fraction of the token ids is in shuffle files at any time.
_WRITE_WAVES = 3
_SHARD_NAME_FORMAT = "shard-%07d.bin"
_INDEX_SCHEMA = "slot bigint, sequence bigint, ids_crc32 bigint"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata a reader needs to locate a slot, stored alongside the shards as ``layout.json``."""

    tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_id: int
    seed: int

    @property
    def sequences(self) -> int:
        """The number of sequences, which equals the number of slots."""
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        """The number of shard files."""
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/{_SHARD_NAME_FORMAT % shard}"


def _build_token_stream(
    docs: DataFrame, tokenizer_path: str, end_id: int, dtype: str
) -> tuple[DataFrame, int]:
    """Return token id chunks in ``doc_id`` order with their global ``start`` offsets, and the total token count."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in batches:
            for part in slice_by_bytes(batch["text"], TOKENIZE_SLICE_BYTES):
                ids, _ = tokenize_with_end_id(
                    batch["text"][part], tokenizer_path, end_id, dtype
                )
                starts = np.arange(0, len(ids), _CHUNK_TOKENS)
                ends = np.append(starts[1:], len(ids))
                yield pa.record_batch(
                    {
                        "start": offset + starts,
                        "end": offset + ends,
                        "ids": slice_ids_to_binary(ids, starts),
                    }
                )
                offset += len(ids)

    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    chunks = sorted_docs.mapInArrow(tokenize, "start bigint, end bigint, ids binary")
    chunks = materialize(
        chunks.withColumn("part", F.spark_partition_id()), compression="zstd"
    )
    partition_sizes = dict(chunks.groupBy("part").agg(F.max("end")).collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(part, 0)
            for part in range(max(partition_sizes, default=0) + 1)
        ),
    ]
    return (
        chunks.withColumns(
            {name: F.col(name) + pick(offsets, "part") for name in ("start", "end")}
        ),
        offsets[-1],
    )


def _split_into_fragments(chunks: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split chunks at sequence boundaries and assign each fragment the slot and shard of its sequence."""
    length = layout.sequence_length
    id_bytes = np.dtype(layout.dtype).itemsize
    start = f"greatest(start, sequence * {length})"
    end = f"least(end, (sequence + 1) * {length})"
    return (
        chunks.withColumn(
            "sequence",
            F.expr(f"explode(sequence(start div {length}, (end - 1) div {length}))"),
        )
        .withColumn("slot", permute(F.col("sequence"), layout.sequences, layout.seed))
        .selectExpr(
            f"int(slot div {layout.shard_sequences}) AS shard",
            "slot",
            "sequence",
            "start",
            f"substring(ids, int({start} - start) * {id_bytes} + 1, int({end} - {start}) * {id_bytes}) AS ids",
        )
    )


def _write_shard_files(
    batches: Iterator[pa.RecordBatch], folder: str, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Stream sorted fragments into shard files and yield their index rows.

    Each shard is written to a temporary file and renamed once complete, so task attempts cannot mix their output.
    """
    fs, path = resolve_file_system(folder)
    padding = np.full(layout.sequence_length, layout.end_id, layout.dtype).tobytes()
    fragments = (fragment for batch in batches for fragment in batch.to_pylist())
    for shard, shard_fragments in groupby(fragments, itemgetter("shard")):
        tmp_path = f"{path}/.{uuid.uuid4().hex}.tmp"
        index = []
        with fs.open_output_stream(tmp_path, buffer_size=2**20) as stream:
            for (slot, sequence), parts in groupby(
                shard_fragments, itemgetter("slot", "sequence")
            ):
                record = b"".join(part["ids"] for part in parts)
                record += padding[len(record) :]
                stream.write(record)
                index.append(
                    {
                        "slot": slot,
                        "sequence": sequence,
                        "ids_crc32": zlib.crc32(record),
                    }
                )
        fs.move(tmp_path, _shard_path(path, shard))
        yield pa.RecordBatch.from_pylist(index)


def _write_shard_range(
    fragments: DataFrame, shards: range, folder: str, layout: ShardLayout
) -> DataFrame:
    """Write a range of shards, one per partition, and save their index rows."""
    index = (
        filter_without_pushdown(
            fragments, F.col("shard").between(shards[0], shards[-1])
        )
        .repartitionById(len(shards), F.col("shard") - shards[0])
        .sortWithinPartitions("slot", "start")
        .mapInArrow(
            partial(_write_shard_files, folder=folder, layout=layout), _INDEX_SCHEMA
        )
        .selectExpr(
            "slot",
            "sequence",
            f"int(slot div {layout.shard_sequences}) AS shard",
            f"slot % {layout.shard_sequences} * {layout.stride} AS byte_offset",
            f"least({layout.sequence_length}, {layout.tokens} - sequence * {layout.sequence_length}) AS n_tokens",
            "ids_crc32",
        )
    )
    return Store(fragments.sparkSession, f"{folder}/index").save(
        f"from-{shards[0]:07d}", index
    )


def write_token_shards(
    docs: DataFrame,
    output_dir: str | None = None,
    sequence_length: int = 1024,
    shard_sequences: int = 8192,
    seed: int = SEED,
    tokenizer_path: str | None = None,
    end_id: int = END_OF_TEXT_ID,
) -> DataFrame:
    """Write a corpus as shuffled sequences of token ids and return the shard index.

    Each document's ids, followed by ``end_id``, are concatenated in ``doc_id`` order and split into sequences. The last
    sequence is padded with ``end_id``. A Feistel permutation keyed by ``seed`` maps each ``sequence`` to a ``slot``,
    and each range of ``shard_sequences`` slots becomes one file of little-endian ids (16-bit if the vocabulary fits,
    otherwise 32-bit). A trainer reads the files sequentially and can resume with a single seek
    (:func:`read_token_shards`). The output bytes do not depend on the input partitioning.

    The files are saved as ``token_shards`` in the store at ``output_dir``, which must be accessible to PyArrow. The
    index has one row per slot: ``sequence``, ``shard``, ``byte_offset``, ``n_tokens`` (excluding padding) and the
    record checksum ``ids_crc32``. A null or empty text produces only ``end_id``, a long text spans multiple sequences,
    and empty input produces no shards. Input rows are treated as in ``deduplicate_by_id``. Other columns are ignored.
    """
    if min(sequence_length, shard_sequences) < 1:
        raise ValueError("Sequences and shards must not be empty")
    spark = docs.sparkSession
    tokenizer_path = tokenizer_path or resolve_vocabulary_path()
    ship_package(spark)
    dtype = (
        "<u2" if max(load_tokenizer(tokenizer_path).size - 1, end_id) < 2**16 else "<u4"
    )
    folder = qualify_path(spark, Store(spark, output_dir).next_version("token_shards"))
    with temporary_tables(spark):
        chunks, num_tokens = _build_token_stream(docs, tokenizer_path, end_id, dtype)
        layout = ShardLayout(
            num_tokens, sequence_length, shard_sequences, dtype, end_id, seed
        )
        write_bytes(spark, f"{folder}/layout.json", json.dumps(asdict(layout)).encode())
        fragments = _split_into_fragments(chunks, layout)
        job_size = max(1, -(-layout.shards // _WRITE_WAVES))
        shard_ranges = (
            range(start, start + job_size)
            for start in range(0, max(1, layout.shards), job_size)
        )
        indexes = [
            _write_shard_range(fragments, shards, folder, layout)
            for shards in shard_ranges
        ]
    write_bytes(spark, f"{folder}/_SUCCESS", b"")
    return reduce(DataFrame.union, indexes)


def with_shard_paths(index: DataFrame, store: Store) -> DataFrame:
    """Add each slot's shard file ``path`` to the index, using the latest shard version in ``store``."""
    folder = qualify_path(store.spark, store.require("token_shards"))
    return index.withColumn(
        "path",
        F.concat(F.lit(f"{folder}/"), F.format_string(_SHARD_NAME_FORMAT, "shard")),
    )


def read_token_shards(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield the sequences in ``folder`` in training order, starting at ``first_slot``. No Spark session is needed."""
    fs, path = resolve_file_system(folder)
    with fs.open_input_stream(f"{path}/layout.json") as stream:
        layout = ShardLayout(**json.loads(stream.read()))
    for shard in range(first_slot // layout.shard_sequences, layout.shards):
        with fs.open_input_file(_shard_path(path, shard)) as stream:
            stream.seek(
                max(0, first_slot - shard * layout.shard_sequences) * layout.stride
            )
            while record := stream.read(layout.stride):
                yield np.frombuffer(record, layout.dtype)
