"""On-disk storage for a tokenised corpus: fixed-size blocks of token ids as compressed planes, plus an index.

A store is a directory with two Parquet tables, so it works on any file system Spark can write to.

``chunks``
    One row per block, with a zstandard frame per plane and the documents that overlap the block. Each
    ``part`` (partition) holds a range of doc ids, and only its last block may be partial.
``chunk_index``
    One row per block, with its file, global token offset (``start``), doc ids and frame sizes. The index
    is written last, so a store without it is incomplete.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from promotide.llm.bit_planes import PLANE_BITS, compress_block, decompress_block
from promotide.llm.staging import write_table
from promotide.llm.text import binary_array, iter_chunk_slices
from promotide.llm.token_encoding import Encoder
from promotide.operators.joins import GroupSummary
from promotide.operators.ordering import with_running_total

_ENCODE_BATCH_BYTES = 10 << 20
_ENTRY_TYPE = pa.struct(
    [("doc_id", pa.int64()), ("offset", pa.int64()), ("n_tokens", pa.int64())]
)
_CHUNK_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_ids": pa.int32(),
        "plane_bits": pa.int32(),
        "planes": pa.list_(pa.binary()),
        "documents": pa.list_(_ENTRY_TYPE),
    }
)
# The planes are already compressed. Small row groups keep read buffers small and seeks short.
_CHUNK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 16 << 20,
}


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[tuple[np.ndarray, pa.StructArray]]:
    """Yield arrays of token ids, each with entries that locate its documents within the partition."""
    offset = 0
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["text"], limit=_ENCODE_BATCH_BYTES):
            ids, bounds = encoder.encode(batch["text"][row_slice])
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            entry_arrays = [
                batch["doc_id"][row_slice],
                offset + bounds[:-1],
                np.diff(bounds),
            ]
            yield ids, pa.StructArray.from_arrays(
                entry_arrays, fields=list(_ENTRY_TYPE)
            )
            offset += len(ids)


def _get_entry_bounds(entries: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    starts = entries.field("offset").to_numpy()
    return starts, starts + entries.field("n_tokens").to_numpy()


def _regroup_into_blocks(
    encoded_batches: Iterable[tuple[np.ndarray, pa.StructArray]], block_ids: int
) -> Iterator[tuple[int, np.ndarray, pa.StructArray]]:
    """Regroup token ids into blocks, yielding each block's offset, ids and overlapping document entries."""
    offset = 0
    ids = np.zeros(0, np.uint32)
    entries = pa.array([], _ENTRY_TYPE)
    for batch_ids, batch_entries in encoded_batches:
        ids = np.concatenate([ids, batch_ids])
        entries = pa.concat_arrays([entries, batch_entries])
        while len(ids) >= block_ids:
            starts, ends = _get_entry_bounds(entries)
            yield offset, ids[:block_ids], entries[
                : np.searchsorted(starts, offset + block_ids)
            ]
            offset += block_ids
            ids = ids[block_ids:]
            entries = entries[np.searchsorted(ends, offset, "right") :]
    if len(ids):
        yield offset, ids, entries


def _decode_fragments(chunks_df: DataFrame, whole: bool) -> DataFrame:
    """Decode single-block documents if ``whole`` is true, otherwise the fragments of multi-block documents."""

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch.to_struct_array():
                offset = chunk["offset"].as_py()
                count = chunk["n_ids"].as_py()
                entries = chunk["documents"].values
                ids = decompress_block(
                    chunk["planes"].as_py(), chunk["plane_bits"].as_py(), count
                )
                starts, ends = _get_entry_bounds(entries)
                bounds = np.append(np.maximum(starts - offset, 0), count)
                fragments = {
                    "doc_id": entries.field("doc_id"),
                    "start": chunk["part_start"].as_py() + starts,
                    "n_tokens": ends - starts,
                    "ids": binary_array(ids, bounds),
                    "offset": offset + bounds[:-1],
                }
                yield pa.record_batch(fragments).filter(
                    (np.diff(bounds) == ends - starts) == whole
                )

    return chunks_df.mapInArrow(
        decode_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary, offset bigint",
    )


@dataclass(frozen=True)
class TokenStore:
    """Reader for a store written to ``path`` by ``write_token_store``."""

    spark: SparkSession
    path: str

    def chunk_index(self) -> DataFrame:
        """Read the chunk index, which has one row per block."""
        return self.spark.read.parquet(f"{self.path}/chunk_index")

    def documents(self, doc_id_range: tuple[int, int] | None = None) -> DataFrame:
        """Read documents as ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32 bytes).

        If an inclusive ``doc_id_range`` is given, use the index to prune files and blocks.
        """
        index_df = self.chunk_index()
        paths = [f"{self.path}/chunks"]
        range_filter = F.lit(True)
        if doc_id_range is not None:
            range_filter = (F.col("last_doc_id") >= doc_id_range[0]) & (
                F.col("first_doc_id") <= doc_id_range[1]
            )
            files = index_df.where(range_filter).select("file").distinct().collect()
            paths = [f"{self.path}/chunks/{row.file}" for row in files] or paths
        schema = (
            from_arrow_schema(_CHUNK_SCHEMA)
            .add("first_doc_id", "long")
            .add("last_doc_id", "long")
        )
        part_offsets = GroupSummary(
            index_df.where("offset = 0").select(
                "part", F.col("start").alias("part_start")
            ),
            ["part"],
        )
        chunks_df = part_offsets.attach(
            self.spark.read.schema(schema).parquet(*paths).where(range_filter)
        )
        # Only documents that cross a block boundary are shuffled. Casting to string and back preserves all bytes.
        sorted_fragments = F.sort_array(
            F.collect_list(F.struct("offset", F.col("ids").cast("string").alias("ids")))
        )
        reassembled_df = (
            _decode_fragments(chunks_df, whole=False)
            .groupBy("doc_id", "start", "n_tokens")
            .agg(F.array_join(sorted_fragments["ids"], "").cast("binary").alias("ids"))
        )
        docs_df = (
            _decode_fragments(chunks_df, whole=True)
            .drop("offset")
            .unionByName(reassembled_df)
        )
        return (
            docs_df
            if doc_id_range is None
            else docs_df.where(F.col("doc_id").between(*doc_id_range))
        )


def write_token_store(
    docs_df: DataFrame,
    path: str,
    tokenizer_file: str,
    *,
    end_id: int,
    block_ids: int = 1 << 16,
    planes: str = "byte",
    level: int = 3,
) -> TokenStore:
    """Tokenise each text in full, append ``end_id``, and write the ids to a new path in ascending ``doc_id`` order.

    ``tokenizer_file`` is a definition for the tokenizers library and only needs to exist on the driver.
    Blocks of ``block_ids`` ids are split into ``"bit"`` or ``"byte"`` planes and compressed at ``level``.

    A null or empty text is stored as just ``end_id``, and a long text can span multiple blocks. Rows are
    not deduplicated: null doc ids sort first, and ties are ordered by text. Other columns are ignored,
    and an empty DataFrame produces an empty store.
    """
    if planes not in PLANE_BITS or block_ids < 1:
        raise ValueError(
            f"Planes must be one of {', '.join(PLANE_BITS)}, and a block needs at least one id"
        )
    spark = docs_df.sparkSession
    plane_bits = PLANE_BITS[planes]
    tokenizer_bc = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def compress_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = Encoder(tokenizer_bc.value["definition"])
        partition_id = TaskContext.get().partitionId()
        for offset, ids, entries in _regroup_into_blocks(
            _encode_batches(batches, tokenizer_bc.value["encoder"], end_id), block_ids
        ):
            row = [
                partition_id,
                offset,
                len(ids),
                plane_bits,
                compress_block(ids, plane_bits, level),
            ]
            documents = pa.ListArray.from_arrays([0, len(entries)], entries)
            yield pa.record_batch(
                [*([value] for value in row), documents], schema=_CHUNK_SCHEMA
            )

    blocks_df = (
        docs_df.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("text", F.make_valid_utf8("text"))
        .mapInArrow(compress_partition, from_arrow_schema(_CHUNK_SCHEMA))
        .withColumn("first_doc_id", F.array_min("documents.doc_id"))
        .withColumn("last_doc_id", F.array_max("documents.doc_id"))
        .withColumn("plane_bytes", F.transform("planes", lambda frame: F.length(frame)))
    )
    chunks_df = write_table(blocks_df, f"{path}/chunks", **_CHUNK_WRITE_OPTIONS)
    metadata_df = chunks_df.withColumn("file", F.col("_metadata.file_name")).drop(
        "planes", "documents"
    )
    part_offsets_df = with_running_total(
        metadata_df.groupBy("part").agg(F.sum("n_ids").alias("ids")),
        [],
        ["part"],
        "ids",
    )
    index_df = metadata_df.join(
        part_offsets_df.select("part", "before"), "part"
    ).withColumn("start", F.expr("before + offset"))
    write_table(index_df.drop("before"), f"{path}/chunk_index")
    return TokenStore(spark, path)
