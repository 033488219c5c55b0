"""Pack tokenized documents into training sequences without splitting any document that fits in one.

Uses best-fit decreasing with a segment tree over remaining capacities (Ding et al., "Fewer Truncations
Improve Language Modeling", ICML 2024). Pieces are hash-partitioned into shards, so every shard has the corpus's
length distribution regardless of sources or duplicates. Spark sorts each shard by descending length, and a task
packs it in a streaming pass. This takes one shuffle, and only one shard's open sequences are held in memory.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from ebbwatch.llm.batches import sanitize_text
from ebbwatch.llm.tokenizing import TextEncoder, CachedWordEncoder

_PIECE_SCHEMA = "piece int, start bigint, length bigint, ids binary"
# Shuffle size of a piece, excluding its token ids.
_ROW_OVERHEAD_BYTES = 64


class TokenizerConfig(NamedTuple):
    """Tokenizer settings: the path to a `tokenizers` JSON file, and the end-of-document token id.

    Set `ignores_spacing` for a tokenizer that drops whitespace and never merges across it. Words are
    then tokenized individually and cached, which gives the same ids in about half the time.
    """

    path: str
    end_id: int
    ignores_spacing: bool = False


class BestFitPacker:
    """Best-fit bin packer that indexes open sequences by remaining capacity.

    Leaf r of the segment tree holds r if some sequence has exactly that capacity left, and an inner node holds
    the maximum of its subtree. Finding the best fit takes one root-to-leaf traversal.
    """

    def __init__(self, capacity: int):
        self.capacity, self.opened = capacity, 0
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._sequences: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting sequence, or a new one if none fits. Return the sequence id and offset."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"A piece of {length} tokens does not go in a sequence of {self.capacity}."
            )
        if self._tree[1] < length:
            available = self.capacity
            sequence_id = self.opened
            self.opened += 1
        else:
            available = self._tightest(length)
            sequence_id = self._sequences[available].pop()
            self._update(available)
        if remaining := available - length:
            self._sequences[remaining].append(sequence_id)
            self._update(remaining)
        return sequence_id, self.capacity - available

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._leaves

    def _update(self, remaining: int) -> None:
        node = self._leaves + remaining
        subtree_max = remaining if self._sequences[remaining] else 0
        while node and self._tree[node] != subtree_max:
            self._tree[node] = subtree_max
            node, subtree_max = node // 2, max(subtree_max, self._tree[node ^ 1])


def tokenize_and_split(
    documents: DataFrame, tokenizer_config: TokenizerConfig, capacity: int = 2048
) -> DataFrame:
    """Tokenize full documents, splitting only those longer than `capacity` into pieces of at most that length.

    Returns `doc_id`, a zero-based `piece` index, the piece's `start` token offset in its document, its `length`, and
    its `ids` as little-endian uint32 values. A null or empty text yields only the end id. Every row is tokenized,
    including duplicates and rows with a null id. Other columns are dropped, and empty input gives empty output.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(
        {"json": Path(tokenizer_config.path).read_text(encoding="utf-8")}
    )
    texts_df = documents.select("doc_id", sanitize_text("text").alias("text"))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers reuse the broadcast value across tasks, so caching the encoder in it builds one per worker.
        if "encoder" not in broadcast_tokenizer.value:
            broadcast_tokenizer.value["encoder"] = (
                CachedWordEncoder if tokenizer_config.ignores_spacing else TextEncoder
            )(broadcast_tokenizer.value["json"])
        for batch in batches:
            row_offset = 0
            for ids, ends in broadcast_tokenizer.value["encoder"].encode(batch["text"]):
                terminated_ids = np.insert(
                    ids.astype("<u4"), ends, tokenizer_config.end_id
                )
                doc_lengths = np.diff(ends, prepend=0) + 1
                yield _build_piece_batch(
                    batch["doc_id"][
                        row_offset : (row_offset := row_offset + len(ends))
                    ],
                    terminated_ids,
                    doc_lengths,
                    capacity,
                )

    return texts_df.mapInArrow(
        tokenize_partition,
        f"doc_id {texts_df.schema['doc_id'].dataType.simpleString()}, {_PIECE_SCHEMA}",
    )


def assign_sequences(pieces: DataFrame, shards: int, capacity: int = 2048) -> DataFrame:
    """Add or replace `sequence_id` and `offset` on rows with `doc_id`, `piece` and `length`.

    Each shard is packed by its own task. Ties on length are broken by `doc_id` and `piece`, so a retried
    task produces the same sequences.
    """
    shard = pmod(xxhash64("doc_id", "piece"), lit(shards))
    sharded_df = pieces.drop("sequence_id", "offset").withColumn("sequence_id", shard)
    sharded_df = sharded_df.repartitionById(shards, col("sequence_id").cast("int"))
    sorted_df = sharded_df.sortWithinPartitions(
        "sequence_id", desc("length"), "doc_id", "piece"
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard_id, packer = None, None
        for batch in batches:
            assignments = np.zeros((2, len(batch)), np.int64)
            for i, (shard_id, length) in enumerate(
                zip(*batch.select(["sequence_id", "length"]).to_pydict().values())
            ):
                if shard_id != current_shard_id:
                    current_shard_id = shard_id
                    packer = BestFitPacker(capacity)
                local_sequence_id, offset = packer.place(length)
                assignments[:, i] = local_sequence_id * shards + shard_id, offset
            base_batch = batch.drop_columns("sequence_id")
            yield base_batch.append_column("sequence_id", assignments[0]).append_column(
                "offset", assignments[1]
            )

    return sorted_df.mapInArrow(
        pack_partition, sorted_df.withColumn("offset", col("sequence_id")).schema
    )


def estimate_shard_count(documents: DataFrame, bytes_per_shard: int = 64 << 20) -> int:
    """Estimate the shard count from text size plus row overhead. Each shard costs about one extra sequence."""
    total_bytes = (
        documents.agg(
            F.sum(zeroifnull(octet_length("text")) + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    return max(1, math.ceil(total_bytes / bytes_per_shard))


def pack_documents(
    documents: DataFrame, tokenizer_config: TokenizerConfig, capacity: int = 2048
) -> DataFrame:
    """Return the pieces from `tokenize_and_split`, including token ids, with their `sequence_id` and `offset`."""
    return assign_sequences(
        tokenize_and_split(documents, tokenizer_config, capacity),
        estimate_shard_count(documents),
        capacity,
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated `ids` and the `doc_ids` and `offsets` for an attention mask."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), pieces
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    columns = {
        "ids": ids,
        "doc_ids": col("pieces.doc_id"),
        "offsets": col("pieces.offset"),
    }
    return sequences_df.withColumns(columns).drop("pieces")


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices))
        - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
    )
    lengths = np.minimum(doc_lengths[doc_indices] - piece_indices * capacity, capacity)
    piece_bytes = [
        ids[start:end].tobytes()
        for start, end in pairwise(np.cumulative_sum(lengths, include_initial=True))
    ]
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        piece_indices * capacity,
        lengths,
        pa.array(piece_bytes, pa.binary()),
    ]
    return pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids"])
