"""Build a prefix trie of conversations to find shared prefixes and the tokens saved by deduplicating them.

Chat logs contain regenerated answers, edited questions and heavily repeated system prompts. The trie has one
node per distinct prefix, so each of its turns needs to be stored, cached or trained on only once.

The trie is built by truncation peeling, which finds the nodes and aggregates their subtrees in one bottom-up pass.
Texts are hashed before any shuffle. Conversations are then range-partitioned by these digests into equal-sized
partitions, which spreads out any hot prefix or conversation, and each task peels one partition. Only the nodes on a
partition's first and last path stay open. These are repartitioned into far fewer ranges and peeled again until the
root is reached, so the number of shuffles depends on the cluster size rather than the depth of the trie.
"""

import hashlib
import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    length,
    lit,
    lpad,
    regexp_count,
    row_number,
    sha2,
    shiftright,
    sort_array,
    struct,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ebbwatch.llm.batches import (
    CHUNK_BYTES,
    rows_to_batch,
    iter_batch_rows,
    sanitize_text,
)
from ebbwatch.llm.peeling import (
    PEELED_SCHEMA,
    ROW_SCHEMA,
    AGGREGATE_COLUMNS,
    TURN_BYTES,
    peel_range,
)
from ebbwatch.llm.words import WORD_PATTERN
from ebbwatch.session import get_shuffle_partitions
from ebbwatch.sources.scratch import materialize

NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", *AGGREGATE_COLUMNS, "path_id"]

_TURN_SORT_KEYS = ["turn", "role", "opening", "digest"]
_TEXT_PREFIX_LENGTH = 24
_IDS_PER_PIECE_BITS = 16
_DIGEST_SCHEMA = pa.schema([("path_id", pa.binary()), ("ends_sha256", pa.string())])
_DIGEST_BATCH_SIZE = 10_000


def build_conversation_paths(turns: DataFrame) -> DataFrame:
    """Return one row per integer `conv_id`, with a `path` that encodes each turn in `TURN_BYTES` bytes.

    Turns are sorted by `turn`, nulls first. Ties, including duplicate rows, are all kept and are sorted by `role`,
    then by a prefix of `text`, then by digest. A null role or text is treated as empty, and long texts are hashed
    in full. Rows with a null id are dropped, and other columns are ignored.
    """
    sorted_turns = sort_array(collect_list(struct(*_TURN_SORT_KEYS)))
    return (
        _with_turn_digests(turns)
        .groupBy("conv_id")
        .agg(unhex(array_join(sorted_turns["digest"], "")).alias("path"))
    )


def build_prefix_trie(
    paths: DataFrame, fan_in: int = 256, block_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return one row per distinct prefix of the `build_conversation_paths` output, including the empty prefix.

    A node is keyed by its `depth` and the minimum `conv_id` of its members. `parent_conv_id` identifies its parent and
    is null for the root. It has `n_convs` members, of which `n_ends` end at the node, and `n_children` children. Its
    subtree, including itself, has `n_leaves` leaves and `saved_tokens` words that deduplication would save. `path_id`
    is set at least on nodes where a conversation ends, and is the join key for `get_terminal_nodes`.

    Conversations with no turns are members of the root, and empty input produces no root. The two tuning parameters
    affect only performance: a task peels `block_bytes` of paths at a time and merges the open nodes of `fan_in`
    partitions. Each partition has at most two open nodes per depth.
    """
    if fan_in < 2:
        raise ValueError("Each pass must bring together at least two ranges.")
    initial_counts = dict.fromkeys(AGGREGATE_COLUMNS, 0) | {"n_convs": 1, "n_ends": 1}
    pending = paths.selectExpr(
        "path",
        "conv_id",
        *(f"{count}L AS {name}" for name, count in initial_counts.items()),
    )
    n_partitions = get_shuffle_partitions(paths.sparkSession)
    finished_dfs = []
    while n_partitions:
        partitioned = (
            pending.repartitionByRange(n_partitions, "path", "conv_id")
            if n_partitions > 1
            else pending.repartition(1)
        )
        peel_partition = partial(
            peel_range, whole=n_partitions == 1, block_bytes=block_bytes
        )
        peeled = materialize(
            partitioned.sortWithinPartitions("path").mapInArrow(
                peel_partition, from_arrow_schema(PEELED_SCHEMA)
            )
        )
        finished_dfs.append(peeled.where("path IS NULL"))
        pending = peeled.where("path IS NOT NULL").select(*ROW_SCHEMA.names)
        n_partitions = math.ceil(n_partitions / fan_in) if n_partitions > 1 else 0

    nodes = reduce(DataFrame.union, finished_dfs)
    parents = nodes.where("n_children > 0").selectExpr(
        "path_id AS waits_for", "conv_id AS parent_conv_id"
    )
    resolved_nodes = nodes.drop("parent_conv_id").join(parents, "waits_for")
    return (
        nodes.where("waits_for IS NULL")
        .select(*NODE_COLUMNS)
        .union(resolved_nodes.select(*NODE_COLUMNS))
    )


def get_terminal_nodes(paths: DataFrame) -> DataFrame:
    """Map each `conv_id` to the `path_id` of its terminal node. Exact duplicates share a `path_id`."""
    return paths.select("conv_id", unhex(sha2("path", 256)).alias("path_id"))


def with_last_turn(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the `role` and `text` of each node's last turn (null for the root), giving the prefix-deduplicated corpus."""
    depth = (
        row_number()
        .over(Window.partitionBy("conv_id").orderBy(*_TURN_SORT_KEYS))
        .cast("bigint")
        .alias("depth")
    )
    turns_with_depth = _with_turn_digests(turns).select(
        "conv_id", depth, "role", "text"
    )
    return nodes.drop("role", "text").join(
        turns_with_depth, ["conv_id", "depth"], "left"
    )


def compute_terminal_digests(paths: DataFrame) -> DataFrame:
    """Compute `ends_sha256` per `path_id`: the hash of the ids that end there, sorted ascending and comma-separated.

    To handle skew, the ids of a heavily duplicated conversation are serialized in bounded chunks across many tasks.
    Hashing is sequential, so the chunks are then streamed through it in order and are never all held in memory.
    """
    ids = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    ).cast("binary")
    chunk_key = shiftright("conv_id", _IDS_PER_PIECE_BITS).alias("piece")
    chunks = (
        get_terminal_nodes(paths).groupBy("path_id", chunk_key).agg(ids.alias("ids"))
    )
    sorted_chunks = chunks.repartition("path_id").sortWithinPartitions(
        "path_id", "piece"
    )
    return sorted_chunks.mapInArrow(_hash_id_chunks, from_arrow_schema(_DIGEST_SCHEMA))


def _with_turn_digests(turns: DataFrame) -> DataFrame:
    role, text = (sanitize_text(name).alias(name) for name in ("role", "text"))
    valid_turns = turns.select(col("conv_id").cast("bigint"), "turn", role, text).where(
        "conv_id IS NOT NULL"
    )
    digest = sha2(concat_ws(":", length("role"), "role", "text"), 256).substr(
        1, 2 * TURN_BYTES - 8
    )
    word_count_hex = lpad(F.hex(regexp_count("text", lit(WORD_PATTERN))), 8, "0")
    return valid_turns.withColumns(
        {
            "opening": substring("text", 1, _TEXT_PREFIX_LENGTH),
            "digest": concat(digest, word_count_hex),
        }
    )


def _hash_id_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_chunks(chunks: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(chunks)[-1])
        for *_, ids in chunks:
            hasher.update(b"," + ids)
        return hasher.hexdigest()

    rows = (row for batch in batches for row in iter_batch_rows(batch))
    digests = (
        (path_id, hash_chunks(chunks))
        for path_id, chunks in groupby(rows, itemgetter(0))
    )
    while output_rows := list(islice(digests, _DIGEST_BATCH_SIZE)):
        yield rows_to_batch(output_rows, _DIGEST_SCHEMA)
