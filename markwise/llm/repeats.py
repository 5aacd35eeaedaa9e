"""Exact substring deduplication: remove passages found in an earlier document, using suffix sorting.

A single Burrows-Wheeler transform of the corpus would need one round per byte of its longest text, all in
one task. Instead, texts are split into `fragments`, which Spark partitions into collections so that equal
windows are co-located, and `bwt` builds each collection's transform column by column. Adjacent suffixes
with a long common prefix identify the repeats.

Documents are written once, as compressed blocks in the shared scratch folder, and are never shuffled:

1. Each block emits its anchors and receives replies marking those that occur in multiple documents.
2. Each block emits its distinct fragments with such anchors and receives replies marking repeated windows.
3. Each block removes these windows.

A very frequent anchor (a hot key) would skew one collection, so its windows are routed individually.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from markwise.llm import bwt, ragged, tasks
from markwise.llm.fragments import Fragments, ByteWindows, distinct_rows
from markwise.sources import files
from markwise.sources.scratch import Scratch

FINDINGS_SCHEMA = "removed array<struct<start: long, length: long>>, kept_bytes binary"

# Schema of the messages exchanged between a block and an anchor bucket or fragment collection.
_MESSAGES_SCHEMA = "block long, bucket long, content binary"
_ANCHOR_DTYPE = np.dtype([("tag", "<u4"), ("count", "<u4"), ("in_several_texts", "?")])
_LONE, _SHARED, _CROWDED = range(3)
_MAX_ID = np.iinfo(np.int64).max
_BLOCKS_PER_TASK = 4

Handler = Callable[[int, pa.Table], Iterable[Sequence]]


@dataclass(frozen=True)
class PartitionConfig:
    """Partition sizing. These settings do not affect the results.

    block_bytes: bytes of text per stored block.
    bucket_bytes: bytes of text per anchor-counting task.
    collection_fragments: fragments per collection, before deduplication.
    crowded_anchor: fragment count above which an anchor is treated as a hot key and split across collections.
    """

    block_bytes: int = 2 << 20
    bucket_bytes: int = 16 << 20
    collection_fragments: int = 75_000
    crowded_anchor: int = 50_000


def _text_bytes(documents: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return ragged.from_bytes(documents["text"].fill_null(""))


def _min_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    minimums = np.full(n_groups, _MAX_ID)
    np.minimum.at(minimums, group_ids, values)
    return minimums


def _assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition keys by their high 32 bits, leaving the low 32 bits as a tag within the bucket."""
    return ((keys >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(
        np.int64
    )


def _encode_payloads(records: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    compressor = zstandard.ZstdCompressor(level=1)
    return [
        compressor.compress(chunk.tobytes())
        for chunk in np.split(records, bounds[1:])[:-1]
    ]


def _send(block_id: int, buckets: np.ndarray, records: np.ndarray) -> list:
    """Build a block's messages, one per bucket. The records must be sorted by bucket."""
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    return [
        np.full(len(starts), block_id),
        buckets[starts],
        _encode_payloads(records, np.append(starts, len(records))),
    ]


def _decode_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the decompressed records and the bounds of each message."""
    decompressor = zstandard.ZstdDecompressor()
    chunks = [
        decompressor.decompress(content)
        for content in messages["content"].drop_null().to_pylist()
    ]
    return np.frombuffer(b"".join(chunks), dtype), ragged.bounds_from_lengths(
        [len(chunk) // dtype.itemsize for chunk in chunks]
    )


def _build_replies(messages: pa.Table, results: np.ndarray, bounds: np.ndarray) -> list:
    """Build a reply to each message, with one result per input record."""
    return [
        messages["block"].to_numpy(),
        messages["bucket"].to_numpy(),
        _encode_payloads(results, bounds),
    ]


def _dispatch_messages(
    messages: DataFrame,
    key_col: str,
    n_partitions: int,
    handler: Handler,
    schema: StructType | str,
) -> DataFrame:
    """Group messages by `key_col` (block or bucket) and call `handler` with each group, sorted by sender."""

    def process_partition(batches: tasks.Batches) -> Iterator[Sequence]:
        for (key,), group in tasks.group_sorted_batches(batches, [key_col]):
            yield from handler(key, pa.Table.from_batches(group))

    partitioned = messages.repartition(n_partitions, key_col)
    return tasks.map_batches(
        partitioned.sortWithinPartitions(key_col, "bucket", "block"),
        process_partition,
        schema,
    )


@dataclass(frozen=True)
class _SearchStages:
    """The executor-side stages of the repeat search, in execution order."""

    folder: str
    windows: ByteWindows
    sizes: PartitionConfig

    def _write(self, name: str, batch: pa.RecordBatch) -> None:
        filesystem, folder = tasks.resolve_filesystem(self.folder)
        temp_path = f"{folder}/{uuid4().hex}"
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with filesystem.open_output_stream(temp_path) as sink:
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write(batch)
        filesystem.move(temp_path, f"{folder}/{name}")

    def _read(self, name: str) -> pa.RecordBatch:
        filesystem, folder = tasks.resolve_filesystem(self.folder)
        with filesystem.open_input_stream(f"{folder}/{name}") as source:
            return pa.ipc.open_stream(
                source, options=pa.ipc.IpcReadOptions(use_threads=False)
            ).read_next_batch()

    @property
    def _fragment(self) -> np.dtype:
        return np.dtype(
            [("string", np.uint8, (self.windows.width,)), ("first_id", "<i8")]
        )

    def store_blocks(self, batches: tasks.Batches) -> Iterator[list]:
        """Write document blocks. Ids include the task attempt, so blocks from failed attempts are never referenced."""
        block_ids = count(TaskContext.get().taskAttemptId() << 24)
        for batch in batches:
            lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            for chunk, block_id in zip(
                tasks.slice_by_size(lengths, self.sizes.block_bytes), block_ids
            ):
                self._write(f"documents-{block_id}", batch[chunk])
                yield [[block_id], [int(lengths[chunk].sum())]]

    def send_anchors(
        self, n_buckets: int, block_id: int, _: pa.Table
    ) -> Iterator[list]:
        data, bounds = _text_bytes(self._read(f"documents-{block_id}"))
        fragments = self.windows.fragments(data, bounds)
        keys, inverse, counts = np.unique(
            fragments.keys, return_inverse=True, return_counts=True
        )
        doc_indices = ragged.owners(np.searchsorted(fragments.starts, bounds))
        in_multiple_docs = _min_by_group(
            inverse, doc_indices, len(keys)
        ) < -_min_by_group(inverse, -doc_indices, len(keys))
        yield _send(
            block_id,
            _assign_buckets(keys, n_buckets),
            np.rec.fromarrays([keys, counts, in_multiple_docs], dtype=_ANCHOR_DTYPE),
        )

    def count_anchors(self, _: int, messages: pa.Table) -> Iterator[list]:
        """Reply with each anchor's state and an upper bound on the number of fragments each block will send."""
        anchors, bounds = _decode_messages(messages, _ANCHOR_DTYPE)
        inverse = np.unique(anchors["tag"], return_inverse=True)[1]
        totals = np.bincount(inverse, anchors["count"])[inverse]
        in_single_doc = (totals == anchors["count"]) & ~anchors["in_several_texts"]
        states = np.select(
            [in_single_doc, totals <= self.sizes.crowded_anchor],
            [_LONE, _SHARED],
            _CROWDED,
        )
        max_fragments = (
            anchors["count"] * np.array([0, 1, self.windows.per_fragment])[states]
        )
        yield [
            *_build_replies(messages, states.astype(np.uint8), bounds),
            ragged.sums(max_fragments, bounds),
        ]

    def send_fragments(
        self, n_collections: int, block_id: int, replies: pa.Table
    ) -> Iterator[list]:
        documents = self._read(f"documents-{block_id}")
        data, bounds = _text_bytes(documents)
        fragments = self.windows.fragments(data, bounds)
        states = _decode_messages(replies, np.dtype(np.uint8))[0][
            np.unique(fragments.keys, return_inverse=True)[1]
        ]
        hot_key_windows = self.windows.one_by_one(
            data, fragments.select(states == _CROWDED)
        )
        candidates = Fragments(
            *map(
                np.concatenate,
                zip(fragments.select(states == _SHARED), hot_key_windows),
            )
        )
        candidates = candidates.select(np.argsort(candidates.keys, kind="stable"))

        # Equal strings have equal keys, so the deduplicated strings are still sorted by key.
        strings, inverse = distinct_rows(self.windows.strings(data, candidates))
        doc_ids = documents["doc_id"].cast(pa.int64()).fill_null(_MAX_ID).to_numpy()
        doc_ids = doc_ids[np.searchsorted(bounds, candidates.starts, side="right") - 1]
        records = np.empty(len(strings), self._fragment)
        records["string"], records["first_id"] = strings, _min_by_group(
            inverse, doc_ids, len(strings)
        )
        locations = {
            "start": candidates.starts,
            "n_windows": candidates.n_windows,
            "entry": inverse,
        }
        self._write(
            f"sent-{block_id}",
            pa.record_batch(
                locations | {"is_later": doc_ids > records["first_id"][inverse]}
            ),
        )
        yield _send(
            block_id,
            _min_by_group(
                inverse, _assign_buckets(candidates.keys, n_collections), len(strings)
            ),
            records,
        )

    def compare_fragments(self, _: int, messages: pa.Table) -> Iterator[list]:
        """Reply with a bitmask per fragment of the windows also found under a smaller id. Bit 0 is the last window."""
        records, bounds = _decode_messages(messages, self._fragment)
        strings, inverse = distinct_rows(records["string"])
        min_id_by_string = _min_by_group(inverse, records["first_id"], len(strings))
        transform = bwt.transform(strings, self.folder)
        group_by_row = np.cumsum(transform.common < self.windows.length, dtype=np.int32)
        windows = [
            (string_indices, group_by_row[rows])
            for length, (string_indices, rows) in enumerate(transform.suffix_rows())
            if length >= self.windows.length
        ]
        min_id_by_group = np.full(group_by_row[-1] + 1, _MAX_ID)
        for string_indices, group_ids in windows:
            np.minimum.at(min_id_by_group, group_ids, min_id_by_string[string_indices])
        masks = np.zeros(len(records), np.uint32)
        for bit, (string_indices, group_ids) in enumerate(windows):
            min_ids = _min_by_group(
                string_indices, min_id_by_group[group_ids], len(strings)
            )[inverse]
            masks |= (min_ids < records["first_id"]).astype(np.uint32) << bit
        yield _build_replies(messages, masks, bounds)

    def _repeated_windows(self, block_id: int, replies: pa.Table) -> np.ndarray:
        masks = _decode_messages(replies, np.dtype(np.uint32))[0]
        if not len(masks):
            return np.zeros(0, np.int64)
        starts, n_windows, inverse, is_later = map(
            np.asarray, self._read(f"sent-{block_id}").columns
        )
        offsets_from_end = ragged.concat_ranges(np.zeros_like(n_windows), n_windows)
        is_repeated = (
            np.repeat(
                np.where(is_later, -1, masks[inverse].astype(np.int64)), n_windows
            )
            >> offsets_from_end
            & 1
        )
        return np.sort(
            (np.repeat(starts + n_windows - 1, n_windows) - offsets_from_end)[
                is_repeated == 1
            ]
        )

    def cut(
        self, build_output: Callable[..., Sequence], block_id: int, replies: pa.Table
    ) -> Iterator[Sequence]:
        """Merge a block's repeated windows into spans and pass them to `build_output`."""
        documents = self._read(f"documents-{block_id}")
        _, bounds = _text_bytes(documents)
        windows = self._repeated_windows(block_id, replies)
        is_span_start = np.ones(len(windows) + 1, bool)
        is_span_start[1:-1] = np.diff(windows) > self.windows.length
        is_span_start[np.searchsorted(windows, bounds)] = True
        yield build_output(
            documents,
            windows[is_span_start[:-1]],
            windows[is_span_start[1:]] + self.windows.length,
        )


def _run_repeat_search(
    docs: DataFrame,
    min_bytes: int,
    config: PartitionConfig,
    build_output: Callable,
    added_fields: StructType,
) -> DataFrame:
    scratch = Scratch(docs.sparkSession)
    stages = _SearchStages(
        files.qualify_path(docs.sparkSession, scratch.folder),
        ByteWindows(min_bytes),
        config,
    )
    docs = docs.drop(*added_fields.names).withColumn("text", F.make_valid_utf8("text"))
    renamed_docs = docs.toDF(
        *[
            name if name in ("doc_id", "text") else f"other{n}"
            for n, name in enumerate(docs.columns)
        ]
    )
    blocks, block_metrics = scratch.keep_and_measure(
        tasks.map_batches(renamed_docs, stages.store_blocks, "block long, size long"),
        blocks=F.count("*"),
        size=F.sum("size"),
    )
    all_blocks = blocks.selectExpr(
        "block", "-1L AS bucket", "CAST(NULL AS binary) AS content"
    )

    def get_partition_count(total: int | None, per_partition: int) -> int:
        return max(
            -(-(total or 0) // per_partition),
            docs.sparkSession.sparkContext.defaultParallelism,
        )

    n_tasks = get_partition_count(block_metrics["blocks"], _BLOCKS_PER_TASK)
    n_buckets = get_partition_count(block_metrics["size"], config.bucket_bytes)
    anchors = _dispatch_messages(
        all_blocks,
        "block",
        n_tasks,
        partial(stages.send_anchors, n_buckets),
        _MESSAGES_SCHEMA,
    )
    states, anchor_metrics = scratch.keep_and_measure(
        _dispatch_messages(
            anchors,
            "bucket",
            n_buckets,
            stages.count_anchors,
            f"{_MESSAGES_SCHEMA}, to_send long",
        ),
        to_send=F.sum("to_send"),
    )
    n_collections = get_partition_count(
        anchor_metrics["to_send"], config.collection_fragments
    )
    fragments = _dispatch_messages(
        states,
        "block",
        n_tasks,
        partial(stages.send_fragments, n_collections),
        _MESSAGES_SCHEMA,
    )
    masks = scratch.keep(
        _dispatch_messages(
            fragments,
            "bucket",
            n_collections,
            stages.compare_fragments,
            _MESSAGES_SCHEMA,
        ),
        "masks",
    )
    schema = StructType([*docs.schema, *added_fields])
    return _dispatch_messages(
        masks.union(all_blocks),
        "block",
        n_tasks,
        partial(stages.cut, build_output),
        schema,
    )


def _remove_spans(
    data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Return each text with the given byte spans removed."""
    edges = np.concatenate([[0], np.column_stack([starts, stops]).ravel(), [len(data)]])
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    return ragged.to_bytes(
        data[keep_mask],
        bounds
        - ragged.bounds_from_lengths(stops - starts)[np.searchsorted(starts, bounds)],
    )


def _with_findings(
    documents: pa.RecordBatch, starts: np.ndarray, stops: np.ndarray
) -> list:
    data, bounds = _text_bytes(documents)
    span_bounds = np.searchsorted(starts, bounds)
    relative_starts = starts - bounds[ragged.owners(span_bounds)]
    spans = pa.StructArray.from_arrays(
        [relative_starts, stops - starts], ["start", "length"]
    )
    return [
        *documents.columns,
        ragged.to_lists(spans, span_bounds),
        _remove_spans(data, bounds, starts, stops),
    ]


def _with_repeats_removed(
    documents: pa.RecordBatch, starts: np.ndarray, stops: np.ndarray
) -> list:
    data, bounds = _text_bytes(documents)
    is_continuation_byte = np.append(data >> 6 == 0b10, False)
    for _ in range(3):
        starts = starts - is_continuation_byte[starts]
        stops = stops + is_continuation_byte[stops]
    starts[1:] = np.maximum(starts[1:], stops[:-1])
    original = documents["text"]
    cleaned = _remove_spans(data, bounds, starts, stops).cast(documents["text"].type)
    is_modified = pc.not_equal(
        pc.binary_length(original), pc.binary_length(cleaned)
    ).fill_null(False)
    became_blank = pc.and_(is_modified, pc.equal(pc.utf8_trim_whitespace(cleaned), ""))
    updated = documents.set_column(
        documents.schema.names.index("text"),
        "text",
        pc.if_else(is_modified, cleaned, original),
    )
    return updated.filter(pc.invert(became_blank)).columns


def find_repeats(
    docs: DataFrame, min_bytes: int = 50, config: PartitionConfig = PartitionConfig()
) -> DataFrame:
    """Add `removed`, the maximal spans of repeated UTF-8 bytes in each text, and `kept_bytes`, the remaining bytes.

    A byte is repeated if it is in a substring of `min_bytes` bytes that also occurs in a document with a
    smaller id. Substrings are matched against the original input and never span documents. Repeats within
    one document, or between rows with the same id, are retained. A null id sorts last, and a null, empty
    or short text has no spans.
    """
    return _run_repeat_search(
        docs, min_bytes, config, _with_findings, StructType.fromDDL(FINDINGS_SCHEMA)
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 50, config: PartitionConfig = PartitionConfig()
) -> DataFrame:
    """Remove the spans found by `find_repeats` from `text`, expanding them to character boundaries.

    Documents reduced to empty or whitespace-only text are dropped. All other rows are retained, and null text stays null.
    """
    return _run_repeat_search(
        docs, min_bytes, config, _with_repeats_removed, StructType()
    )
