"""Pack tokenized documents into training sequences with balanced compute cost.

With attention masked between documents, a piece of `n` tokens costs about `n + n^2 / (6 * hidden_size)`:
the dense layers are linear in its length and attention is quadratic. Documents are processed longest
first, and each is assigned to the lowest-cost sequence with enough free space.

Packing is local to a pool of about a million tokens, so token ids are never shuffled.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markwise.llm import ragged, tasks, tokenizing

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, cost double, ids binary"

_ID_TYPE = np.dtype("<u4")


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    capacity: number of tokens per sequence.
    hidden_size: hidden dimension of the model, which sets the weight of attention in the cost.
    min_cut: minimum free space worth splitting a document for when no sequence can hold it whole. A value
        above `capacity` splits only documents that are longer than a sequence.
    pool_tokens: number of tokens a task buffers before packing them.
    """

    capacity: int = 2048
    hidden_size: int = 2048
    min_cut: int = 16
    pool_tokens: int = 1_000_000

    def __post_init__(self) -> None:
        if min(self.capacity, self.hidden_size, self.min_cut, self.pool_tokens) < 1:
            raise ValueError("Every packing setting must be at least 1")

    def cost(self, length: int | np.ndarray) -> float | np.ndarray:
        """Return the compute cost of a piece, in units of one token's pass through the dense layers."""
        return length + length * length / (6 * self.hidden_size)


def assign_to_sequences(lengths: np.ndarray, config: PackingConfig) -> np.ndarray:
    """Bin-pack documents of the given lengths. Each result row is (document, start, length, sequence, offset).

    Start with the fewest sequences that could hold all tokens. A document that fits in none is split to
    fill the sequence with the most free space, and its remainder is requeued. A sequence is added only
    when every existing one has fewer than `min_cut` tokens free.
    """
    pending = [
        (-length, document, 0) for document, length in enumerate(lengths.tolist())
    ]
    heapq.heapify(pending)
    n_sequences = -(-int(lengths.sum()) // config.capacity)
    # Lengths never increase, so a sequence with space for one document has space for any later one.
    cost_heap = [(0.0, sequence, config.capacity) for sequence in range(n_sequences)]
    space_heap: list[tuple[int, float, int]] = []
    pieces = []
    while pending:
        neg_remaining, document, start = heapq.heappop(pending)
        while space_heap and -space_heap[0][0] >= min(-neg_remaining, config.capacity):
            neg_free_space, cost, sequence = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (cost, sequence, -neg_free_space))
        if cost_heap:
            cost, sequence, free_space = heapq.heappop(cost_heap)
        elif -space_heap[0][0] >= config.min_cut:
            neg_free_space, cost, sequence = heapq.heappop(space_heap)
            free_space = -neg_free_space
        else:
            cost, sequence, free_space = 0.0, n_sequences, config.capacity
            n_sequences += 1
        length = min(-neg_remaining, free_space)
        pieces.append((document, start, length, sequence, config.capacity - free_space))
        heapq.heappush(
            space_heap, (length - free_space, cost + config.cost(length), sequence)
        )
        if length < -neg_remaining:
            heapq.heappush(pending, (neg_remaining + length, document, start + length))
    return np.array(pieces, dtype=np.int64).reshape(-1, 5)


def _iter_token_pools(
    batches: tasks.Batches, tokenizer_spec: str, pool_tokens: int
) -> Iterator[pa.RecordBatch]:
    encode = tasks.get_or_build_cached(tokenizing.text_encoder, tokenizer_spec)
    pool, n_tokens = [], 0
    for batch in batches:
        for chunk in tasks.slice_texts(batch["text"]):
            ids = encode(batch["text"][chunk])
            pool.append(pa.record_batch({"doc_id": batch["doc_id"][chunk], "ids": ids}))
            n_tokens += len(ids.values) + len(ids)
            if n_tokens >= pool_tokens:
                full_pool = pa.concat_batches(pool)
                pool = []
                n_tokens = 0
                yield full_pool
                pa.default_memory_pool().release_unused()
    if pool:
        yield pa.concat_batches(pool)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and return the packed pieces as `PIECES_SCHEMA` rows.

    `start` is a piece's position in its document and `offset` its position in its sequence. `ids` holds its
    tokens as little-endian unsigned 32-bit integers. Sequence ids are unique but not consecutive.

    Every token is in exactly one piece. A null or empty text becomes the single token `end_id`, and a long
    text spans multiple sequences. Duplicate rows are each packed, null ids are preserved, and other
    columns are dropped. Ties in length are broken by id. Each partition is sorted first so that a
    retried task produces the same sequences.
    """
    tokenizer_spec = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def pack_partition(batches: tasks.Batches) -> Iterator[list]:
        base_sequence_id = TaskContext.get().partitionId() << 32
        for pool in _iter_token_pools(
            batches, tokenizer_spec.value, config.pool_tokens
        ):
            ids, bounds = ragged.from_lists(pool["ids"])
            ids = np.insert(ids, bounds[1:], end_id).view(_ID_TYPE)
            doc_tokens = np.diff(bounds).astype(np.int64) + 1
            pieces = assign_to_sequences(doc_tokens, config)
            document, start, length, sequence, offset = pieces[
                np.lexsort((pieces[:, 1], pieces[:, 0]))
            ].T
            piece_ids = ragged.to_bytes(
                ids, ragged.bounds_from_lengths(length) * _ID_TYPE.itemsize
            )
            sequence_columns = [
                base_sequence_id + sequence,
                offset,
                config.cost(length),
            ]
            yield [
                pool["doc_id"].take(document),
                start,
                length,
                doc_tokens[document],
                *sequence_columns,
                piece_ids,
            ]
            base_sequence_id += int(sequence.max()) + 1

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        tasks.sanitize_text().alias("text"),
    )
    return tasks.map_batches(
        texts.sortWithinPartitions("doc_id", "text"), pack_partition, PIECES_SCHEMA
    )


def build_sequences(
    pieces: DataFrame, pad_id: int, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per sequence with its `ids` padded to capacity, its piece `lengths` and its `cost`."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("cost").alias("cost")
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, _ID_TYPE).tobytes())
    padded = F.rpad(concatenated, config.capacity * _ID_TYPE.itemsize, padding)
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        F.col("pieces.length").alias("lengths"),
        "cost",
    )
