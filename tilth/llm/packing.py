"""Pack documents into training sequences using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so bins are planned from a histogram of piece lengths.
The histogram has at most as many rows as a sequence has tokens, regardless of corpus size, and a
single plan covers all partitions. Pieces are then sorted by length, and their row numbers are used
to look up their positions in the plan.
"""

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
)

from tilth.llm.batches import (
    Batches,
    build_binary_array,
    split_batches_by_size,
    lengths_to_offsets,
)
from tilth.llm.corpus import text_or_empty
from tilth.llm.tokens import SLICE_BYTES, Encoder
from tilth.operators.ordering import with_row_number
from tilth.workspace import checkpoint_rows

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary"


def _split_token_ids(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_pieces = -(-np.diff(offsets) // capacity)
    doc_idx = np.repeat(np.arange(len(doc_ids)), n_pieces)
    piece_idx = np.arange(len(doc_idx)) - lengths_to_offsets(n_pieces)[doc_idx]
    ends = offsets[doc_idx + 1] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
    bounds = np.concatenate([[0], ends])
    checksums = [
        zlib.crc32(piece_ids) for piece_ids in np.split(ids.astype("<u4"), ends[:-1])
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": bounds[:-1] - offsets[doc_idx],
            "length": np.diff(bounds),
            "ids_crc32": pa.array(checksums, pa.int64()),
            "ids": build_binary_array(ids, bounds),
        }
    )


def tokenise_and_split(
    documents: DataFrame, encoder: Encoder, capacity: int
) -> DataFrame:
    """Tokenise documents and split them into pieces of at most ``capacity`` tokens.

    The encoder's end-of-document token is appended to each document, so an empty document yields
    one token. Every piece except a document's first has exactly ``capacity`` tokens. Each output
    row contains the ``piece`` index, its ``start`` offset in the document, its ``length``, its
    ``ids`` in the encoder's dtype, and ``ids_crc32``, the checksum of the ids as little-endian
    32-bit integers. Duplicate rows are not removed.
    """
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)

    def tokenise_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", SLICE_BYTES):
            yield _split_token_ids(
                batch["doc_id"],
                *broadcast_encoder.value.encode(batch["text"]),
                capacity,
            )

    texts = documents.select(col("doc_id").cast("bigint"), text_or_empty())
    return texts.mapInArrow(tokenise_batches, _PIECES_SCHEMA)


def _solve_subset_sum(
    lengths: list[int], counts: Mapping[int, int], capacity: int
) -> Counter[int]:
    """Select the available lengths with the largest sum that does not exceed ``capacity``.

    Bit ``n`` of ``reachable`` is set if some subset sums to ``n``. Long pieces are tried first so
    that short ones remain available to fill later bins.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        for _ in range(min(counts[length], capacity // length)):
            steps.append((length, reachable))
            reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break
    remaining = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> remaining & 1:
            selected[length] += 1
            remaining -= length
    return selected


def plan_bins(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield each packing pattern (piece counts by length) and the number of bins that use it.

    A pattern combines the longest remaining piece with the subset that best fills the rest of the
    bin. It stays optimal until one of its lengths runs out, so all its bins are allocated at once.
    """
    counts, lengths = dict(counts), sorted(counts)
    if lengths and not 0 < lengths[0] <= lengths[-1] <= capacity:
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    while lengths:
        longest = lengths[-1]
        counts[longest] -= 1
        pattern = _solve_subset_sum(lengths, counts, capacity - longest)
        counts[longest] += 1
        pattern[longest] += 1
        n_bins = min(counts[length] // copies for length, copies in pattern.items())
        for length, copies in pattern.items():
            counts[length] -= n_bins * copies
            if not counts[length]:
                lengths.remove(length)
        yield pattern, n_bins


def _plan_runs(counts: Mapping[int, int], capacity: int) -> np.ndarray:
    """Return the plan as runs of equal-length pieces that share a pattern, sorted by length."""
    runs, first_sequence = [], 0
    for pattern, n_bins in plan_bins(counts, capacity):
        first_offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            runs.append((length, first_sequence, first_offset, copies, n_bins * copies))
            first_offset += length * copies
        first_sequence += n_bins
    return np.array(sorted(runs), np.int64).reshape(-1, 5).T


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row from ``tokenise_and_split`` a ``sequence_id`` and an ``offset`` within it.

    Both are zero-based, leave no gaps and are independent of input partitioning. Only the lengths
    are sorted, not the token data; drop ``ids`` first if only the positions are needed.
    """
    pieces = pieces.drop("sequence_id", "offset")
    staged = checkpoint_rows(
        pieces.select(
            monotonically_increasing_id().alias("serial"), struct("*").alias("row")
        )
    )
    sort_cols = ["length", "doc_id", "piece", "ids_crc32"]
    lengths = staged.select("serial", *[f"row.{name}" for name in sort_cols])
    numbered = with_row_number(
        lengths.orderBy(*sort_cols, "serial").select("serial", "length")
    )
    runs = _plan_runs(dict(numbered.groupBy("length").count().collect()), capacity)

    def assign_positions(batches: Batches) -> Batches:
        length, first_sequence, first_offset, copies, n_pieces = runs
        run_offsets = lengths_to_offsets(n_pieces)
        for batch in batches:
            row_idx = batch["row_no"].to_numpy() - 1
            run_idx = np.searchsorted(run_offsets, row_idx, side="right") - 1
            bin_idx, copy_idx = np.divmod(
                row_idx - run_offsets[run_idx], copies[run_idx]
            )
            yield pa.record_batch(
                {
                    "serial": batch["serial"],
                    "sequence_id": first_sequence[run_idx] + bin_idx,
                    "offset": first_offset[run_idx] + copy_idx * length[run_idx],
                }
            )

    positions = numbered.mapInArrow(
        assign_positions, "serial bigint, sequence_id bigint, offset bigint"
    )
    packed = staged.join(positions.hint("shuffle_hash"), "serial")
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and ``pieces`` metadata."""
    piece = struct("offset", "length", "doc_id", "piece", "ids")
    grouped = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("parts")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    pieces = transform("parts", lambda part: part.dropFields("ids"))
    return grouped.select("sequence_id", ids.alias("ids"), pieces.alias("pieces"))
