"""Best-fit bin packing of token pieces into training sequences, planned from a length histogram.

Pieces of equal length are interchangeable, so best-fit decreasing can run on their counts. The plan
is as good as one computed piece by piece, and its size depends only on the capacity. Each piece is
then assigned a slot by its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.rows import create_literal_df
from reelmart.operators.joins import NUM_SALTS
from reelmart.runtime import materialize

SEQUENCE_TOKENS = 2048

_ROWS_PER_SALT = 1_000_000


class SlotAllocation(NamedTuple):
    """Slots for equal-length ``pieces`` across consecutive sequences, ``per_sequence`` in each."""

    length: int
    first_rank: int
    pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> Iterator[SlotAllocation]:
    """Allocate slots by running best-fit decreasing on a histogram of piece lengths.

    Sequences with identical allocations are tracked as one run. Each length adds at most two runs,
    and a run holds fewer than ``sqrt(2 * capacity)`` distinct lengths, which bounds the plan size.
    """
    open_runs: list[tuple[int, int, int]] = []
    num_sequences = 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while remaining := count - rank:
            best_fit_index = bisect_left(open_runs, (length,))
            if best_fit_index < len(open_runs):
                free_space, run_start, run_size = open_runs.pop(best_fit_index)
            else:
                free_space = capacity
                run_start = num_sequences
                run_size = -(-remaining // (capacity // length))
                num_sequences += run_size
            # A sequence that receives a piece is also the best fit for the next one.
            per_sequence = min(free_space // length, remaining)
            num_used = min(run_size, remaining // per_sequence)
            yield SlotAllocation(
                length,
                rank,
                num_used * per_sequence,
                per_sequence,
                run_start,
                capacity - free_space,
            )
            rank += num_used * per_sequence
            insort(open_runs, (free_space - per_sequence * length, run_start, num_used))
            if num_used < run_size:
                insort(
                    open_runs, (free_space, run_start + num_used, run_size - num_used)
                )


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, both zero-based with no gaps.

    ``length`` must be between 1 and ``capacity``, as in ``tokens.tokenize_documents``. Other
    columns are passed through and break ties between equal-length pieces, so the result does not
    depend on row order. They may be null, and each duplicate row gets its own slot.
    """
    materialized = materialize(pieces.drop("sequence_id", "offset"))
    histogram = dict(materialized.groupBy("length").count().take(capacity + 1))
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"Every piece must have a length between 1 and {capacity}.")

    plan = [allocation._asdict() for allocation in plan_slots(histogram, capacity)]
    schema = ", ".join(f"{field} long" for field in SlotAllocation._fields)
    allocations = F.broadcast(create_literal_df(pieces.sparkSession, plan, schema))
    num_salts = max(NUM_SALTS, max(histogram.values(), default=0) // _ROWS_PER_SALT)
    return (
        _rank_within_length(materialized, num_salts)
        .join(allocations, "length")
        .withColumn("place", F.col("rank") - F.col("first_rank"))
        .filter("place >= 0 AND place < pieces")
        .selectExpr(
            "row.*",
            "first_sequence + place DIV per_sequence AS sequence_id",
            "first_offset + place % per_sequence * length AS offset",
        )
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its unpadded token ``ids`` and their source ``pieces``."""
    parts = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids"))
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    piece_metadata = F.transform("parts", lambda part: part.dropFields("ids"))
    sequences = placed_pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id", token_ids.alias("ids"), piece_metadata.alias("pieces")
    )


def _rank_within_length(pieces: DataFrame, num_salts: int) -> DataFrame:
    """Return each piece as a ``row`` struct with its zero-based ``rank`` within its ``length``.

    Each length is salted and ranked per salt to avoid skew, since most pieces may be full length.
    """
    salted = pieces.select(
        "length", F.xxhash64("*").alias("order"), F.struct("*").alias("row")
    )
    salted = salted.withColumn("salt", F.pmod("order", F.lit(num_salts)))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    salt_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", (running_count - F.col("count")).alias("before"))
    )
    rank_in_salt = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("order")
    )
    return salted.join(salt_offsets, ["length", "salt"]).withColumn(
        "rank", F.col("before") + rank_in_salt - 1
    )
