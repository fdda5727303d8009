"""Pack document pieces into training sequences with little padding.

Only the length histogram is collected to the driver. A cutting-stock plan determines how many
sequences use each pattern, and each piece is assigned to a sequence from its rank by length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from marginloom.functions.expressions import named_columns
from marginloom.llm.cutting_stock import plan_bins
from marginloom.llm.documents import unnest_document, nest_document
from marginloom.operators.ranking import ascending, add_row_number_distributed
from marginloom.sources.scratch import materialize
from marginloom.sources.tables import create_local_dataframe

# Lengths are rounded up into at most this many buckets to bound the linear program and broadcast.
_MAX_SIZES = 512
_SLOTS_SCHEMA = "size int, first_rank bigint, last_rank bigint, per_sequence int, first_sequence bigint"


def pack_pieces(pieces: DataFrame, sequence_length: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, both zero-based without gaps.

    These overwrite existing columns of the same names. Each piece needs a ``doc_id``, a ``start``
    and a ``length`` from 1 to ``sequence_length``; any other length raises ``ValueError``. Duplicate
    rows are packed separately. Ranking is distributed even when many pieces have the same size.
    """
    bucket_width = -(-sequence_length // _MAX_SIZES)
    capacity = sequence_length // bucket_width
    bucketed = materialize(
        nest_document(
            pieces,
            serial="monotonically_increasing_id()",
            draw="xxhash64(doc_id, start)",
            length="length",
            size=f"""if(length BETWEEN 1 AND {sequence_length},
                int(least(ceil(length / {bucket_width}), {capacity})), NULL)""",
        )
    )
    demand = dict(bucketed.groupBy("size").count().collect())
    if None in demand:
        raise ValueError(f"every piece must have a length from 1 to {sequence_length}")
    slots = create_local_dataframe(
        pieces.sparkSession, list(_plan_slots(demand, capacity)), _SLOTS_SCHEMA
    )
    sequence_id = "first_sequence + (sort_order - first_rank) DIV per_sequence"
    cumulative_length = (
        "sum(length) OVER (PARTITION BY sequence_id ORDER BY sort_order DESC)"
    )
    assignments = (
        add_row_number_distributed(
            bucketed.drop("document"), ascending("size", "draw", "serial")
        )
        .join(broadcast(slots), "size")
        .filter("sort_order BETWEEN first_rank AND last_rank")
        .selectExpr("serial", "length", "sort_order", f"{sequence_id} AS sequence_id")
        .selectExpr("serial", "sequence_id", f"{cumulative_length} - length AS offset")
    )
    packed = bucketed.select("serial", "document").join(assignments, "serial")
    return unnest_document(packed, sequence_id="sequence_id", offset="offset")


def _plan_slots(demand: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and sequence assignment for each size in each packing pattern."""
    sizes = sorted(demand)
    next_rank = dict(
        zip(sizes, accumulate((demand[size] for size in sizes), initial=1))
    )
    first_sequence = 0
    for pattern, num_sequences in sorted(plan_bins(demand, capacity).items()):
        for size, per_sequence in Counter(pattern).items():
            first_rank = next_rank[size]
            next_rank[size] += per_sequence * num_sequences
            yield size, first_rank, next_rank[size] - 1, per_sequence, first_sequence
        first_sequence += num_sequences


def assemble_sequences(
    packed: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Build one row per sequence with padded ``ids`` and per-piece ``doc_ids`` and ``offsets``."""
    padding = f"X'{pad_id.to_bytes(4, 'little').hex()}'"
    concatenated_ids = (
        "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids))"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(
            *named_columns(
                tokens="sum(length)",
                pieces="sort_array(collect_list(struct(offset, doc_id, ids)))",
            )
        )
        .select(
            "sequence_id",
            "tokens",
            *named_columns(
                doc_ids="pieces.doc_id",
                offsets="pieces.offset",
                ids=f"rpad({concatenated_ids}, {4 * sequence_length}, {padding})",
            ),
        )
    )
