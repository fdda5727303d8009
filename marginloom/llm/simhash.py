"""SimHash near-duplicate detection: find texts whose 64-bit fingerprints differ in only a few bits.

The search is exact. Fingerprints are deduplicated first. Their bits are then split into more blocks
than the Hamming radius, so any two fingerprints within the radius match on some combination of
blocks and share that combination's bucket (Manku et al., 2007). Skewed buckets are split into tiles
to spread them across tasks. Each task uses bit-sliced comparisons and emits a spanning forest
instead of every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from marginloom.functions.expressions import named_columns
from marginloom.llm.batches import (
    get_byte_buffers,
    select_ids_and_texts,
    split_lowercase_words,
    sizes_to_offsets,
    rebatch_by_bytes,
    segment_indices,
)
from marginloom.llm.bit_slices import find_pairs_within_radius
from marginloom.llm.components import (
    find_connected_components,
    replace_with_roots,
    union_components,
)
from marginloom.llm.documents import unnest_document, nest_document
from marginloom.llm.shipping import ship_library
from marginloom.operators.joins import lookup
from marginloom.sources.scratch import materialize

_SEED = 42
_BATCH_TEXT_BYTES = 2**19
# Distinguishes rows even when their ids are null or duplicated.
_DOCUMENT_KEY = "concat_ws(':', CAST(doc_id AS bigint), xxhash64(coalesce(text, '')))"


@dataclass(frozen=True)
class SimHash:
    """SimHash over ``shingle_words``-word shingles, matching within Hamming distance ``radius``.

    ``tile_side`` is the number of fingerprints on each side of a comparison tile. It does not
    affect the results.
    """

    shingle_words: int = 4
    radius: int = 4
    tile_side: int = 8192

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.tile_side < 1 or not 0 <= self.radius < 32:
            raise ValueError(
                "shingles and tiles must not be empty, and the radius is 0 to 31"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

        ``component_id`` is the minimum id in the row's connected component. A text shorter than a
        shingle is treated as one shingle. Null, empty and blank texts get fingerprint 0, which is
        matched like any other. Duplicate rows are preserved. A row with a null id still connects
        other rows, and its ``component_id`` is null only if every id in the component is null.
        """
        members = self._members(docs)
        component_ids = materialize(
            members.groupBy("root").agg(*named_columns(component_id="min(doc_id)"))
        )
        return lookup(members, component_ids, "root").select(
            "doc_id", "fingerprint", "component_id"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return one unmodified copy of the row with the lowest id in each component."""
        representatives = (
            self._members(docs)
            .groupBy("root")
            .agg(
                *named_columns(
                    identity="min(struct(doc_id IS NULL, doc_id, identity)).identity"
                )
            )
        )
        distinct_docs = nest_document(docs, identity=_DOCUMENT_KEY).dropDuplicates(
            ["identity"]
        )
        return unnest_document(distinct_docs.join(representatives, "identity"))

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges from ``node`` to a lower ``neighbor`` that connect all matching fingerprints."""
        ship_library(fingerprints.sparkSession)
        distinct = materialize(fingerprints.select("fingerprint").distinct())
        masks = ", ".join(f"{mask}L" for mask in self._bucket_masks(distinct.count()))
        bucketed = distinct.selectExpr(
            "*", f"explode(array({masks})) AS bits"
        ).selectExpr("fingerprint", "xxhash64(bits, fingerprint & bits) AS bucket")
        skewed_buckets = materialize(
            bucketed.groupBy("bucket")
            .agg(*named_columns(stripes=f"ceil(count(*) / {self.tile_side})"))
            .filter("stripes > 1")
        )
        tiled = (
            lookup(bucketed, skewed_buckets, "bucket")
            .fillna({"stripes": 1})
            .selectExpr("*", "pmod(xxhash64(fingerprint), stripes) AS own")
            .selectExpr("*", "explode(sequence(0, stripes - 1)) AS other")
            .selectExpr(
                "bucket",
                "least(own, other) * stripes + greatest(own, other) AS tile",
                "int(sign(own - other)) AS side",
                "fingerprint",
            )
        )
        return (
            tiled.repartition("bucket", "tile")
            .sortWithinPartitions("bucket", "tile", "side")
            .mapInArrow(self._link_tiles, "node bigint, neighbor bigint")
        )

    def _members(self, docs: DataFrame) -> DataFrame:
        fingerprints = materialize(
            select_ids_and_texts(docs)
            .selectExpr("*", f"{_DOCUMENT_KEY} AS identity")
            .mapInArrow(
                self._fingerprint, "doc_id bigint, identity string, fingerprint bigint"
            )
        )
        roots = find_connected_components(self.links(fingerprints))
        return replace_with_roots(
            fingerprints.selectExpr("*", "fingerprint AS root"), "root", roots
        )

    def _bucket_masks(self, num_fingerprints: int) -> list[int]:
        """Return the fewest bit masks for which a typical bucket fits well within a tile."""
        for num_matching in range(1, 5):
            num_blocks = self.radius + num_matching
            if 4 * num_fingerprints <= self.tile_side * 2 ** (
                64 // num_blocks * num_matching
            ):
                break
        block_masks = [
            sum(1 << bit for bit in range(block, 64, num_blocks))
            for block in range(num_blocks)
        ]
        masks = [
            sum(combination) for combination in combinations(block_masks, num_matching)
        ]
        return np.array(masks, np.uint64).view(np.int64).tolist()

    def _fingerprint(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BATCH_TEXT_BYTES):
            fingerprints = _majority_bits(
                *_shingle_hashes(batch["text"], self.shingle_words)
            )
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints)
            )

    def _link_tiles(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _rebatch_by_tile(batches):
            fingerprints, side = (
                batch[name].to_numpy() for name in ("fingerprint", "side")
            )
            tile_idx, _ = segment_indices(np.diff(offsets))
            # Compare each row with later rows in a one-stripe tile, or else across the two stripes.
            second_stripe_starts = offsets[:-1] + np.add.reduceat(
                side < 0, offsets[:-1], dtype=np.int64
            )
            starts = np.where(
                side == 0, np.arange(len(tile_idx)) + 1, second_stripe_starts[tile_idx]
            )
            ends = np.where(side > 0, 0, offsets[1:][tile_idx])
            nodes, node_idx = np.unique(fingerprints, return_inverse=True)
            roots = np.arange(len(nodes))
            for left, right in find_pairs_within_radius(
                fingerprints.view(np.uint64), starts, ends, self.radius
            ):
                union_components(roots, node_idx[left], node_idx[right])
            is_non_root = roots != np.arange(len(nodes))
            yield pa.record_batch(
                {"node": nodes[is_non_root], "neighbor": nodes[roots[is_non_root]]}
            )


def _shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of XXH64 shingle hashes and the shingle count for each text."""
    words, word_counts = split_lowercase_words(texts)
    empty, space = (pa.scalar(text, words.type) for text in ("", " "))
    data, word_offsets = get_byte_buffers(
        pc.binary_join_element_wise(words, empty, space)
    )
    widths = np.minimum(word_counts, width)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    text_idx, shingle_idx = segment_indices(shingle_counts)
    first_word = sizes_to_offsets(word_counts)[text_idx] + shingle_idx
    starts = word_offsets[first_word]
    ends = word_offsets[first_word + widths[text_idx]] - 1
    shingles = map(
        data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist())
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    return np.fromiter(hashes, "<u8", len(first_word)), shingle_counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each segment of hashes, return the bits that are set in more than half of them."""
    bit_counts = np.zeros((len(counts), 64), np.int32)
    for row, segment in zip(bit_counts, np.split(hashes, np.cumsum(counts)[:-1])):
        np.unpackbits(segment.view(np.uint8)).reshape(-1, 64).sum(
            axis=0, dtype=np.int32, out=row
        )
    return np.packbits(bit_counts > counts[:, None] // 2).view("<i8")


def _rebatch_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows on tile boundaries, yielding each batch with its tile offsets."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        bucket, tile = (rows[name].to_numpy() for name in ("bucket", "tile"))
        offsets = np.flatnonzero(
            np.r_[True, (bucket[1:] != bucket[:-1]) | (tile[1:] != tile[:-1])]
        )
        if offsets[-1]:
            yield rows.slice(0, offsets[-1]), offsets
        pending = rows.slice(offsets[-1])
    if pending is not None:
        yield pending, np.array([0, len(pending)])
