"""Temperature mixing: smooth the token distribution across sources and sample each to its budget.

A source's weight is its share of all tokens raised to an exponent: 1 preserves the original
distribution and 0 makes it uniform. Its documents are hashed into blocks, which are permuted every
epoch and consumed until the source's token budget is reached.

Per-source state stays in DataFrames, so the number of sources is unbounded. A source of n documents
has about sqrt(n) blocks, which bounds the two windows that find the cutoff of its last epoch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from marginloom.functions.expressions import literal, named_columns
from marginloom.llm.documents import unnest_document, nest_document
from marginloom.llm.text import count_words
from marginloom.operators.joins import lookup
from marginloom.sources.scratch import materialize

# Each pass over the sources evaluates every midpoint reachable in this many bisection steps.
_BISECTIONS_PER_PASS = 8
_PASSES = 3
_BLOCK_OFFSET_BITS = 31
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Mixture:
    """Mixing configuration. Weights are smoothed until they reach ``entropy`` or ``max_epochs``.

    ``entropy`` is the target entropy of the weights, relative to a uniform distribution. A corpus
    already above it keeps its proportions. ``max_epochs`` limits how often any source is repeated.
    ``budget`` is the output size as a multiple of the corpus size, measured by the SQL expression
    ``tokens``.
    """

    entropy: float = 0.999
    max_epochs: float = 4.0
    budget: float = 1.0
    tokens: str = count_words("text")
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.entropy <= 1:
            raise ValueError("the entropy must lie between 0 and 1")
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "the budget must be positive and within the limit on epochs"
            )


def compute_source_weights(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Return each source's document and token counts, weight, budget and the fitted exponent."""
    return _compute_weights(_add_sampling_columns(docs, mixture), mixture).drop(
        "source_key"
    )


def mix_sources(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Return each row of ``docs`` once per ``epoch`` that samples it, with its ``source_weight``.

    Sorting by ``mix_order`` (0 to 1) interleaves the sources in proportion to their weights. These
    three columns overwrite existing columns of the same names.

    Each source meets its budget to within one document. The document on the budget boundary is
    sampled with probability equal to the fraction that fits, to avoid bias against small sources.
    Duplicate rows are sampled together. A null source is treated as its own source. Null and empty
    texts count as zero tokens, and a source with only such texts has no weight and is excluded.
    """
    prepared = _add_sampling_columns(docs, mixture)
    sizes = materialize(prepared.drop("document"))
    schedule = _build_epoch_schedule(
        sizes, _compute_weights(sizes, mixture), mixture.seed
    )
    sampled = (
        lookup(
            prepared.select("document", "source_key", "draw"),
            schedule,
            "source_key",
            "inner",
        )
        .selectExpr("*", "explode(sequence(0, last_epoch)) AS epoch")
        .selectExpr("*", f"{_epoch_position('epoch', mixture.seed)} AS place")
        .filter("epoch < last_epoch OR place < stop")
    )
    num_positions = f"(blocks << {_BLOCK_OFFSET_BITS})"
    return unnest_document(
        sampled,
        epoch="epoch",
        source_weight="weight",
        mix_order=f"(epoch + place / {num_positions}) / (last_epoch + stop / {num_positions})",
    )


def _add_sampling_columns(docs: DataFrame, mixture: Mixture) -> DataFrame:
    return nest_document(
        docs,
        source="source",
        source_key="coalesce(concat('=', source), '')",
        tokens=f"CAST(greatest({mixture.tokens}, 0) AS bigint)",
        draw=f"xxhash64({mixture.seed}L, doc_id, text)",
    )


def _compute_weights(sizes: DataFrame, mixture: Mixture) -> DataFrame:
    sources = materialize(
        sizes.groupBy("source_key", "source")
        .agg(*named_columns(documents="count(*)", tokens="sum(tokens)"))
        .filter("tokens > 0")
    )
    exponent = literal(_bisect_exponent(sources, mixture))
    tempered = f"pow(tokens, {exponent})"
    total_tokens, normalizer = sources.selectExpr(
        "sum(tokens)", f"sum({tempered})"
    ).first()
    weight = f"{tempered} / {literal(normalizer)}"
    budget = f"round({weight} * {literal(total_tokens)} * {literal(mixture.budget)})"
    return sources.select(
        "*",
        *named_columns(
            exponent=exponent,
            weight=weight,
            budget=f"floor(least({budget}, tokens * {literal(mixture.max_epochs)}))",
        ),
    )


def _bisect_exponent(sources: DataFrame, mixture: Mixture) -> float:
    """Find the lowest exponent within the entropy and epoch limits. Both fall as it increases."""
    entropy = "ln(sum(tempered)) - sum(tempered * ln(tempered)) / sum(tempered)"
    epochs = f"{literal(mixture.budget)} * sum(tokens) * max(tempered / tokens) / sum(tempered)"
    over_limit = f"""{entropy} > {literal(mixture.entropy)} * ln(count(*)) + {_ROUNDING_TOLERANCE}
        OR {epochs} > {literal(mixture.max_epochs + _ROUNDING_TOLERANCE)}"""
    steps = 2**_BISECTIONS_PER_PASS
    high, width = 1.0, 1.0
    for _ in range(_PASSES):
        width /= steps
        checks = (
            sources.selectExpr("tokens", f"explode(sequence(1, {steps})) AS step")
            .selectExpr(
                "*",
                f"pow(tokens, {literal(high)} - step * {literal(width)}) AS tempered",
            )
            .groupBy("step")
            .agg(*named_columns(too_flat=over_limit))
        )
        high -= width * max(
            (step for step, failed in checks.collect() if not failed), default=0
        )
        if high == 0:
            break
    return high


def _build_epoch_schedule(sizes: DataFrame, weights: DataFrame, seed: int) -> DataFrame:
    """Compute each source's last epoch and the cutoff position within that epoch."""
    epochs = weights.select(
        "source_key",
        "weight",
        *named_columns(
            blocks="1L << int(log2(documents) / 2)",
            last_epoch="int(budget DIV tokens)",
            allowance="budget % tokens",
        ),
    )
    source_cols = ("source_key", "weight", "blocks", "last_epoch")

    def find_cutoff(plan: DataFrame, group_by: str, predicate: str) -> DataFrame:
        consumed = "sum(tokens) OVER (PARTITION BY source_key ORDER BY stop) - tokens"
        return materialize(
            lookup(sizes, plan, "source_key", "inner")
            .selectExpr("*", f"{_epoch_position('last_epoch', seed)} AS place")
            .filter(predicate)
            .groupBy(*source_cols, "allowance", *named_columns(stop=group_by))
            .agg(*named_columns(tokens="sum(tokens)"))
            .selectExpr(
                *source_cols,
                "stop",
                "tokens AS cost",
                f"allowance - ({consumed}) AS allowance",
            )
            .filter("allowance >= 0 AND allowance < cost")
        )

    block_rank = f"place >> {_BLOCK_OFFSET_BITS}"
    cutoff_block = find_cutoff(epochs, group_by=block_rank, predicate="TRUE")
    cutoff_doc = find_cutoff(
        cutoff_block, group_by="place", predicate=f"{block_rank} = stop"
    )
    is_sampled = "pmod(xxhash64(source_key, stop), cost) < allowance"
    return cutoff_doc.select(
        *source_cols, *named_columns(stop=f"stop + int({is_sampled})")
    )


def _epoch_position(epoch: str, seed: int) -> str:
    """Build SQL for a document's position in an epoch: block rank, then offset within the block.

    The block count is a power of two, so an odd multiplier and a shift permute the blocks.
    """
    key = f"xxhash64({seed}L, source_key, {epoch})"
    multiplier = f"({key} & (blocks - 1) | 1)"
    shift = f"({key} >>> 32)"
    block_rank = f"((draw & (blocks - 1)) * {multiplier} + {shift}) % blocks"
    return (
        f"({block_rank} << {_BLOCK_OFFSET_BITS}) | (draw >>> {64 - _BLOCK_OFFSET_BITS})"
    )
