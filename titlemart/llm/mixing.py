"""Temperature-based sampling of data sources.

A source's weight is its token share raised to an exponent and normalised: 1 keeps the original proportions and 0 makes
them uniform. The weights are then converted to token budgets. Each source's documents are hashed into blocks, the
blocks are reshuffled every epoch, and sampling stops when the budget is exhausted. As a result, the sample counts of
any two documents from the same source differ by at most one.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    lit,
    pmod,
    regexp_count,
    rint,
    struct,
    when,
    xxhash64,
)

from titlemart.functions import ColumnOrName, as_column
from titlemart.llm.frames import stored
from titlemart.operators import running
from titlemart.operators.joins import lookup_join
from titlemart.operators.ordering import with_position
from titlemart.operators.tabular import with_column_once

_BISECTION_STEPS = 60
_MAX_DRAW = 2**63 - 1


class MixTarget(NamedTuple):
    """Constraints on the mixture. The exponent is kept as close to 1 as they allow.

    ``entropy`` is the minimum entropy of the weights, as a fraction of the entropy of uniform weights. ``max_epochs``
    caps how often a source's tokens are repeated and takes precedence on conflict, so an entropy of 1 requests the most
    uniform mixture within that cap. ``n_tokens`` is the size of the mixture and defaults to the corpus size.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    n_tokens: int | None = None


class Mixture(NamedTuple):
    """The exponent, per-source (source, n_tokens, weight, budget) rows, and the documents with one row per sample."""

    exponent: float
    sources: DataFrame
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: ColumnOrName | None = None,
    block_tokens: int = 2**16,
    seed: int = 0,
) -> Mixture:
    """Sample documents so that each ``source`` meets its token budget to within half a document.

    All input columns are preserved and four are added, overwriting any with the same name: ``n_tokens``, a zero-based
    ``epoch``, ``block_position`` and ``draw``. Sorting by the last two gives a training order that interleaves the
    sources evenly. ``tokens`` is each document's token count and defaults to its word count.

    A null source is treated as its own source. Documents without tokens, such as null or empty texts, are never
    sampled, and documents are never truncated. Rows with the same id and text are sampled together. The result is
    deterministic for a given seed, regardless of row order. Empty input returns no rows and an exponent of 1.
    """
    token_count = (
        regexp_count("text", lit(r"\S+")) if tokens is None else as_column(tokens)
    )
    rows = docs.select(
        struct("*").alias("row"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
        "source",
        xxhash64("source").alias("source_key"),
        token_count.cast("bigint").alias("size"),
    )
    rows = (
        with_column_once(rows, "n_tokens", col("size"))
        .drop("size")
        .where("n_tokens > 0")
    )
    doc_sizes = stored(rows.drop("row"))
    source_totals = stored(
        doc_sizes.groupBy("source", "source_key").agg(
            F.sum("n_tokens").alias("n_tokens")
        )
    )
    exponent, sources = _compute_budgets(source_totals, target)

    block_counts = sources.select(
        "source_key", ceil(col("n_tokens") / block_tokens).alias("n_blocks")
    )
    schedule = _schedule_blocks(_assign_blocks(doc_sizes, block_counts), sources, seed)
    sampled = lookup_join(
        _assign_blocks(rows, block_counts), schedule, ["source_key", "block"], "inner"
    ).where("draw <= last_draw")
    row = col("row")
    for name in ("n_tokens", "epoch", "block_position", "draw"):
        row = row.withField(name, col(name))
    return Mixture(
        exponent,
        sources.drop("source_key"),
        sampled.select(row.alias("row")).select("row.*"),
    )


def solve_exponent(
    sizes: np.ndarray, n_sources: np.ndarray, target: MixTarget
) -> float:
    """Solve for the exponent, given the source ``sizes`` in tokens and the number of sources of each size.

    Both the entropy and the smallest source's epoch count decrease as the exponent grows, so each bound is found by
    bisection.
    """
    total_tokens = float(n_sources @ sizes)
    budget = total_tokens if target.n_tokens is None else target.n_tokens
    if (
        not 0 <= target.entropy <= 1
        or not 0 <= budget <= target.max_epochs * total_tokens
    ):
        raise ValueError(
            "The entropy must be from 0 to 1, and the budget at most max_epochs times the corpus"
        )

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (n_sources @ sizes**exponent)

    def is_below_min_entropy(exponent: float) -> bool:
        entropy = -n_sources @ (weights(exponent) * np.log(weights(exponent)))
        return len(sizes) > 1 and entropy < target.entropy * math.log(n_sources.sum())

    def is_within_max_epochs(exponent: float) -> bool:
        return (budget * weights(exponent) / sizes).max() <= target.max_epochs

    return max(
        _bisect_exponent(is_below_min_entropy), _bisect_exponent(is_within_max_epochs)
    )


def _bisect_exponent(predicate: Callable[[float], bool]) -> float:
    """Return the smallest exponent in [0, 1] that satisfies a monotonic predicate, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def _compute_budgets(
    source_totals: DataFrame, target: MixTarget
) -> tuple[float, DataFrame]:
    """Return the exponent and the sources with their weights and token budgets.

    Only distinct source sizes are collected to the driver. For n total tokens there are fewer than sqrt(2 n) of them,
    regardless of the number of sources.
    """
    sizes, n_sources = (
        np.array(sorted(source_totals.groupBy("n_tokens").count().collect()), float)
        .reshape(-1, 2)
        .T
    )
    exponent = solve_exponent(sizes, n_sources, target) if len(sizes) else 1.0
    n_tokens = float(n_sources @ sizes) if target.n_tokens is None else target.n_tokens
    weight = F.pow("n_tokens", exponent) / float(n_sources @ sizes**exponent)
    return exponent, source_totals.withColumns(
        {"weight": weight, "budget": rint(weight * n_tokens).cast("bigint")}
    )


def _assign_blocks(df: DataFrame, block_counts: DataFrame) -> DataFrame:
    return (
        lookup_join(df, block_counts, ["source_key"])
        .withColumn("block", pmod("draw", "n_blocks"))
        .drop("n_blocks")
    )


def _schedule_blocks(doc_sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Return (source_key, block, epoch, block_position, last_draw) for each block and epoch within the budget."""
    blocks = doc_sizes.groupBy("source_key", "block").agg(
        F.sum("n_tokens").alias("in_block")
    )
    budgets = sources.selectExpr(
        "source_key", "budget", "budget DIV n_tokens AS last_epoch"
    )
    candidates = lookup_join(blocks, budgets, ["source_key"]).selectExpr(
        "*", "explode(sequence(0, last_epoch)) AS epoch"
    )
    shuffled = candidates.withColumn(
        "turn", xxhash64(lit(seed), "source_key", "epoch", "block")
    )
    ordered = running.order_groups(shuffled, ["source_key"], ["epoch", "turn", "block"])
    selected = (
        ordered.before(spent=running.total("in_block")).rows().where("spent < budget")
    )

    progress = expr("(spent + least(in_block, budget - spent) / 2) / budget")
    positioned = with_position(
        selected, [progress, "source_key", "spent"], "block_position"
    )
    partial_blocks = positioned.where("spent + in_block > budget").selectExpr(
        "source_key", "block", "epoch", "budget - spent AS left"
    )
    cutoffs = _compute_cutoffs(doc_sizes, partial_blocks)
    with_cutoffs = positioned.join(cutoffs, ["source_key", "block", "epoch"], "left")
    last_draw = when(expr("spent + in_block <= budget"), _MAX_DRAW).otherwise(
        col("last_draw")
    )
    return stored(
        with_cutoffs.select(
            "source_key",
            "block",
            "epoch",
            "block_position",
            last_draw.alias("last_draw"),
        )
    )


def _compute_cutoffs(doc_sizes: DataFrame, partial_blocks: DataFrame) -> DataFrame:
    """Compute the ``last_draw`` cutoff for each source's final, partial block.

    A document is included if the remaining budget (``left``) covers at least half of its tokens.
    """
    block_docs = lookup_join(
        doc_sizes, partial_blocks, ["source_key", "block"], "inner"
    )
    draws = block_docs.groupBy(*partial_blocks.columns, "draw").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    running_total = F.sum("n_tokens").over(
        Window.partitionBy("source_key", "block").orderBy("draw")
    )
    selected = draws.withColumn("middle", running_total - col("n_tokens") / 2).where(
        "middle <= left"
    )
    return selected.groupBy("source_key", "block", "epoch").agg(
        F.max("draw").alias("last_draw")
    )
