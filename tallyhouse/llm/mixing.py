"""Temperature-based source mixing, using only built-in Spark functions.

A source's weight is its fraction of the tokens raised to an exponent: 1 keeps the original distribution and 0 makes
it uniform. Its quota is its weight times the token budget. Its documents are hashed into blocks, and each epoch
reads the blocks in a new permutation until the quota is reached.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column
from tallyhouse.llm.sharding import is_prime
from tallyhouse.llm.tables import unused_column_names
from tallyhouse.llm.texts import text_or_empty
from tallyhouse.operators.lookup import join_dimension
from tallyhouse.sources.scratch import briefly_materialized, materialize

_BISECTION_STEPS = 50
_FRACTION_STEPS = 1 << 40


@dataclass(frozen=True)
class MixTarget:
    """Target size and source distribution of a mix.

    ``budget`` is the token count as a multiple of the corpus size. ``entropy`` is the target entropy of the source
    weights, as a fraction of the maximum. No source is used for more than ``max_epochs`` epochs;
    this limit takes precedence over the entropy target.
    """

    budget: float = 1.0
    entropy: float = 1.0
    max_epochs: float = 4.0
    seed: int = 42

    def __post_init__(self):
        if not (
            0 < self.budget <= self.max_epochs < math.inf and 0 <= self.entropy <= 1
        ):
            raise ValueError(
                "The budget must be above 0 and within a finite max_epochs, and the entropy from 0 to 1."
            )


def choose_exponent(sources_by_size: Mapping[int, int], target: MixTarget) -> float:
    """Bisect for the smallest exponent in [0, 1] that exceeds neither the target entropy nor the epoch limit.

    ``sources_by_size`` maps a token count to the number of sources of that size. Both the entropy and the smallest
    source's epoch count rise as the exponent falls. Returns 1 if the corpus already meets the entropy target.
    """
    if len(sources_by_size) < 2:
        return 1.0
    budget = target.budget * sum(
        size * n_sources for size, n_sources in sources_by_size.items()
    )
    target_entropy = target.entropy * math.log(sum(sources_by_size.values()))

    def exceeds_limits(exponent: float) -> bool:
        masses = {
            size: n_sources * size**exponent
            for size, n_sources in sources_by_size.items()
        }
        total = math.fsum(masses.values())
        entropy = (
            math.log(total)
            - exponent
            * math.fsum(mass * math.log(size) for size, mass in masses.items())
            / total
        )
        return (
            entropy > target_entropy
            or budget * min(masses) ** (exponent - 1) / total > target.max_epochs
        )

    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (mid, high) if exceeds_limits(mid) else (low, mid)
    return high


def count_tokens(text: str | Column) -> Column:
    """Count the whitespace-separated words in a text, plus one end-of-text token."""
    return F.regexp_count(text_or_empty(text), F.lit(r"\S+")).cast("long") + 1


def _with_quotas(blocks_df: DataFrame, target: MixTarget) -> DataFrame:
    """Add the source's ``size``, ``weight`` and ``quota`` to each block.

    Only distinct source sizes are collected to the driver. There are fewer than sqrt(2 * corpus tokens) of them.
    """
    sources_df = blocks_df.groupBy("source").agg(F.sum("tokens").alias("size"))
    sources_by_size = dict(sources_df.groupBy("size").count().collect())
    exponent = choose_exponent(sources_by_size, target)
    total_mass = (
        math.fsum(
            n_sources * size**exponent for size, n_sources in sources_by_size.items()
        )
        or 1.0
    )
    budget = target.budget * sum(
        size * n_sources for size, n_sources in sources_by_size.items()
    )
    weight = F.pow("size", F.lit(exponent)) / total_mass
    quota = F.least(
        F.round(weight * budget).cast("long"),
        F.floor(F.col("size") * float(target.max_epochs)),
    )
    sized_df = blocks_df.withColumn(
        "size", F.sum("tokens").over(Window.partitionBy("source"))
    )
    return sized_df.withColumns({"weight": weight, "quota": quota})


def _shuffled_block_position(
    block: Column, source: Column, epoch: Column, block_count: int, seed: int
) -> Column:
    """Return a block's index in its source's per-epoch permutation, using a random offset and stride modulo a prime."""
    offset, stride = (
        F.xxhash64(F.lit(seed), F.lit(salt), source, epoch)
        for salt in ("offset", "stride")
    )
    return F.pmod(
        offset % block_count + block * (F.pmod(stride, F.lit(block_count - 1)) + 1),
        F.lit(block_count),
    )


def _find_quota_cutoffs(
    hashes_df: DataFrame, block_count: int, target: MixTarget
) -> DataFrame:
    """Return one row per source with its ``weight`` and the ``epoch`` and ``turn`` of the block that fills its quota.

    That block is included up to ``last_draw``: the hash of the last document that fits at least halfway, if any.
    ``share`` is the fraction of the block's tokens that fit within the quota.
    """
    bucketed_df = hashes_df.withColumn("block", F.pmod("draw", F.lit(block_count)))
    blocks_df = _with_quotas(
        bucketed_df.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")),
        target,
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("source").orderBy("turn")
    ) - F.col("tokens")
    cutoff_blocks_df = materialize(
        blocks_df.withColumn("epoch", F.expr("int(quota DIV size)"))
        .withColumn(
            "turn",
            _shuffled_block_position(
                F.col("block"),
                F.col("source"),
                F.col("epoch"),
                block_count,
                target.seed,
            ),
        )
        .withColumn("room", F.col("quota") % F.col("size") - preceding_tokens)
        .where("0 <= room AND room < tokens")
        .selectExpr(
            "source",
            "block",
            "weight",
            "epoch",
            "turn",
            "room",
            "room / tokens AS share",
        )
    )
    doc_midpoint = (
        F.sum("tokens").over(Window.partitionBy("source", "block").orderBy("draw"))
        - F.col("tokens") / 2
    )
    return (
        bucketed_df.join(cutoff_blocks_df, ["source", "block"])
        .groupBy(*cutoff_blocks_df.columns, "draw")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("fits", doc_midpoint <= F.col("room"))
        .groupBy(*cutoff_blocks_df.columns)
        .agg(F.expr("max(draw) FILTER (WHERE fits) AS last_draw"))
    )


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Sample the target mix, returning each document with all its columns once per epoch that includes it.

    Adds or replaces ``n_tokens``, the source's ``weight``, the zero-based ``epoch``, and a ``position``
    from 0 to 1. When sorted by position, any long range of rows matches the target weights. Each source meets
    its quota to within half a document, and the sample counts of its documents differ by at most one.
    The result depends on the seed, but not on the partitioning.

    Each source has about sqrt(row count) blocks, which bounds every window partition regardless of source skew.
    A document is joined only to its source's cutoff row, so no text is shuffled unless there are
    too many sources to broadcast.

    Null is treated as a separate source, and a null or empty text counts as one token. Rows with the same key
    (possibly null) and text are included or excluded together. An empty input gives an empty result.
    """
    source_hash = F.xxhash64(column(source).cast("string"))
    doc_hash = F.xxhash64(F.lit(target.seed), column(key), text_or_empty(text))
    with briefly_materialized(
        docs.select(source_hash, doc_hash, count_tokens(text)).toDF(
            "source", "draw", "tokens"
        )
    ) as hashes_df:
        block_count = next(filter(is_prime, count(math.isqrt(hashes_df.count()))))
        cutoffs_df = materialize(_find_quota_cutoffs(hashes_df, block_count, target))

    temp_cols = join_key, hash_col, tokens_col, cutoff_col, epoch_col = (
        unused_column_names(docs, "source", "draw", "tokens", "stop", "epoch")
    )
    keyed_df = docs.withColumns(
        {join_key: source_hash, hash_col: doc_hash, tokens_col: count_tokens(text)}
    )
    lookup_df = cutoffs_df.select(
        F.col("source").alias(join_key), F.struct("*").alias(cutoff_col)
    )
    cutoff = F.col(cutoff_col)
    samples_df = join_dimension(keyed_df, lookup_df, join_key, row_id=hash_col)
    samples_df = samples_df.withColumn(
        epoch_col, F.explode(F.sequence(F.lit(0), cutoff["epoch"]))
    )

    block_position = _shuffled_block_position(
        F.pmod(hash_col, F.lit(block_count)),
        F.col(join_key),
        F.col(epoch_col),
        block_count,
        target.seed,
    )
    step = F.col(epoch_col) * block_count + block_position
    last_step = cutoff["epoch"] * block_count + cutoff["turn"]
    in_quota = (step < last_step) | (
        (step == last_step) & (F.col(hash_col) <= cutoff["last_draw"])
    )
    offset_in_block = (
        F.pmod(F.xxhash64(hash_col, epoch_col), F.lit(_FRACTION_STEPS))
        / _FRACTION_STEPS
    )
    total_steps = last_step + cutoff["share"]
    position = (
        step + offset_in_block * F.least(total_steps - step, F.lit(1))
    ) / total_steps
    output_cols = {
        "n_tokens": F.col(tokens_col),
        "weight": cutoff["weight"],
        "epoch": F.col(epoch_col),
        "position": position,
    }
    return samples_df.where(in_quota).withColumns(output_cols).drop(*temp_cols)
