"""Mix sources to target weights by temperature.

Every source's share of tokens is raised to an exponent between 0 (all equal)
and 1 (as they are).  Bisection finds the largest exponent that reaches a target
entropy, or else the smallest under which no source repeats more than a limit.
Rare sources, which hold a hundredth of all tokens together, do not set the
exponent: one tiny source would otherwise leave the mix as it was.  The limit
holds for each of them on its own.
The weights become budgets of tokens.  A source fills its budget with blocks,
each a new permutation of its documents: whole blocks first, then one that ends
where the budget does.  Blocks are spread over the whole stream, so every
stretch of it has the wanted mix.

The total is chosen so that the largest source is used exactly once.  No
document is left out, and smaller sources repeat.

Defined results: documents without a source are a source of their own; a source
without tokens is used once; rows equal in key and text stand side by side; an
empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logbeacon.llm.frames import free_name, stored, table

MAX_REPEATS = 2.0
RARE_SHARE = 0.01

#: Sources whose sizes differ by less than this factor share one entry of the plan.
_SIZE_STEPS = 256
_BISECTIONS = 40
#: The place in a permutation at which a budget ends is found by bins first.
_BINS = 4096


def weights(tokens: np.ndarray, sources: np.ndarray, exponent: float) -> np.ndarray:
    """Weight of one source of each size; ``sources`` says how many there are of it."""
    powered = (tokens / tokens.max()) ** exponent
    return powered / (powered * sources).sum()


def entropy(tokens: np.ndarray, sources: np.ndarray, exponent: float) -> float:
    """Entropy of the mix as a share of the highest possible."""
    w = weights(tokens, sources, exponent)
    most = np.log(sources.sum())
    return float(-(sources * w * np.log(w)).sum() / most) if most > 0 else 1.0


def find_exponent(
    tokens: np.ndarray,
    sources: np.ndarray,
    target_entropy: float | None = None,
    max_repeats: float = MAX_REPEATS,
    rare_share: float = RARE_SHARE,
) -> float:
    """The exponent that meets the target entropy as far as the repetition limit of all but rare sources allows."""
    by_size = np.argsort(tokens)
    held = np.cumsum((tokens * sources)[by_size])
    smallest = tokens[by_size][np.searchsorted(held, rare_share * held[-1], side="right")]

    def flat_enough(exponent: float) -> bool:
        return target_entropy is not None and entropy(tokens, sources, exponent) >= target_entropy

    def repeats_too_much(exponent: float) -> bool:
        return (smallest / tokens.max()) ** (exponent - 1) > max_repeats

    def bisect(holds) -> float:
        """The largest exponent for which ``holds``, which is true below some point."""
        low, high = 0.0, 1.0
        if holds(high):
            return high
        for _ in range(_BISECTIONS):
            middle = (low + high) / 2
            low, high = (middle, high) if holds(middle) else (low, middle)
        return high

    limit = bisect(repeats_too_much) if repeats_too_much(0.0) else 0.0
    return max(limit, bisect(flat_enough)) if target_entropy is not None else limit


def word_count(text: str) -> Column:
    """Words of a text, as a measure of its tokens."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(
    documents: DataFrame,
    source: str = "source",
    key: str = "doc_id",
    text: str = "text",
    target_entropy: float | None = None,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """The rows of ``documents`` in a stream mixed by temperature, smaller sources repeated."""
    columns = documents.columns
    names = ["origin", "n", "spot", "total", "repeats", "bin", "before", "inside", "upto", "block", "place"]
    origin, n, spot, total, repeats, bin_, before, inside, upto, block, place = (free_name(columns, c) for c in names)
    rows = documents.select(
        *columns,
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias(origin),
        word_count(text).alias(n),
        F.xxhash64(key, text).alias(spot),
    )
    small = stored(rows.select(origin, n, spot), "spots")
    sizes = stored(small.groupBy(origin).agg(F.greatest(F.sum(n), F.lit(1)).alias(total)), "sources")
    step = F.floor(F.log2(total) * _SIZE_STEPS)
    plan = sizes.groupBy(step.alias("step")).agg(F.count("*").alias("sources"), F.avg(total).alias("tokens")).toPandas()
    if plan.empty:
        return documents
    tokens, sources = plan["tokens"].to_numpy(), plan["sources"].to_numpy()
    exponent = find_exponent(tokens, sources, target_entropy, max_repeats)
    wanted = F.pow(F.col(total) / float(tokens.max()), exponent - 1)
    sizes = sizes.withColumn(repeats, F.greatest(F.lit(1.0), F.least(wanted, F.lit(float(max_repeats)))))

    # The last block takes its permutation up to the budget: whole bins, then rows of one bin.
    whole = F.floor(repeats)
    budget = (F.col(repeats) - whole) * F.col(total)
    turn = _turn(F.col(spot), whole)
    binned = small.join(sizes, origin).withColumn(bin_, F.floor(turn * _BINS))
    by_bin = binned.groupBy(origin, bin_).agg(F.sum(n).alias(inside), F.first(budget).alias("budget"))
    so_far = F.sum(inside).over(Window.partitionBy(origin).orderBy(bin_))
    ending = by_bin.withColumn(upto, so_far).where((F.col(upto) > F.col("budget")) & (F.col(upto) - F.col(inside) <= F.col("budget")))
    ending = stored(ending.select(origin, bin_, (F.col(upto) - F.col(inside)).alias(before)), "ends")
    last = binned.join(ending, [origin, bin_])
    running = F.col(before) + F.sum(n).over(Window.partitionBy(origin).orderBy(turn, spot))
    limits = last.select(origin, F.when(running <= budget, turn).alias(upto)).groupBy(origin).agg(F.max(upto).alias(upto))
    starts = ending.select(origin, (F.col(bin_) / _BINS).alias("start"))
    part = F.coalesce(upto, F.col("start") - 1e-12, F.lit(2.0))
    cuts = sizes.join(starts.join(limits, origin, "left"), origin, "left").select(
        origin, repeats, F.when(F.col(repeats) > whole, part).otherwise(-1.0).alias(upto)
    )
    used = rows.join(stored(cuts, "cuts"), origin)
    blocks = F.when(turn <= F.col(upto), whole).otherwise(whole - 1)
    used = used.withColumn(block, F.explode(F.sequence(F.lit(0).cast("long"), blocks)))
    used = used.withColumn(place, (F.col(block) + _turn(F.col(spot), F.col(block))) / F.col(repeats))
    return used.repartitionByRange(F.col(place)).sortWithinPartitions(place).select(*columns)


def _turn(spot: Column, block: Column) -> Column:
    """Where a row comes in the permutation of a block, from 0 to 1."""
    return (F.shiftrightunsigned(F.xxhash64(spot, block.cast("long")), 11) / float(1 << 53)).cast("double")


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in a stream mixed by temperature."""
    return mix_sources(table(spark, data_dir, "documents"))
