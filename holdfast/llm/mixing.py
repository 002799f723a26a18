"""Mix sources to target weights by entropy balancing (Hainmueller 2012), using only DataFrame functions.

Among all per-document sampling rates that meet each source's target word count, entropy balancing picks those closest
in relative entropy to sampling every document once. The convex dual has one multiplier per source, the exponential
tilt, and gives each document the rate ``exp(tilt * size)``, capped at ``max_repeats``. Newton's method solves for the
tilts, with the gradient and Hessian aggregated on the cluster. The rates are then rounded to integer copy counts.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    exp,
    explode,
    expr,
    floor,
    least,
    lit,
    log,
    log1p,
    pmod,
    regexp_count,
    sqrt,
    struct,
    when,
    xxhash64,
)

from holdfast.errors import HoldfastError
from holdfast.llm.corpus import WORD_PATTERN, deduplicate_by_id, join_results
from holdfast.llm.literals import literal_table
from holdfast.llm.scratch import Store, scratch_tables, materialize
from holdfast.operators.reshape import unique_column_name
from holdfast.runtime import collect_at_most

# Sources are treated as configuration, with one weight each. Exceeding this limit raises an error.
MAX_SOURCES = 100_000
TOLERANCE = 1e-6

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_repeats: int,
) -> dict[Source, float]:
    """Allocate ``total`` by weight, capping each source at ``max_repeats`` passes and redistributing the excess."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise HoldfastError("weights must be finite and not negative")
    targets = dict.fromkeys(sizes, 0.0)
    included = sorted(
        (source for source in sizes if weights.get(source, 0) > 0),
        key=lambda s: sizes[s] / weights[s],
    )
    # Use suffix sums: subtracting a large weight from the total would lose the small ones to floating-point error.
    remaining_weights = [*accumulate(weights[source] for source in reversed(included))][
        ::-1
    ]
    for source, remaining_weight in zip(included, remaining_weights, strict=True):
        targets[source] = float(
            min(total * weights[source] / remaining_weight, max_repeats * sizes[source])
        )
        total = max(total - targets[source], 0.0)
    return targets


@dataclass
class _TiltSolver:
    """Newton solver for one source's tilt. Falls back to bisection when a step leaves the current bracket."""

    target: float
    low: float
    high: float
    tilt: float = 0.0

    def step(self, n_words: float, slope: float) -> bool:
        """Update the tilt from the word count it yields and that count's derivative. Return False once converged."""
        if abs(n_words - self.target) <= max(TOLERANCE * self.target, 0.01):
            return False
        self.low, self.high = (
            (self.tilt, self.high) if n_words < self.target else (self.low, self.tilt)
        )
        newton_tilt = self.tilt + (self.target - n_words) / slope if slope else math.inf
        self.tilt = (
            newton_tilt
            if self.low < newton_tilt < self.high
            else (self.low + self.high) / 2
        )
        return True


def _sampling_rate(max_repeats: int) -> Column:
    return least(exp(col("tilt") * col("size")), lit(float(max_repeats)))


def _join_source_settings(
    df: DataFrame, settings: list[dict], schema: str
) -> DataFrame:
    settings_df = literal_table(df.sparkSession, settings, f"name string, {schema}")
    return df.join(settings_df, col("source").eqNullSafe(col("name"))).drop("name")


def _solve_tilts(
    size_counts: DataFrame,
    sizes: Mapping[Source, int],
    targets: Mapping[Source, float],
    max_repeats: int,
) -> dict[Source, float]:
    """Solve the dual, whose Hessian is diagonal. ``size_counts`` holds document counts by source and size."""
    # At these bounds, even a one-word document has a rate of 0 or max_repeats, respectively.
    min_tilt = -800.0
    max_tilt = math.log(max_repeats) + 1
    initial = {
        s: min_tilt if not t else max_tilt if t >= max_repeats * sizes[s] else 0.0
        for s, t in targets.items()
    }
    solvers = {
        source: _TiltSolver(target, min_tilt, max_tilt, initial[source])
        for source, target in targets.items()
    }
    rate = _sampling_rate(max_repeats)
    n_words = col("count") * col("size") * rate
    is_uncapped = col("tilt") * col("size") <= math.log(max_repeats)
    unsolved = [source for source, tilt in initial.items() if tilt == 0]
    while unsolved:
        joined = _join_source_settings(
            size_counts,
            [{"name": s, "tilt": solvers[s].tilt} for s in unsolved],
            "tilt double",
        )
        sums = (
            joined.groupBy("source")
            .agg(F.sum(n_words), F.sum(when(is_uncapped, n_words * col("size"))))
            .collect()
        )
        unsolved = [
            source
            for source, sampled_words, slope in sums
            if solvers[source].step(sampled_words, slope)
        ]
    # Round for reproducibility, since the last digits depend on summation order.
    return {source: float(f"{solver.tilt:.9g}") for source, solver in solvers.items()}


def _round_rates_to_copies(rates: DataFrame, seed: int, store: Store) -> DataFrame:
    """Add ``copies``: the floor of the rate, plus one for enough documents to make up the fractional parts.

    Documents are rounded up in a seeded order that favours large fractions (Pareto sampling, Rosén 1997), until the
    word count is closest to the target. The cumulative sum is computed in two levels, across bands of that order and
    within each band, so no window partition holds much more than the square root of a source's document count.
    """
    fraction = col("rate") - floor("rate")
    uniform = (pmod(xxhash64("doc_id", lit(seed)), 2**40) + 0.5) / 2**40
    sort_key = log(uniform / (1 - uniform)) - when(
        fraction > 0, log(fraction) - log1p(-fraction)
    ).otherwise(0.0)
    candidates = rates.withColumns(
        {"turn": sort_key, "offered": when(fraction > 0, col("size")).otherwise(0)}
    )
    # The probability density of the sort key is at most 1/4, regardless of the fractions.
    band = floor(col("turn") * sqrt("n_docs") / 4).alias("number")
    candidates = candidates.withColumn("band", struct("source_no", band))

    sums = candidates.groupBy("band").agg(
        F.sum("offered").alias("offered"), expr("sum(floor(rate) * size) AS whole")
    )
    window = Window.partitionBy("band.source_no")
    offset = (
        F.sum("whole").over(window)
        + F.sum("offered").over(window.orderBy("band.number"))
        - col("offered")
    )
    band_offsets = store(sums.select("band", offset.alias("before")))

    running_total = col("before") + F.sum("offered").over(
        Window.partitionBy("band").orderBy("turn", "doc_id")
    )
    round_up = (col("offered") > 0) & (
        running_total - col("offered") / 2 <= col("target")
    )
    return candidates.join(band_offsets, "band").withColumn(
        "copies", (floor("rate") + round_up.cast("int")).cast("int")
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_repeats: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns ``doc_id``, ``size`` (in words), ``source_size``, ``target``, ``taken`` (words sampled), ``source``, the
    sampling ``rate`` and ``copies`` (the rounded rate).

    The mix has ``scale`` times the word count of ``docs``, subject to ``max_repeats``, and each source misses its
    target by at most half its longest document. ``weights`` is a mapping from source to weight, or a callable that
    builds one from the sources sorted by code point, null last. Null is treated as a regular source, and sources
    without a weight are excluded.

    Results are deterministic regardless of partitioning; ties are broken by id. Text that is null or has no words gets
    size and rate 0. Text is never truncated, other columns are ignored, and empty input returns an empty result. Null
    and duplicate ids are handled by ``deduplicate_by_id``.
    """
    if not (0 <= scale < math.inf and max_repeats >= 1):
        raise HoldfastError(
            "the scale must not be negative, and documents must be allowed at least once"
        )
    size = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("bigint")
        .alias("size")
    )
    docs = deduplicate_by_id(
        docs.select("doc_id", "text", col("source").cast("string"))
    )
    with scratch_tables(docs.sparkSession, "mixing") as store:
        doc_sizes = store(docs.select("doc_id", "source", size))
        size_counts = store(doc_sizes.groupBy("source", "size").count())
        totals = size_counts.groupBy("source").agg(
            F.sum("count").alias("n_docs"), expr("sum(count * size) AS words")
        )
        sources = sorted(
            collect_at_most(totals, MAX_SOURCES, "sources"),
            key=lambda s: (s.source is None, s.source),
        )
        sizes = {row.source: row.words for row in sources}
        weights = weights(list(sizes)) if callable(weights) else weights
        targets = capped_targets(
            sizes, weights, scale * sum(sizes.values()), max_repeats
        )
        tilts = _solve_tilts(size_counts, sizes, targets, max_repeats)

        settings = [
            dict(
                name=name,
                source_no=i,
                n_docs=n_docs,
                source_size=n_words,
                target=targets[name],
                tilt=tilts[name],
            )
            for i, (name, n_docs, n_words) in enumerate(sources)
        ]
        joined = _join_source_settings(
            doc_sizes,
            settings,
            "source_no int, n_docs long, source_size long, target double, tilt double",
        )
        rates = joined.withColumn(
            "rate", when(col("size") > 0, _sampling_rate(max_repeats)).otherwise(0.0)
        )
        columns = [
            "doc_id",
            "size",
            "source_size",
            "target",
            "copies * size AS taken",
            "source",
            "rate",
            "copies",
        ]
        return materialize(
            _round_rates_to_copies(rates, seed, store).selectExpr(*columns), "mix"
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_repeats: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Replicate each document, with all its columns, by the copy count from ``plan_mix``."""
    docs, copies_col = deduplicate_by_id(docs), unique_column_name(docs, "copies")
    plan = plan_mix(docs, weights, scale, max_repeats, seed).select("doc_id", "copies")
    repeats = explode(array_repeat(lit(0), copies_col))
    return (
        join_results(docs, plan, copies_col)
        .withColumn(copies_col, repeats)
        .drop(copies_col)
    )
