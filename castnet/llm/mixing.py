"""Mix sources to target weights by entropy balancing, using only DataFrame operations.

Each document gets a sampling rate, its expected number of copies. Among all rates up to
`max_copies` that meet every source's target word count, those that minimise relative entropy to
the original corpus have the form `min(max_copies, exp(tilt * size))` (Hainmueller, 2012). The
per-source tilt parameters minimise the convex dual of that problem and are found by Newton's
method.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from castnet.functions.literals import case_when, quote
from castnet.llm.blocks import expand_repeats
from castnet.llm.documents import DOC_ID, join_decisions
from castnet.operators.ordered import number_rows
from castnet.operators.reduce import summarize
from castnet.operators.skew import Salting
from castnet.sources.scratch import stage

Weights = Mapping[str | None, float] | Sequence[float]

# Documents from one source with sizes within 4.4% form a stratum and share a sampling rate. This
# limits each source to about a thousand strata, regardless of its document count.
STRATA_PER_OCTAVE = 16
STEPS_PER_CHECK = 6
MAX_STEPS = 240
# At this tilt the sampling rate is effectively zero, even for a one-word document.
MIN_TILT = -60.0

_ROW_KEY = f"struct({DOC_ID}, string(source) AS source, xxhash64(string(text)) AS text_hash) AS row_key"
_WORD_COUNT = r"bigint(coalesce(regexp_count(string(text), '[^\\x20\\x09-\\x0D]+'), 0))"
# Null-safe join key that also sorts the null source last.
_SOURCE = "struct(row_key.source IS NULL AS is_null, row_key.source AS name) AS source"

# Error diffusion: each stratum's rounding error is carried over to the strata of shorter
# documents.
_ROUNDED_STRATA = """aggregate(
    sort_array(collect_list(struct(stratum, docs, words, rate)), false),
    struct(0D AS owed, cast(array() AS array<struct<stratum: int, docs: bigint, rate: double,
                                                    quota: bigint>>) AS done),
    (sofar, s) -> transform(
        array(least(ceil(s.rate) * s.docs, greatest(floor(s.rate) * s.docs,
              floor((s.rate + sofar.owed / greatest(s.words, 1)) * s.docs + 0.5)))),
        quota -> struct(
            sofar.owed + s.words * (s.rate - quota / s.docs) AS owed,
            array_append(sofar.done, struct(s.stratum, s.docs, s.rate, quota)) AS done))[0]).done"""


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the sampling plan as `(doc_id, source, size, source_size, target, rate, copies)`.

    `docs` must have a `source` column. Sizes are word counts. `weights` is either a mapping from
    source to weight, defaulting to 0, or a list assigned round-robin to the sorted sources. Null
    counts as a separate source and sorts last. `budget` times the total word count is allocated
    to sources by weight. Each target is capped at `max_copies` times the source size, and any
    excess is redistributed to the other sources up to their caps.

    `copies` is the rate rounded up or down, so a source misses its target by at most roughly the
    size of its longest document. Which documents get the extra copy depends only on their content
    and `seed`. Documents with no words are kept once, and duplicate rows get the same copy count.
    """
    return expand_repeats(_build_plan(docs, weights, budget, max_copies, seed)).select(
        "row_key.doc_id",
        "row_key.source",
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Resample `docs` using the copy counts from `plan_mixture`, preserving all columns."""
    plan = _build_plan(docs, weights, budget, max_copies, seed).filter("copies > 0")
    selected = join_decisions(docs, plan.select("row_key", "copies"), _ROW_KEY)
    return selected.selectExpr("row", "explode(sequence(1, copies))").select("row.*")


def _build_plan(
    docs: DataFrame, weights: Weights, budget: float, cap: int, seed: int
) -> DataFrame:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget < 0
        or cap < 1
        or cap != int(cap)
    ):
        raise ValueError(
            "Weights and budget cannot be negative; max_copies is a positive integer"
        )
    doc_sizes = docs.selectExpr(_ROW_KEY, f"{_WORD_COUNT} AS size")
    distinct_docs = stage(
        summarize(doc_sizes, ["row_key", "size"], repeats="count(*)").selectExpr(
            "*",
            _SOURCE,
            f"int({STRATA_PER_OCTAVE} * log2(size * repeats + 1)) AS stratum",
        )
    )
    keys = ["source", "stratum"]
    strata = stage(
        summarize(distinct_docs, keys, docs="count(*)", words="sum(size * repeats)")
    )
    sources = _assign_weights(
        summarize(strata, ["source"], source_size="sum(words)"), weights
    )
    rates = _solve_sampling_rates(
        strata.join(_allocate_targets(stage(sources), budget, cap), "source"), cap
    )
    quotas = summarize(
        rates, ["source", "source_size", "target"], strata=_ROUNDED_STRATA
    )
    quotas = quotas.selectExpr("source", "source_size", "target", "inline(strata)")

    with_sort_key = distinct_docs.withColumn("lot", expr(f"xxhash64({seed}, row_key)"))
    numbered = number_rows(with_sort_key, keys, ["lot", "row_key"])
    plan = Salting.measure(distinct_docs, keys).join(numbered, quotas, keys)
    return plan.withColumn(
        "copies", expr("int(quota div docs) + int(number <= quota % docs)")
    )


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = {
            (
                "source.is_null" if name is None else f"source.name = {quote(name)}"
            ): f"{weight}D"
            for name, weight in weights.items()
        }
        return sources.withColumn("weight", expr(case_when(cases, "0D")))
    literals = ", ".join(f"{weight}D" for weight in weights)
    return number_rows(sources, [], ["source"]).selectExpr(
        "source",
        "source_size",
        f"array({literals})[int((number - 1) % {len(weights)})] AS weight",
    )


def _allocate_targets(sources: DataFrame, budget: float, cap: int) -> DataFrame:
    """Allocate targets by raising the words per unit weight until no more sources hit their cap."""
    scale = 0.0
    while True:
        below_cap = f"weight * {scale!r}D < {cap} * source_size"
        remaining = f"{budget}D * sum(source_size) - sum(if({below_cap}, 0, {cap} * source_size))"
        [next_scale] = sources.selectExpr(
            f"try_divide({remaining}, sum(if({below_cap}, weight, 0)))"
        ).first()
        if next_scale is None or next_scale <= scale:
            target = f"least(weight * {scale!r}D, {cap} * source_size) AS target"
            return sources.selectExpr("source", "source_size", target)
        scale = next_scale


def _solve_sampling_rates(strata: DataFrame, cap: int) -> DataFrame:
    """Add each stratum's sampling `rate`, solving for all sources at once.

    The gradient of the dual is the sampled word count minus the target. The cap makes it
    non-smooth, so the solver falls back to bisection when a Newton step leaves the interval that
    brackets the root.
    """
    log_cap = math.log(cap)
    state = strata.selectExpr(
        "*",
        f"CASE target WHEN 0 THEN {MIN_TILT}D WHEN {cap} * source_size THEN {log_cap + 1!r}D "
        "ELSE 0D END AS tilt",
        f"{MIN_TILT}D AS low",
        f"{log_cap!r}D AS high",
    )
    exponent = "tilt * words / docs"
    converged = "abs(gradient) <= 1e-3 + 1e-9 * target"
    newton = "tilt - try_divide(gradient, curvature)"
    for step in range(1, MAX_STEPS + 1):
        rates = state.selectExpr(
            "*", f"if({exponent} < {log_cap!r}D, exp({exponent}), {cap}) AS rate"
        )
        with_derivatives = rates.selectExpr(
            "*",
            "sum(words * rate) OVER (PARTITION BY source) - target AS gradient",
            f"sum(if({exponent} <= {log_cap!r}D, rate * words * words / docs, 0)) "
            "OVER (PARTITION BY source) AS curvature",
        )
        if step % STEPS_PER_CHECK == 0:
            with_derivatives = stage(with_derivatives)
            if with_derivatives.filter(f"NOT {converged}").isEmpty():
                return with_derivatives
        bracketed = with_derivatives.selectExpr(
            "* EXCEPT (low, high)",
            "if(gradient < 0, tilt, low) AS low",
            "if(gradient > 0, tilt, high) AS high",
        )
        state = bracketed.selectExpr(
            "* EXCEPT (tilt, rate, gradient, curvature)",
            f"CASE WHEN {converged} THEN tilt WHEN {newton} > low AND {newton} < high THEN {newton} "
            "ELSE (low + high) / 2 END AS tilt",
        )
    raise ArithmeticError(f"The rates did not settle in {MAX_STEPS} steps")
