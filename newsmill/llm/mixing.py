"""Source mixing with target weights that vary over the course of training.

Training time runs from 0 to 1. A source's schedule, scaled to its target word count, is the rate at
which its words are consumed, and the integral of that rate is its cumulative demand. A document is
scheduled when the demand for its source reaches the document's midpoint. Its position is the total
demand across all sources at that time, i.e. the number of words trained on before it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    element_at,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    sqrt,
    transform,
    try_divide,
    xxhash64,
)

from newsmill.llm.columns import PassthroughColumns, let, text_or_empty, word_count
from newsmill.llm.offsets import assign_offsets
from newsmill.llm.workers import arrow_schema
from newsmill.operators.groups import join_per_key

Source = str | None

# Demand is quadratic between knots, defined by its value, rate and acceleration at the left knot.
_QUADRATIC_SCHEMA = "struct<start: double, rate: double, acceleration: double>"
_DEMAND_SCHEMA = (
    "group string, source_size bigint, target double, "
    f"segments array<struct<own: {_QUADRATIC_SCHEMA}, overall: {_QUADRATIC_SCHEMA}>>"
)


@dataclass(frozen=True)
class Schedule:
    """A piecewise-linear weight schedule defined by ``weights`` at ``times`` from 0 to 1."""

    times: tuple[float, ...]
    weights: tuple[float, ...]

    def __post_init__(self) -> None:
        if (
            len(self.times) != len(self.weights)
            or len(self.times) < 2
            or min(self.weights) < 0
        ):
            raise ValueError(
                "a schedule needs a weight of 0 or more at each of two or more times"
            )
        if self.times[0] != 0 or self.times[-1] != 1 or min(np.diff(self.times)) <= 0:
            raise ValueError("a schedule's times must rise from 0 to 1")

    @classmethod
    def ramp(cls, start_weight: float, end_weight: float) -> Schedule:
        return cls((0, 1), (start_weight, end_weight))

    @property
    def mean(self) -> float:
        return float(np.trapezoid(self.weights, self.times))


Schedules = Mapping[Source, Schedule]
_ZERO_SCHEDULE = Schedule.ramp(0, 0)


def plan_mix(
    documents: DataFrame,
    schedules: Schedules | Callable[[list[Source]], Schedules],
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Plan how often, and at which training positions, each ``doc_id, source, text`` row is used.

    A total of ``budget`` times the corpus word count is allocated to sources in proportion to the
    mean weights of their ``schedules``. Each source is capped at ``max_epochs`` times its own word
    count, and the excess is redistributed. ``schedules`` is either a mapping or a function that
    builds one from the sorted sources. Only per-source totals are collected to the driver, and the
    result is independent of the input partitioning.

    Adds or overwrites ``size`` (word count), ``source_size``, ``target`` (per source) and
    ``positions`` (one per use). Each source's sampled word count is within half a document of its
    target. A null source is treated as a regular source. Sources without a schedule and null or
    blank texts are never sampled. Duplicate rows and rows with a null id are included.
    """
    passthrough = PassthroughColumns(documents)
    with_offsets, source_totals = assign_offsets(
        passthrough.beside(
            group=col("source").cast("string"),
            size=word_count(text_or_empty()),
            rank=xxhash64(lit(seed), "doc_id", "text"),
        )
    )
    sizes = dict(
        sorted(source_totals.collect(), key=lambda row: (row.group is None, row.group))
    )
    configured = schedules(list(sizes)) if callable(schedules) else schedules
    source_schedules = {
        source: configured.get(source, _ZERO_SCHEDULE) for source in sizes
    }
    targets = allocate_budget(
        budget * sum(sizes.values()),
        {source: schedule.mean for source, schedule in source_schedules.items()},
        {source: max_epochs * size for source, size in sizes.items()},
    )
    demand = documents.sparkSession.createDataFrame(
        _cumulative_demand(source_schedules, sizes, targets)
    )

    midpoints = transform(
        sequence(lit(0), lit(max_epochs)),
        lambda epoch: epoch * col("source_size") + col("offset") + col("size") / 2,
    )
    scheduled = F.filter(
        midpoints, lambda mid: (mid <= col("target")) & (col("size") > 0)
    )
    plan = join_per_key(with_offsets, demand, ["group"]).withColumn(
        "positions", transform(scheduled, _training_position)
    )
    return passthrough.restore(plan, "size", "source_size", "target", "positions")


def training_order(plan: DataFrame, keep_unused: bool = False) -> DataFrame:
    """Explode a :func:`plan_mix` result into one row per use, range-sorted by ``position``.

    Each row also gets its ``epoch``. With ``keep_unused``, unsampled documents are listed last,
    with a null ``epoch`` and ``position``.
    """
    explode = posexplode_outer if keep_unused else posexplode
    added_columns = "epoch", "position"
    exploded = plan.drop(*added_columns).select(
        "*", explode("positions").alias(*added_columns)
    )
    return exploded.drop("positions").orderBy(
        asc_nulls_last("position"), "source", "doc_id"
    )


def allocate_budget(
    total: float, weights: Mapping[Source, float], limits: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate ``total`` by weight, redistributing any amount above a source's limit."""
    allocations = dict.fromkeys(weights, 0.0)
    remaining_weight = sum(weights.values())
    for source in sorted(
        filter(weights.get, weights), key=lambda s: limits[s] / weights[s]
    ):
        allocations[source] = float(
            min(limits[source], total * weights[source] / remaining_weight)
        )
        total -= allocations[source]
        remaining_weight -= weights[source]
    return allocations


def _cumulative_demand(
    schedules: Schedules, sizes: Mapping[Source, int], targets: Mapping[Source, float]
) -> pa.Table:
    """Compute per-source and overall cumulative demand between the knots of all schedules."""
    knots = np.unique(
        [time for schedule in schedules.values() for time in schedule.times]
    )

    def compute_coefficients(source: Source) -> np.ndarray:
        schedule = schedules[source]
        durations = np.diff(knots)
        scale = targets[source] / (schedule.mean or 1)
        rates = scale * np.interp(knots, schedule.times, schedule.weights)
        starts = np.append(0, np.cumsum(durations * (rates[:-1] + rates[1:]) / 2))
        return np.column_stack([starts[:-1], rates[:-1], np.diff(rates) / durations])

    per_source = [compute_coefficients(source) for source in sizes]
    overall = sum(per_source)
    segments = [
        list(zip(map(tuple, coeffs), map(tuple, overall))) for coeffs in per_source
    ]
    columns = [
        list(sizes),
        list(sizes.values()),
        [targets[source] for source in sizes],
        segments,
    ]
    return pa.table(columns, schema=arrow_schema(_DEMAND_SCHEMA))


def _training_position(words: Column) -> Column:
    """Return the overall demand at the time the demand for the row's source reaches ``words``."""

    def solve_position(segment: Column) -> Column:
        source = segment["own"]
        overall = segment["overall"]
        remaining = words - source["start"]
        final_rate = sqrt(
            F.abs(source["rate"] ** 2 + 2 * source["acceleration"] * remaining)
        )
        dt = coalesce(try_divide(2 * remaining, source["rate"] + final_rate), lit(0.0))
        return overall["start"] + dt * (
            overall["rate"] + dt * overall["acceleration"] / 2
        )

    started_segments = F.filter(
        "segments", lambda segment: segment["own"]["start"] < words
    )
    return let(element_at(started_segments, -1), solve_position)
