import random
from collections import Counter

import numpy as np
import pytest

from newsmill.llm.mixing import Schedule, plan_mix, allocate_budget, training_order
from newsmill.llm.queries import curriculum_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    with_conflicting_columns,
    tokenize,
)

CONSTANT_SCHEDULE = Schedule.ramp(1, 1)


def test_redistributes_excess_budget_until_within_caps():
    allocations = allocate_budget(
        100, dict(a=5, b=2, c=1, d=0), dict(a=10, b=50, c=900, d=9)
    )
    assert allocations == dict(a=10, b=50, c=40, d=0)


@pytest.mark.parametrize(
    "knots", [((0, 1), (1,)), ((0, 0.5), (1, 1)), ((0, 1), (1, -1))]
)
def test_rejects_malformed_schedule(knots):
    with pytest.raises(ValueError):
        Schedule(*knots)


def test_training_order_follows_schedules_regardless_of_partitioning(spark):
    docs_df = documents(spark, [(n, "w " * 10, "abc"[n % 3]) for n in range(900)])
    paused_schedule = Schedule((0, 0.25, 0.5, 0.75, 1), (4, 0, 0, 0, 4))
    schedules = {
        "a": Schedule.ramp(2, 0),
        "b": Schedule.ramp(0, 2),
        "c": paused_schedule,
    }
    mix_rows = training_order(plan_mix(docs_df, schedules)).collect()
    assert sorted(row.doc_id for row in mix_rows) == list(range(900))
    assert np.allclose(
        [row.position for row in mix_rows], 10 * np.arange(900) + 5, atol=15
    )
    assert Counter(row.source for row in mix_rows[:450]) == {
        "a": 225,
        "b": 75,
        "c": 150,
    }
    assert {row.source for row in mix_rows[305:595]} == {"a", "b"}
    assert (
        training_order(plan_mix(docs_df.repartition(5), schedules)).collect()
        == mix_rows
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = generate_random_text(random.Random(1), 50_000)
    rows = [
        *((n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)),
        (None, long_text, "a"),
    ]
    rows += [(9, "same row", "a")] * 3 + [(10, "no schedule", "b")]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "group", "rank", "offset", "size", "count"
    )
    plan_rows = plan_mix(
        docs_df, {None: CONSTANT_SCHEDULE, "a": CONSTANT_SCHEDULE}, budget=9
    ).collect()
    assert len(plan_rows) == len(rows)
    for row in plan_rows:
        assert (row.size, row.group, row["a.b"]) == (
            len(tokenize(row.text)),
            "decoy",
            "decoy",
        )
        assert len(row.positions) == (2 if row.size and row.source != "b" else 0)
    assert training_order(plan_mix(documents(spark, []), {})).count() == 0


def test_each_corpus_source_is_within_tolerance_of_target(spark, corpus_folder):
    mix_pdf = curriculum_mix(spark, corpus_folder).toPandas()
    assert mix_pdf.doc_id.is_unique and (mix_pdf.taken <= 2 * mix_pdf["size"]).all()
    source_stats = mix_pdf.groupby("source").agg(
        words=("size", "sum"),
        longest=("size", "max"),
        taken=("taken", "sum"),
        aim=("target", "max"),
    )
    assert source_stats.aim.sum() == pytest.approx(1.5 * source_stats.words.sum())
    assert (
        (source_stats.taken - source_stats.aim).abs() <= source_stats.longest / 2
    ).all()
    weights = np.resize([5, 2, 1], len(source_stats))
    budget_per_weight = (source_stats.aim / weights).max()
    assert np.allclose(
        source_stats.aim,
        np.minimum(2 * source_stats.words, budget_per_weight * weights),
    )
