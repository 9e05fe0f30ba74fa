import random
import re
from collections import Counter

import pytest

from newsmill.llm.line_frequency import evaluate_quality, remove_frequent_lines
from newsmill.llm.queries import document_quality
from newsmill.llm.text_rules import TEXT_METRICS, compute_text_metrics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    with_conflicting_columns,
    tokenize,
)
from tests.support import to_multiset


def compute_expected_quality(doc_id, text):
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    repeated_word_count = len(
        {start + offset for start in repeat_starts for offset in range(8)}
    )
    symbol_count, is_repetitive = sum(
        map((text or "").count, "#*$%&|<>")
    ), 100 * repeated_word_count > 30 * len(words)
    metrics = (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
    )
    return doc_id, *metrics, is_repetitive or len(words) < 20


def test_edge_case_text_metrics_match_brute_force(spark):
    rng = random.Random(5)
    fragments = ["a ", "a ", "a ", "b\n", "#|\t", "\n", "é\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(200)]
    long_text = generate_random_text(rng, 200_000)
    rows = list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                "a " * 8,
                "a " * 9,
                long_text,
                long_text + " " + long_text[:900],
            ]
        )
    )
    metrics_df = compute_text_metrics(documents(spark, rows))
    assert to_multiset(metrics_df, "doc_id", *TEXT_METRICS, "base_failed") == {
        compute_expected_quality(*r): 1 for r in rows
    }


def test_removes_frequent_lines_per_host_and_rejects_depleted_documents(spark):
    rng = random.Random(6)
    boilerplate = generate_random_text(rng, 30)
    duplicate_text = generate_random_text(rng, 40)
    bodies = [generate_random_text(rng, 40) for _ in range(8)]
    rows = [
        (n, f"{body}\n\nPage {n * 7} -- {boilerplate}\n---", None)
        for n, body in enumerate(bodies)
    ]
    rows += [
        (10, f"Too little\nPAGE 1: {boilerplate.upper()}!", None),
        (None, *rows[0][1:]),
        rows[1],
    ]
    rows += [
        (11, f"Page 1 {boilerplate}", "elsewhere"),
        (12, None, None),
        (13, "", None),
    ]
    rows += [(20 + n, duplicate_text, None) for n in range(9)]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "host", "line", "content", "numbers", "kept"
    )
    stripped_rows = [*enumerate(bodies), (1, bodies[1]), (None, bodies[0])]
    expected = Counter((n, f"{body}\n\n---", 1, True) for n, body in stripped_rows)
    expected += Counter(
        [(10, "Too little", 1, False), (11, f"Page 1 {boilerplate}", 0, True)]
    )
    expected += Counter([(12, None, 0, False), (13, "", 0, False)])
    expected += Counter((20 + n, duplicate_text, 0, True) for n in range(9))
    assert (
        to_multiset(
            evaluate_quality(docs_df), "doc_id", "text", "removed_lines", "kept"
        )
        == expected
    )


def test_removes_long_repeated_lines_from_large_host_despite_low_frequency(spark):
    rng = random.Random(7)
    footer = generate_random_text(rng, 25)
    quote = generate_random_text(rng, 25)
    bodies = [generate_random_text(rng, 80 if n == 3 else 30) for n in range(4000)]
    trailing_lines = [footer] * 5 + [quote] * 5 + ["Yes."] * 40 + ["Menu"] * 41
    texts = [
        "\n".join([body, *trailing_lines[n : n + 1]]) for n, body in enumerate(bodies)
    ]
    rows = [(-1, f"Too little\n{footer}"), *enumerate(texts)]
    stripped_ids = {0, 1, 2, 4, *range(50, 91)}
    expected = Counter([(-1, "Too little", False)])
    expected += Counter(
        (n, bodies[n] if n in stripped_ids else texts[n], True) for n in range(4000)
    )
    assert (
        to_multiset(evaluate_quality(documents(spark, rows)), "doc_id", "text", "kept")
        == expected
    )


@pytest.mark.parametrize("others", [10, 3000])
def test_keeps_one_near_duplicate_and_removes_its_footer(spark, others):
    rng = random.Random(8)
    article = "\n".join(generate_random_text(rng, 20) for _ in range(4))
    footer = generate_random_text(rng, 8)
    rows = [(n, f"{article}\n{n}\n{footer}") for n in range(12)]
    rows += [
        (100 + n, f"{generate_random_text(rng, 100)}\n{footer}") for n in range(others)
    ]
    retained_rows = evaluate_quality(documents(spark, rows)).where("kept").collect()
    (representative,) = (row for row in retained_rows if row.doc_id < 100)
    assert representative.text == f"{article}\n{representative.doc_id}"
    assert [row.removed_lines for row in retained_rows] == [1] * (others + 1)


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        evaluate_quality(empty_df).count()
        == remove_frequent_lines(empty_df).count()
        == 0
    )


def test_evaluates_corpus_quality_once_without_python_udfs(spark, corpus_folder):
    quality_df = document_quality(spark, corpus_folder)
    docs_df = spark.read.parquet(f"{corpus_folder}/documents.parquet").select(
        "doc_id", "text"
    )
    expected = {compute_expected_quality(*row): 1 for row in docs_df.collect()}
    assert to_multiset(quality_df, "doc_id", *TEXT_METRICS, "base_failed") == expected
    assert (
        quality_df.where("removed_lines > 0").count()
        > quality_df.where("depleted").count()
    )
    plan = quality_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas", plan) and plan.count("Generate") == 1
