"""Cluster multilingual headlines into news events.

1. Untranslated headlines are glossed into English, and each is reduced to its set of terms. A
   distinct term set on a given day is a *variant*.
2. Near-duplicate headlines, close in time and differing by at most one term, form one *story*.
   Later steps count each story once, regardless of how many duplicates it has.
3. A story's *anchor* is the term that most exceeds its baseline rate in the surrounding days. Its
   *partner* is the term that most exceeds its baseline rate among stories with that anchor.
4. Stories with the same term pair are sessionized by day, and each session is one event. Every
   other story is a singleton event.

There are no pairwise headline comparisons; each step is linear in the number of words. Variants
have numeric IDs, and their terms are packed into one string for a shuffle and unpacked after it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    date_trunc,
    explode,
    expr,
    isnotnull,
    lit,
    log,
    monotonically_increasing_id,
    sequence,
    size,
    to_date,
    unix_date,
    unix_seconds,
    when,
)

from newsmill.functions.evaluation import evaluate_once
from newsmill.functions.text import digest
from newsmill.models.glossary import with_english_gloss
from newsmill.operators.graphs import with_component
from newsmill.operators.groups import join_per_key, with_group_aggregates
from newsmill.operators.spans import assign_session_ids, with_session_min
from newsmill.operators.terms import StopWords
from newsmill.storage.scratch import (
    materialize,
    materialize_lookup,
    materialize_with_metrics,
)

_WINDOW_RADIUS_DAYS = 2
_MAX_GAP = timedelta(days=_WINDOW_RADIUS_DAYS)

# Variants are matched within periods of this many days, so recurring phrases do not cause skew.
_PERIOD_DAYS = 32

# Minimum number of shared terms needed to link two variants, unless their term sets are equal.
_MIN_SHARED_TERMS = 3

# Burst thresholds: story count, and log-likelihood ratio against the term's baseline rate.
_MIN_STORIES, _MIN_SURPRISE = 3, 6.0


def cluster_events(
    cleaned: DataFrame, stop_words: StopWords, glossary: DataFrame
) -> DataFrame:
    """Assign each article an ``event_id`` and an ``event_size``, the event's article count.

    ``event_terms`` is the term pair shared by an event's stories; null for a standalone story.
    """
    article_cols = ("article_id", "language", "published_ts", "clean_headline")
    terms = expr(
        "if(size(terms) > 0, array_sort(array_distinct(terms)), array(clean_headline))"
    )
    articles = materialize(
        stop_words.with_terms(with_english_gloss(cleaned, glossary), "gloss").select(
            *article_cols,
            terms.alias("terms"),
            date_trunc("day", "published_ts").alias("day"),
        )
    )
    variant_counts = _unpack_terms(
        _pack_terms(articles).groupBy("day", "text", "size").count()
    )
    variants = _with_story(
        materialize(variant_counts.withColumn("id", monotonically_increasing_id()))
    )
    bursting = materialize(_bursting_stories(variants))
    events = with_session_min(bursting, ["event_terms"], "day", _MAX_GAP, "story")

    # The event ID is the event's minimum variant hash. Standalone articles need no lookup row.
    variant_hash = digest(concat_ws(" ", unix_seconds("day"), "terms")).alias("wording")
    clustered = materialize(
        variants.select(variant_hash, "story", "count", "is_linked")
        .join(events.select("story", "least", "event_terms"), "story", "left")
        .filter("count > 1 OR is_linked OR event_terms IS NOT NULL")
        .selectExpr(
            "wording", "count", "coalesce(least, story) AS event", "event_terms"
        )
    )
    event_stats = with_group_aggregates(
        clustered, ["event"], name=F.min("wording"), size=F.sum("count")
    )
    event_lookup = event_stats.select("wording", "name", "event_terms", "size")
    return (
        articles.select(*article_cols, variant_hash)
        .join(event_lookup, "wording", "left")
        .selectExpr(
            *article_cols,
            "lower(hex(coalesce(name, wording))) AS event_id",
            "event_terms",
            "coalesce(size, 1) AS event_size",
        )
    )


def _pack_terms(df: DataFrame) -> DataFrame:
    """Replace the ``terms`` array with a ``text`` string and a term count to reduce shuffle size."""
    packed = {"text": array_join("terms", " "), "size": size("terms")}
    return df.withColumns(packed).drop("terms")


def _unpack_terms(df: DataFrame) -> DataFrame:
    # The split limit preserves a stop-word-only headline as a single term.
    return df.withColumn("terms", evaluate_once(expr("split(text, ' ', size)"))).drop(
        "text", "size"
    )


def _with_story(variants: DataFrame) -> DataFrame:
    """Add ``story``: the minimum ``id`` in each connected component of near-duplicate variants.

    Also add the story's ``first_day``, and ``is_linked`` to flag variants linked to another.
    """
    edges = materialize(_link_by_signature(variants))
    vertices = edges.select("id", "day").distinct()
    components = materialize(
        with_component(vertices, "id", edges.select("id", "least"), "story")
    )
    with_first_day = with_group_aggregates(
        components, ["story"], first_day=F.min("day")
    )
    # Unlike a join, this leaves the variants partitioned by day, so daily term counts can later be
    # partially aggregated before the shuffle.
    merged = (
        _pack_terms(variants)
        .unionByName(with_first_day, allowMissingColumns=True)
        .repartitionByRange("day", "id")
        .groupBy("day", "id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("text", "size", "count", "story", "first_day")
            )
        )
    )
    story_cols = {
        "is_linked": isnotnull("story"),
        "story": coalesce("story", "id"),
        "first_day": coalesce("first_day", "day"),
    }
    return materialize(_unpack_terms(merged.withColumns(story_cols)))


def _link_by_signature(variants: DataFrame) -> DataFrame:
    """Sessionize by signature; link each ``id`` and ``day`` to its session's minimum ID, ``least``."""
    signature_cols = ["bucket", "high", "low"]
    candidates = (
        _signatures(variants)
        .withColumn("holders", count("*").over(Window.partitionBy(*signature_cols)))
        .filter("holders > 1")
        .withColumns({"span_start": col("day"), "span_end": col("day")})
    )
    session_window = Window.partitionBy(*signature_cols, "run")
    return (
        assign_session_ids(candidates, signature_cols, _MAX_GAP)
        .withColumns(
            {
                "least": F.min("id").over(session_window),
                "holders": count("*").over(session_window),
            }
        )
        .filter("holders > 1")
        .select("id", "day", "least")
        .distinct()
    )


def _signatures(variants: DataFrame) -> DataFrame:
    """Hash each variant's term set and its leave-one-out subsets into ``high`` and ``low`` halves.

    Sets that differ by one term have the same hash once the differing term is omitted. They also
    share a ``bucket``, derived from the period and the first two remaining terms. Omitting a later
    term does not change the bucket, so a variant is shuffled to at most three buckets per period,
    and its other signatures are generated after the shuffle.
    """
    term_hashes = {"high": "xxhash64(0, term)", "low": "xxhash64(1, term)"}
    set_hashes = (
        f"aggregate(terms, 0L, (all, term) -> all ^ {h}) AS {n}"
        for n, h in term_hashes.items()
    )
    leave_one_out = [
        f"{n} ^ if(term IS NULL, 0L, {h}) AS {n}" for n, h in term_hashes.items()
    ]
    can_omit = f"size(terms) > {_MIN_SHARED_TERMS}"
    # The last days of a period also belong to the next, so no link is lost at the boundary.
    periods = (
        f"floor((unix_date(date(day)) + {n}) / {_PERIOD_DAYS})"
        for n in (0, _WINDOW_RADIUS_DAYS)
    )
    bucketed = (
        variants.selectExpr("*", f"inline(array(struct({', '.join(set_hashes)})))")
        .selectExpr(
            "*", f"explode(array_distinct(array({', '.join(periods)}))) AS period"
        )
        .selectExpr(
            "*",
            f"explode(array_append(slice(terms, 1, if({can_omit}, 2, 0)), NULL)) AS term",
        )
        .selectExpr(
            "id",
            "day",
            "hash(period, slice(coalesce(array_remove(terms, term), terms), 1, 2)) AS bucket",
            f"if({can_omit} AND term IS NULL, slice(terms, 3, size(terms)), NULL) AS terms",
            *leave_one_out,
        )
    )
    return (
        _unpack_terms(_pack_terms(bucketed).repartition("bucket"))
        .selectExpr(
            "*", "explode(array_append(coalesce(terms, array()), NULL)) AS term"
        )
        .selectExpr("id", "day", "bucket", *leave_one_out)
    )


def _bursting_stories(variants: DataFrame) -> DataFrame:
    """Return the first ``day`` and ``event_terms`` of each story with anchor and partner terms."""

    def explode_terms(df: DataFrame) -> DataFrame:
        return df.withColumn("term", explode("terms")).drop("terms")

    # Only multi-variant stories can repeat a term, so deduplicate those to one row per term.
    story_cols = ("story", "first_day AS day", "terms")
    linked_terms = materialize(
        explode_terms(variants.filter("is_linked").selectExpr(*story_cols)).distinct()
    )
    unlinked = variants.filter("NOT is_linked").selectExpr(*story_cols)
    stories = unlinked.union(linked_terms.select("story", "day", array("term")))

    story_terms = explode_terms(stories)
    daily_counts, metrics = materialize_with_metrics(
        story_terms.groupBy("term", "day").count(), uses=F.sum("count")
    )
    rate = F.sum("count") / (metrics["uses"] or 1)
    baseline_rates = materialize_lookup(
        daily_counts.groupBy("term").agg(rate.alias("rate"))
    )
    anchors = _top_burst_term(story_terms, daily_counts, baseline_rates, []).selectExpr(
        "story", "term AS anchor"
    )
    anchored = _unpack_terms(_pack_terms(stories).join(anchors, "story"))
    partner_candidates = materialize(explode_terms(anchored).filter("term != anchor"))
    cooccurrences = partner_candidates.groupBy("anchor", "term", "day").count()
    return _top_burst_term(
        partner_candidates, cooccurrences, baseline_rates, ["anchor"]
    ).selectExpr(
        "story",
        "day",
        "concat(least(anchor, term), ' ', greatest(anchor, term)) AS event_terms",
    )


def _top_burst_term(
    story_terms: DataFrame,
    daily_counts: DataFrame,
    baseline_rates: DataFrame,
    group_keys: Sequence[str],
) -> DataFrame:
    """Return each story's top burst term, scored within its time window and ``group_keys``.

    ``daily_counts`` holds the ``count`` of ``story_terms`` per ``group_keys``, term and day.
    """
    by_day = Window.partitionBy(*group_keys, "term").orderBy(unix_date(to_date("day")))
    observed = F.sum("count").over(
        by_day.rangeBetween(-_WINDOW_RADIUS_DAYS, _WINDOW_RADIUS_DAYS)
    )
    # Explode each daily total over its window for a rolling sum. Days are few, so this stays small.
    window_days = sequence(col("day") - lit(_MAX_GAP), col("day") + lit(_MAX_GAP))
    volume = (
        story_terms.groupBy(*group_keys, "day")
        .count()
        .withColumn("day", explode(window_days))
        .groupBy(*group_keys, "day")
        .agg(F.sum("count").alias("volume"))
    )
    frequent = daily_counts.withColumn("found", observed).filter(
        col("found") >= _MIN_STORIES
    )
    bursts = (
        join_per_key(
            frequent.join(baseline_rates, "term"), volume, [*group_keys, "day"]
        )
        .withColumn(
            "surprise",
            _poisson_log_likelihood_ratio(col("found"), expr("rate * volume")),
        )
        .select(*group_keys, "term", "day", "surprise")
        .filter(col("surprise") >= _MIN_SURPRISE)
    )
    return (
        join_per_key(
            story_terms, materialize_lookup(bursts), [*group_keys, "term", "day"]
        )
        .groupBy("story", "day", *group_keys)
        .agg(expr("max(struct(surprise, term)).term AS term"))
    )


def _poisson_log_likelihood_ratio(observed: Column, expected: Column) -> Column:
    """Return the Poisson log-likelihood ratio if ``observed`` exceeds ``expected``, otherwise 0."""
    ratio = observed * log(observed / expected) - observed + expected
    return when(observed > expected, ratio).otherwise(0.0)
