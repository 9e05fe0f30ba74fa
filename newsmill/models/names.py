"""Named entity recognition for people, organizations and places in titles of any language.

Training uses distant supervision from a gazetteer, so no manual annotation is needed. There are
two models:

* The *detector* classifies whether a word is part of a name. It uses orthographic features of the
  word and its neighbours, plus the word's usual case in the corpus, but not the word itself. It
  therefore cannot memorise the gazetteer, and generalises to unlisted names.
* The *tagger* predicts entity boundaries and types for the detected words. It uses lexical
  features, so it learns first names, surnames and company suffixes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_repeat,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    first,
    flatten,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    nullif,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from newsmill.functions.evaluation import evaluate_once
from newsmill.functions.text import digest
from newsmill.models.bayes import NaiveBayes
from newsmill.operators.gazetteer import Gazetteer
from newsmill.operators.groups import join_per_key, with_group_aggregates
from newsmill.storage.scratch import materialize, materialize_with_metrics

ENTITY_TYPES = ("person", "organization", "place")

# Also split at boundaries between Latin and other scripts, e.g. a name in Chinese or Thai text.
# Unicode script lookups are slow, so plain ASCII is tested first.
_WORD_PATTERN = (
    r"[a-zA-Z\p{IsLatin}\p{N}][a-z\p{IsLatin}\p{N}\p{M}]*+|[\p{L}\p{M}&&\P{IsLatin}]++"
)
_NON_LATIN_PATTERN = r"[\P{ASCII}&&\p{L}&&\P{IsLatin}]"

# The detector's full feature set. All features have low cardinality.
_ORTHOGRAPHIC_FEATURES = (
    "shape",
    "shape_before",
    "shape_after",
    "title_style",
    "is_foreign",
)
_CONTEXT_FEATURES = (*_ORTHOGRAPHIC_FEATURES, "usual_case")
_PRIOR_WORDS = 20


@dataclass(frozen=True)
class NamedEntityModel:
    """An NER model comprising each word's usual case, the detector's contexts and the tagger."""

    word_cases: DataFrame
    name_contexts: DataFrame
    tagger: NaiveBayes

    @classmethod
    def train(cls, articles: DataFrame, entity_names: DataFrame) -> NamedEntityModel:
        """Train on mentions of known entities and news outlets in the titles."""
        return cls._train(articles, entity_names)[0]

    @classmethod
    def train_and_recognise(
        cls, articles: DataFrame, entity_names: DataFrame
    ) -> tuple[NamedEntityModel, DataFrame]:
        """Run :meth:`train` and :meth:`recognise` on the same articles, extracting features once."""
        model, name_words = cls._train(articles, entity_names)
        return model, model._tag(name_words, articles)

    @classmethod
    def _train(
        cls, articles: DataFrame, entity_names: DataFrame
    ) -> tuple[NamedEntityModel, DataFrame]:
        gazetteer = Gazetteer(
            materialize(entity_names.unionByName(_outlet_names(articles)))
        )
        titles = materialize(_with_labels(_tokenize_titles(articles), gazetteer))
        words = _words_in_context(titles, label=get("labels", "position"))
        word_counts = materialize(
            words.groupBy("folded", *_ORTHOGRAPHIC_FEATURES).agg(
                count("*").alias("seen"), count("label").alias("listed")
            )
        )
        word_cases = materialize(_word_cases(word_counts))
        contexts = _name_contexts(_with_usual_case(word_counts, word_cases))
        detected = _detect_name_words(words, word_cases, contexts).drop(
            *_CONTEXT_FEATURES
        )
        name_words = materialize(_with_neighbour_terms(detected))
        # Deduplicate so each name counts once, because unlisted names resemble rare ones.
        examples = (
            _keep_fully_labelled_spans(name_words).select("terms", "label").distinct()
        )
        tagger = NaiveBayes.fit(examples, 2 * len(ENTITY_TYPES), smoothing=0.01)
        return cls(word_cases, contexts, tagger), name_words

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NamedEntityModel:
        return cls(
            spark.read.parquet(f"{path}/word_cases"),
            spark.read.parquet(f"{path}/name_contexts"),
            NaiveBayes.load(spark, f"{path}/tagger"),
        )

    def save(self, path: str) -> None:
        self.word_cases.write.parquet(f"{path}/word_cases")
        self.name_contexts.write.parquet(f"{path}/name_contexts")
        self.tagger.save(f"{path}/tagger")

    def recognise(self, articles: DataFrame) -> DataFrame:
        """Return one row per article and entity mention in its ``title``.

        Adds the ``name`` as written, the 1-based ``word_position`` of its first word, its
        ``entity_type``, and the detector's ``confidence`` that the span is a name.
        """
        words = _words_in_context(_tokenize_titles(articles))
        name_words = _with_neighbour_terms(
            _detect_name_words(words, self.word_cases, self.name_contexts)
        )
        return self._tag(materialize(name_words), articles)

    def _tag(self, name_words: DataFrame, articles: DataFrame) -> DataFrame:
        is_start = col("name_word_before").isNull() | (
            col("likeliest") < len(ENTITY_TYPES)
        )
        tagged = self.tagger.with_chances(name_words, col("terms")).withColumn(
            "begins", is_start
        )
        sorted_words = sort_array(collect_list(struct("position", "word")))
        names = (
            tagged.withColumn("name_number", count_if("begins").over(_title_window()))
            .groupBy("title_id", "name_number")
            .agg(
                expr("min(position) + 1 AS word_position"),
                array_join(sorted_words["word"], " ").alias("name"),
                _most_likely_entity_type(col("chances")).alias("entity_type"),
                expr("avg(confidence) AS confidence"),
            )
        )
        keyed = articles.withColumn("title_id", digest("title"))
        return join_per_key(keyed, names, ["title_id"]).drop("title_id", "name_number")


def _most_likely_entity_type(label_probs: Column) -> Column:
    """Aggregate a name's words to the entity type with the highest summed label probability."""
    totals = [
        F.sum(label_probs[n] + label_probs[n + len(ENTITY_TYPES)])
        for n in range(len(ENTITY_TYPES))
    ]
    scores = (
        struct(total, lit(entity_type))
        for total, entity_type in zip(totals, ENTITY_TYPES)
    )
    return greatest(
        *(score.cast("struct<total: double, kind: string>") for score in scores)
    )["kind"]


def _outlet_names(articles: DataFrame) -> DataFrame:
    """Build gazetteer entries for news outlets, since titles often include the outlet's name."""
    words = regexp_extract_all(lower("source_name"), lit(_WORD_PATTERN), 0)
    phrases = (
        articles.select("source_name")
        .distinct()
        .select(evaluate_once(words).alias("words"))
    )
    return (
        phrases.filter(size("words") > 0)
        .distinct()
        .selectExpr(
            "xxhash64(words) AS entity_id",
            "'organization' AS entity_type",
            "array_join(words, ' ') AS phrase",
        )
    )


def _tokenize_titles(articles: DataFrame) -> DataFrame:
    title = col("title")
    style = (
        when(~title.rlike(r"\p{Ll}"), "upper")
        .when(~title.rlike(r"(?:\A|\s)\p{Ll}"), "capitalised")
        .otherwise("sentence")
    )
    return (
        articles.select("title")
        .filter(title.isNotNull())
        .distinct()
        .select(
            digest(title).alias("title_id"),
            evaluate_once(regexp_extract_all(title, lit(_WORD_PATTERN), 0)).alias(
                "words"
            ),
            style.alias("title_style"),
            title.rlike(_NON_LATIN_PATTERN).alias("has_other_script"),
        )
        .withColumn("shapes", evaluate_once(transform("words", _word_shape)))
    )


def _word_shape(word: Column) -> Column:
    return (
        when(word.rlike(r"\A\p{Ll}"), "lower")
        .when(word.rlike(r"\p{N}"), "number")
        .when(word.rlike(r"\A\p{Lu}\p{M}*\p{Ll}"), "capitalised")
        .when(word.rlike(r"\A\p{Lu}"), "upper")
        .otherwise("caseless")
    )


def _words_in_context(titles: DataFrame, **extra_cols: Column) -> DataFrame:
    """Return one row per word, with orthographic features and ``extra_cols`` at its ``position``."""
    is_latin = col("word").rlike(r"\A\p{IsLatin}")
    return titles.select("*", posexplode("words").alias("position", "word")).select(
        "title_id",
        "title_style",
        "position",
        "word",
        lower("word").alias("folded"),
        expr("shapes[position] AS shape"),
        expr("coalesce(get(shapes, position - 1), 'edge') AS shape_before"),
        expr("coalesce(get(shapes, position + 1), 'edge') AS shape_after"),
        (col("has_other_script") & is_latin).alias("is_foreign"),
        *(value.alias(name) for name, value in extra_cols.items()),
    )


def _with_labels(titles: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Add BIO-style ``labels`` for each word through the last gazetteer match; null outside matches.

    A mention's first word is labelled with its entity type index, and the rest with that index plus
    three. When two mentions overlap, the shared words are assigned to the later one.
    """

    def build_segment_labels(mention: Column, index: Column) -> Column:
        prev_mention = get("mentions", index - 1)
        next_mention = get("mentions", index + 1)
        gap = mention.word_position - coalesce(
            prev_mention.word_position + prev_mention.length, lit(1)
        )
        length = least(
            mention.length, next_mention.word_position - mention.word_position
        )
        # Resolve ambiguous names by title hash to spread the examples across candidate types.
        entity_type = mention.entities[
            pmod(F.hash("title_id"), size(mention.entities))
        ].entity_type
        begin_label = (
            nullif(array_position(lit(list(ENTITY_TYPES)), entity_type), lit(0)) - 1
        )
        return concat(
            array_repeat(lit(None), gap),
            array(begin_label),
            array_repeat(begin_label + len(ENTITY_TYPES), length - 1),
        )

    with_mentions = gazetteer.with_mentions(titles, transform("words", lower))
    labels = flatten(transform("mentions", build_segment_labels))
    return with_mentions.withColumn("labels", labels).drop("mentions")


def _word_cases(word_counts: DataFrame) -> DataFrame:
    """Infer each word's usual case, ignoring occurrences where position or title style forces it."""
    informative = word_counts.filter(
        "title_style = 'sentence' AND shape_before != 'edge' OR is_foreign"
    )
    cased = informative.filter("shape IN ('lower', 'capitalised', 'upper')")
    lower_ratio = expr("sum(if(shape = 'lower', seen, 0)) / sum(seen)")
    usual_case = (
        when(lower_ratio >= 0.5, "lower")
        .when(lower_ratio > 0.1, "mixed")
        .otherwise("capital")
    )
    return cased.groupBy("folded").agg(usual_case.alias("usual_case"))


def _with_usual_case(words: DataFrame, word_cases: DataFrame) -> DataFrame:
    return words.join(word_cases, "folded", "left").fillna({"usual_case": "unknown"})


def _name_contexts(word_counts: DataFrame) -> DataFrame:
    """Return the contexts whose name probability exceeds 0.5, with that value as ``confidence``.

    Only the gazetteer match rate of a context is observable. Dividing it by the gazetteer's
    coverage of names, estimated as in Elkan and Noto (2008), gives the name probability.
    """
    total_count = F.sum("seen")
    labelled_count = F.sum("listed")
    counts = word_counts.groupBy(*_CONTEXT_FEATURES).agg(
        total_count.alias("seen"), labelled_count.alias("listed")
    )
    # Smooth rare contexts towards the pooled rate for the same shape and usual case.
    with_prior = with_group_aggregates(
        counts, ["shape", "usual_case"], broad=labelled_count / total_count
    )
    rate = expr(f"(listed + {_PRIOR_WORDS} * broad) / (seen + {_PRIOR_WORDS})")
    rates, metrics = materialize_with_metrics(
        with_prior.withColumn("rate", rate),
        listed_share=expr("try_divide(sum(rate * listed), sum(listed))"),
    )
    confidence = least(col("rate") / (metrics["listed_share"] or 1.0), lit(1.0))
    return rates.select(*_CONTEXT_FEATURES, confidence.alias("confidence")).filter(
        "confidence > 0.5"
    )


def _detect_name_words(
    words: DataFrame, word_cases: DataFrame, name_contexts: DataFrame
) -> DataFrame:
    return _with_usual_case(words, word_cases).join(
        name_contexts, list(_CONTEXT_FEATURES)
    )


def _keep_fully_labelled_spans(name_words: DataFrame) -> DataFrame:
    """Keep only the contiguous spans of name words in which every word is labelled.

    Otherwise, a listed surname after an unlisted first name would train on a false start boundary.
    """
    span_id = col("position") - row_number().over(_title_window())
    is_fully_labelled = bool_and(isnotnull("label")).over(
        Window.partitionBy("title_id", "run")
    )
    return (
        name_words.withColumn("run", span_id)
        .withColumn("is_whole", is_fully_labelled)
        .filter("is_whole")
    )


def _title_window() -> WindowSpec:
    return Window.partitionBy("title_id").orderBy("position")


def _with_neighbour_terms(name_words: DataFrame) -> DataFrame:
    def get_name_word(offset: int) -> Column:
        return first("folded").over(_title_window().rangeBetween(offset, offset))

    # The last feature encodes position in the span, so it also covers out-of-vocabulary words.
    terms = """array_compact(array(
        concat('is ', folded),
        concat('after ', name_word_before),
        concat('before ', name_word_after),
        if(name_word_after IS NULL, NULL, concat('two before ', second_name_word_after)),
        concat_ws(' ', 'between', isnotnull(name_word_before), isnotnull(name_word_after),
            isnotnull(concat(name_word_after, second_name_word_after)))))"""
    neighbours = {
        "name_word_before": get_name_word(-1),
        "name_word_after": get_name_word(1),
        "second_name_word_after": get_name_word(2),
    }
    return name_words.withColumns(neighbours).withColumn("terms", expr(terms))
