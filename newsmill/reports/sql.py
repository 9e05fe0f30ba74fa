"""DuckDB reference queries that define the expected report results for tests."""

from newsmill.corpus_sql import lowercase_sql, normalise_sql, statement
from newsmill.schema import CATEGORIES

_BOTH_TITLES = f"""
    SELECT row_number() OVER () AS row_id, language, {normalise_sql("title")} AS original,
        {normalise_sql("en_title")} AS translated
    FROM articles WHERE language <> 'en'"""

_MEAN_WEIGHTS = """
    SELECT row_id, avg(weight) AS score
    FROM (SELECT *, unnest(string_split({text}, ' ')) AS word FROM both_titles) t
    JOIN sentiment_lexicon l ON l.token = word AND l.language = {language}
    GROUP BY row_id"""

# Transitive closure of ``links``: pairs each node with itself and every node reachable from it.
_REACHABLE = """
    SELECT node, node AS other FROM nodes
    UNION
    SELECT reachable.node, links.other FROM reachable JOIN links ON links.node = reachable.other"""

MONTHLY_ARTICLE_COUNTS = statement(
    "SELECT year, month, count(*) AS article_count FROM timed_articles GROUP BY ALL ORDER BY 1, 2"
)

MONTH_OF_YEAR_DISTRIBUTION = statement(
    "SELECT month, count(*) AS article_count FROM dated_exports GROUP BY ALL ORDER BY 1"
)

VOLUME_SPIKE_DAYS = statement(
    """SELECT *, 28 * article_count / nullif(prior_count, 0) AS spike_ratio
    FROM (
        SELECT d.*, coalesce(sum(p.article_count), 0)::BIGINT AS prior_count
        FROM daily d LEFT JOIN daily p
            ON p.category = d.category AND d.published_date - p.published_date BETWEEN 1 AND 28
        GROUP BY ALL)
    WHERE article_count >= 3 AND 28 * article_count >= 3 * prior_count""",
    daily="""
        SELECT category, published_ts::DATE AS published_date, count(*) AS article_count
        FROM timed_articles WHERE category IS NOT NULL GROUP BY ALL""",
)

SENTIMENT_ROLLUP = statement(
    """SELECT (4 - grouping(year) - grouping(quarter) - grouping(language)
            - grouping(source_name))::INT AS depth,
        year, quarter, language, source_name, count(*) AS article_count,
        count(DISTINCT article_id) AS distinct_articles, avg(score) AS avg_sentiment
    FROM scored_articles GROUP BY ROLLUP (year, quarter, language, source_name)
    HAVING count(*) > 0"""
)

SOURCE_QUARTER_CHANGE = statement(
    """SELECT q.*, coalesce(p.article_count, 0) AS previous_count,
        p.avg_sentiment AS previous_sentiment, q.article_count / p.article_count AS count_growth
    FROM quarterly q LEFT JOIN quarterly p
        ON p.year * 4 + p.quarter + 1 = q.year * 4 + q.quarter
        AND p.language IS NOT DISTINCT FROM q.language
        AND p.source_name IS NOT DISTINCT FROM q.source_name""",
    quarterly="""
        SELECT year, quarter, language, source_name, count(*) AS article_count,
            avg(score) AS avg_sentiment
        FROM scored_articles GROUP BY ALL""",
)

DAILY_SENTIMENT_TREND = statement(
    """SELECT d.*, count(*) AS week_count, avg(w.score) AS week_sentiment
    FROM (
        SELECT language, published_ts::DATE AS published_date, count(*) AS article_count,
            avg(score) AS avg_sentiment
        FROM scored_articles GROUP BY ALL) d
    JOIN scored_articles w ON w.language IS NOT DISTINCT FROM d.language
        AND d.published_date - w.published_ts::DATE BETWEEN 0 AND 6
    GROUP BY ALL"""
)

EXTREME_HEADLINES = statement("""SELECT year, quarter, category, tone,
        row_number() OVER (
            PARTITION BY year, quarter, category, tone
            ORDER BY abs(sentiment_score) DESC, article_count DESC, clean_headline
        )::INT AS headline_rank,
        clean_headline, sentiment_score, article_count
    FROM (
        SELECT year, quarter, category, clean_headline, score::FLOAT AS sentiment_score,
            CASE WHEN score > 0 THEN 'positive' ELSE 'negative' END AS tone,
            count(*) AS article_count
        FROM scored_articles WHERE score <> 0 GROUP BY ALL)
    QUALIFY headline_rank <= 5""")

SOURCE_TONE_AGAINST_PEERS = statement(
    """SELECT source_name, count(*) AS compared_count, avg(score) AS avg_sentiment,
        avg(peer_score) AS peer_sentiment
    FROM (
        SELECT *, (
            SELECT avg(p.score) FROM scored_articles p
            WHERE p.year = a.year AND p.month = a.month AND p.source_name <> a.source_name
                AND p.category IS NOT DISTINCT FROM a.category) AS peer_score
        FROM scored_articles a)
    WHERE peer_score IS NOT NULL GROUP BY ALL"""
)

TRANSLATION_SENTIMENT_GAP = statement(
    """SELECT language, count(*) AS article_count, avg(a) AS original_sentiment,
        avg(b) AS translated_sentiment, avg(abs(a - b)) AS mean_abs_gap,
        count(*) FILTER (a * b < 0) AS opposite_count
    FROM (
        SELECT language, coalesce(own_scores.score, 0) AS a, coalesce(english_scores.score, 0) AS b
        FROM both_titles LEFT JOIN own_scores USING (row_id) LEFT JOIN english_scores USING (row_id)
        WHERE original <> '' AND translated <> ''
            AND language IN (SELECT language FROM sentiment_lexicon))
    GROUP BY ALL""",
    both_titles=_BOTH_TITLES,
    own_scores=_MEAN_WEIGHTS.format(text="original", language="t.language"),
    english_scores=_MEAN_WEIGHTS.format(text="translated", language="'en'"),
)

LEXICON_ACCURACY = statement(
    """SELECT rating, count(*) AS label_count, avg(score) AS avg_score,
        avg(abs(score - rating)) AS mean_abs_error,
        count(*) FILTER (sign(score) = sign(rating)) AS same_sign_count
    FROM sentiment_labels
    JOIN (SELECT article_id, avg(score) AS score FROM scored_articles GROUP BY ALL)
        USING (article_id)
    WHERE rating BETWEEN -1 AND 1 GROUP BY rating"""
)

LEXICON_CANDIDATES = statement(
    """SELECT language, token, count(*) AS article_count, avg(score) AS suggested_weight
    FROM (
        SELECT *, unnest(list_distinct(string_split(original, ' '))) AS token
        FROM both_titles JOIN english_scores USING (row_id) WHERE original <> '')
    ANTI JOIN sentiment_lexicon USING (language, token)
    GROUP BY ALL HAVING count(*) >= 5""",
    both_titles=_BOTH_TITLES,
    english_scores=_MEAN_WEIGHTS.format(text="translated", language="'en'"),
)

TOP_SOURCES_PER_LANGUAGE = statement("""SELECT year, quarter, language,
        row_number() OVER (
            PARTITION BY year, quarter, language ORDER BY article_count DESC, source_name
        )::INT AS source_rank,
        source_name, article_count, share
    FROM (
        SELECT year, quarter, language, source_name, count(*) AS article_count,
            count(*) / sum(count(*)) OVER (PARTITION BY year, quarter, language) AS share
        FROM cleaned_articles GROUP BY year, quarter, language, source_name)
    WHERE source_name IS NOT NULL QUALIFY source_rank <= 10""")

SOURCE_CATEGORY_MIX = statement(f"""SELECT year, quarter, source_name,
        {", ".join(f"count(*) FILTER (category = '{name}') AS {name}" for name in CATEGORIES)},
        count(*) FILTER (category IS NULL OR category NOT IN {CATEGORIES}) AS uncategorised,
        count(*) AS article_count
    FROM cleaned_articles GROUP BY ALL""")

_OUTLETS = {
    "nodes": """
        SELECT source_name AS node, count(*) AS article_count, list(nullif(source_id, '')) AS ids
        FROM articles WHERE trim(source_name, ' ') <> '' GROUP BY ALL""",
    "links": f"""
        SELECT a.node, b.node AS other
        FROM (SELECT node, {lowercase_sql("trim(node, ' ')")} AS folded FROM nodes) a
        JOIN (SELECT node, {lowercase_sql("trim(node, ' ')")} AS folded FROM nodes) b USING (folded)
        UNION
        SELECT a.node, b.node
        FROM (SELECT node, unnest(list_distinct(ids)) AS id FROM nodes) a
        JOIN (SELECT node, unnest(list_distinct(ids)) AS id FROM nodes) b USING (id)""",
    "reachable": _REACHABLE,
    "outlets": """
        SELECT own.node AS source_name, own.article_count,
            first(peer.node ORDER BY peer.article_count DESC, peer.node) AS outlet_name,
            sum(peer.article_count)::BIGINT AS outlet_article_count
        FROM reachable JOIN nodes own USING (node) JOIN nodes peer ON peer.node = reachable.other
        GROUP BY ALL""",
}

RESOLVE_SOURCE_IDENTITIES = statement("FROM outlets", **_OUTLETS)

OUTLET_QUARTERLY_AGGREGATE = statement(
    """SELECT year, quarter,
        nullif(lower(regexp_extract(trim(language, ' '), '^[A-Za-z]*')), '') AS language,
        outlet_name, count(DISTINCT source_name) AS name_count, count(*) AS article_count,
        avg(score) AS avg_sentiment
    FROM scored_articles LEFT JOIN outlets USING (source_name) GROUP BY 1, 2, 3, 4""",
    **_OUTLETS,
)

_VERSION_ORDER = (
    "ORDER BY collected_ts NULLS FIRST, published_ts, clean_headline, score"
)

HEADLINE_REVISIONS = statement(
    f"""SELECT article_id, count(DISTINCT clean_headline) AS headline_count,
        first(clean_headline {_VERSION_ORDER}) AS first_headline,
        last(clean_headline {_VERSION_ORDER}) AS last_headline,
        last(score {_VERSION_ORDER}) - first(score {_VERSION_ORDER}) AS sentiment_shift
    FROM scored_articles GROUP BY article_id HAVING headline_count > 1"""
)

_NEXT_INFLUENCE = """
    SELECT source_name, 0.85 * coalesce(received, 0) + (0.15 + 0.85 * (
            SELECT coalesce(sum(influence), 0) FROM {0} ANTI JOIN votes ON voter = source_name
        )) / count(*) OVER () AS influence
    FROM {0} LEFT JOIN (
        SELECT leader, sum(influence / cast_count) AS received
        FROM votes JOIN {0} ON voter = source_name GROUP BY ALL) ON leader = source_name"""

SOURCE_INFLUENCE_RANK = statement(
    """SELECT source_name,
        (SELECT count(*) FROM votes WHERE leader = source_name) AS votes_received, influence
    FROM influence_20""",
    votes="""
        SELECT voter, leader, count(*) OVER (PARTITION BY voter) AS cast_count
        FROM (
            SELECT DISTINCT clean_headline, published_ts::DATE, source_name AS voter,
                first(source_name) OVER (
                    PARTITION BY clean_headline, published_ts::DATE
                    ORDER BY published_ts, source_name) AS leader
            FROM cleaned_articles WHERE source_name IS NOT NULL)
        WHERE voter <> leader""",
    influence_0="""
        SELECT source_name, 1 / count(*) OVER () AS influence
        FROM cleaned_articles WHERE source_name IS NOT NULL GROUP BY source_name""",
    **{
        f"influence_{n + 1}": _NEXT_INFLUENCE.format(f"influence_{n}")
        for n in range(20)
    },
)

TOP_TERMS_PER_QUARTER = statement(
    """SELECT year, quarter, category,
        row_number() OVER (PARTITION BY year, quarter, category ORDER BY count(*) DESC, term)::INT
            AS term_rank,
        term, count(*) AS article_count
    FROM article_terms GROUP BY year, quarter, category, term QUALIFY term_rank <= 20"""
)

TRENDING_TERMS = statement(
    """SELECT year, month,
        row_number() OVER (
            PARTITION BY year, month ORDER BY growth DESC, article_count DESC, term
        )::INT AS term_rank,
        term, article_count, previous_count, growth
    FROM (
        SELECT m.*, coalesce(p.article_count, 0) AS previous_count,
            (m.article_count + 1) / (previous_count + 1) AS growth
        FROM monthly m LEFT JOIN monthly p
            ON p.term = m.term AND p.year * 12 + p.month + 1 = m.year * 12 + m.month)
    WHERE article_count >= 3 AND article_count > previous_count QUALIFY term_rank <= 10""",
    monthly="SELECT year, month, term, count(*) AS article_count FROM article_terms GROUP BY ALL",
)

ENTITY_MENTIONS = statement(
    """SELECT article_id, word_position, phrase, entity_id, entity_type
    FROM cleaned_articles JOIN headline_mentions ON text = sha256(clean_headline)"""
)

ENTITY_QUARTERLY_SENTIMENT = statement(
    """SELECT year, quarter, entity_id, count(*) AS article_count,
        count(DISTINCT source_name) AS source_count, avg(score) AS avg_sentiment
    FROM scored_articles
    JOIN (SELECT DISTINCT text, entity_id FROM headline_mentions) ON text = sha256(clean_headline)
    GROUP BY ALL"""
)

ENTITY_COMENTIONS = statement(
    """SELECT a.entity_id AS entity_a, b.entity_id AS entity_b, count(*) AS article_count,
        count(*) * (SELECT count(*) FROM cleaned_articles) / (a.alone * b.alone) AS lift
    FROM named a JOIN named b ON a.row_id = b.row_id AND a.entity_id < b.entity_id
    GROUP BY a.entity_id, b.entity_id, a.alone, b.alone HAVING count(*) >= 2""",
    named="""
        SELECT row_id, entity_id, count(*) OVER (PARTITION BY entity_id) AS alone
        FROM (
            SELECT row_number() OVER () AS row_id, sha256(clean_headline) AS text
            FROM cleaned_articles)
        JOIN (SELECT DISTINCT text, entity_id FROM headline_mentions) USING (text)""",
)

SYNDICATED_HEADLINES = statement("""SELECT clean_headline, count(*) AS article_count,
        count(DISTINCT source_name) AS source_count,
        count(DISTINCT language) AS language_count,
        first(source_name ORDER BY published_ts, source_name) AS first_source,
        min(published_ts) AS first_published, max(published_ts) AS last_published
    FROM cleaned_articles WHERE source_name IS NOT NULL
    GROUP BY clean_headline HAVING source_count >= 2""")

STORY_THREADS = statement(
    """SELECT node AS article_id, min(other) AS thread_id, count(*) AS thread_size
    FROM reachable GROUP BY node""",
    nodes="SELECT DISTINCT article_id AS node FROM cleaned_articles",
    links="""
        SELECT a.article_id AS node, b.article_id AS other
        FROM cleaned_articles a JOIN cleaned_articles b USING (url) WHERE url <> ''
        UNION
        SELECT a.article_id, b.article_id
        FROM cleaned_articles a JOIN cleaned_articles b USING (clean_headline)
        WHERE greatest(a.published_ts, b.published_ts)
            <= least(a.published_ts, b.published_ts) + INTERVAL 48 HOURS""",
    reachable=_REACHABLE,
)

# Exact results that tests use to check the error bounds of the approximate reports.

EXACT_DISTINCT_BY_PERIOD = statement(
    """SELECT period_name, count(*), count(DISTINCT article_id), count(DISTINCT clean_headline)
    FROM (
        SELECT *, unnest([strftime(published_ts, '%Y-%m'), year || '-Q' || quarter, year::VARCHAR])
            AS period_name
        FROM cleaned_articles)
    GROUP BY period_name"""
)

SORTED_COLLECTION_LAGS = statement(
    """SELECT (year, quarter, language),
        list_sort(list(floor(epoch(collected_ts)) - floor(epoch(published_ts))))
    FROM timed_articles WHERE collected_ts IS NOT NULL GROUP BY year, quarter, language"""
)

EXACT_TERM_OCCURRENCES = statement(
    """SELECT year, term, count(*), sum(count(*)) OVER (PARTITION BY year)
    FROM (SELECT year, unnest(string_split(clean_headline, ' ')) AS term FROM cleaned_articles)
    ANTI JOIN stop_words ON token = term GROUP BY year, term"""
)

EXACT_QUARTER_TOTALS = statement(
    "SELECT year, quarter, count(*), avg(score) FROM scored_articles GROUP BY year, quarter"
)
