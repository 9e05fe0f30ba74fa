"""DuckDB reference queries that define the expected serving job results for tests."""

from newsmill.corpus_sql import statement

CATEGORY_STATISTICS = statement(
    """SELECT year, quarter, category, count(*) AS article_count, avg(score)::FLOAT AS avg_sentiment
    FROM scored_articles GROUP BY ALL"""
)

SERVING_TABLE_REFRESH = statement(
    """SELECT year, quarter, category, count(*) AS article_count,
        avg(score)::FLOAT AS avg_sentiment,
        bool_or(count(*) FILTER (collected_ts >= '2021-07-01') > 0)
            OVER (PARTITION BY year, quarter) AS refreshed
    FROM scored_articles GROUP BY year, quarter, category"""
)

SERVING_TABLE_LOOKUP = statement(
    """SELECT year, quarter, category, count(*) AS article_count,
        avg(score)::FLOAT AS avg_sentiment, count(*) OVER () AS record_count
    FROM scored_articles WHERE year = 2020 AND quarter = 3 GROUP BY year, quarter, category"""
)

CURATED_QUARTER_LOOKUP = statement(
    """SELECT year, quarter, language, source_name, count(*) AS article_count,
        0::DOUBLE AS avg_sentiment, count(*) OVER () AS record_count
    FROM cleaned_articles WHERE year = 2020 AND quarter = 3
    GROUP BY year, quarter, language, source_name"""
)

CURATED_DATASET_LIST = statement(
    """SELECT DISTINCT 'year=' || year || '/quarter=' || quarter AS dataset, year, quarter
    FROM cleaned_articles"""
)

CURATED_DATABASE_EXPORT = statement(
    """SELECT 'quarterly_nlp_q' || quarter || '_' || year AS table_name, year, quarter,
        count(DISTINCT (language, source_name)) AS record_count, count(*) AS article_total
    FROM cleaned_articles GROUP BY year, quarter"""
)

EXPORT_ARTICLES_CSV = statement("""SELECT printf('article_%08d', article_id) AS id,
        nullif(title, '') AS title,
        nullif(coalesce(en_title, title), '') AS headline,
        nullif(source_name, '') AS source,
        nullif(language, '') AS language,
        strftime(published_ts, '%Y-%m-%dT%H:%M:%SZ') AS published_at,
        strftime(collected_ts, '%Y-%m-%dT%H:%M:%SZ') AS collected_at,
        nullif(url, '') AS url,
        nullif(category, '') AS category
    FROM parsed_articles""")
