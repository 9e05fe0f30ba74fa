"""DuckDB reference queries that define the expected output of the batch jobs for the tests."""

from newsmill.corpus_sql import statement

_CURATED = """
    SELECT year, quarter, language, source_name, count(*) AS article_count,
        0::DOUBLE AS avg_sentiment
    FROM {} GROUP BY year, quarter, language, source_name"""

INGEST_JSON_DUMPS = statement(
    """SELECT file_id, article_id, title, en_title, language, source_name, source_id, category, url,
        published_ts, year, month
    FROM timed_records"""
)

INGEST_JSON_MONTH_RANGE = statement(
    """SELECT file_id, article_id, language, title, published_ts, year, month
    FROM timed_records WHERE year = 2020 AND month IN (7, 8)"""
)

INGEST_JSON_APPEND = statement("""SELECT year, month,
        count(*) FILTER (delivered_at < '2021-01-01') AS rows_before,
        count(*) FILTER (delivered_at >= '2020-10-01') AS rows_appended,
        rows_before + rows_appended AS article_count
    FROM timed_records GROUP BY year, month""")

INGEST_JSON_OVERWRITE = statement(
    """SELECT year, month, file_id, count(*) AS article_count
    FROM timed_records r
    WHERE delivered_at >= '2021-01-01' OR NOT EXISTS (
        FROM timed_records later
        WHERE later.delivered_at >= '2021-01-01' AND later.year = r.year AND later.month = r.month)
    GROUP BY ALL"""
)

RECORDS_OF_TIMED_FILES = statement(
    """SELECT file_id, article_id, title, published_ts, published_ts IS NOT NULL AS written
    FROM parsed_records SEMI JOIN dump_time_fields USING (file_id) WHERE record IS NOT NULL"""
)

INGEST_CSV_MONTH = statement(
    "SELECT * EXCLUDE (file_id, ragged, quarter) FROM timed_exports WHERE year = 2021 AND month = 1"
)

INGEST_NEW_DUMPS_ONLY = statement(
    """SELECT file_id, CASE WHEN delivered_at < '2021-01-01' THEN 1 ELSE 2 END AS run_number,
        nullif(earliest, file_id) AS duplicate_of,
        (SELECT count(*) FROM timed_records r
         WHERE r.file_id = f.file_id AND r.file_id = f.earliest) AS rows_written
    FROM (
        SELECT *, first(file_id) OVER (PARTITION BY body ORDER BY delivered_at, file_id) AS earliest
        FROM dump_files) f"""
)

INGEST_JSON_AND_CSV = statement(
    r"""SELECT year, quarter, language, source_name, count(*) FILTER (is_json) AS json_count,
        count(*) FILTER (NOT is_json) AS csv_count, count(*) AS article_count
    FROM (
        SELECT year, quarter, language, source_name, true AS is_json FROM cleaned_records
        UNION ALL
        SELECT year, quarter, language, source, false FROM timed_exports
        WHERE regexp_matches(title, '[\pL\pN_]'))
    GROUP BY ALL"""
)

UPSERT_LATEST_ARTICLES = statement(
    """SELECT article_id, title, category, source_name, published_ts, collected_ts, year, month
    FROM timed_articles
    QUALIFY 1 = row_number() OVER (
        PARTITION BY article_id
        ORDER BY collected_ts DESC NULLS LAST, published_ts DESC, title DESC NULLS LAST,
            category DESC NULLS LAST, source_name DESC NULLS LAST)"""
)

RAW_MONTH_CONTENTS = statement("""SELECT year, month, count(*) AS article_count,
        count(DISTINCT article_id) AS distinct_articles,
        min(published_ts) AS first_published, max(published_ts) AS last_published
    FROM timed_articles GROUP BY ALL""")

CLEAN_ENRICH_MONTH = statement(
    """SELECT article_id, title, en_title, language, source_name, category, published_ts,
        clean_headline, 0::FLOAT AS sentiment_score, year, month
    FROM cleaned_articles WHERE year = 2020 AND month = 7"""
)

LEXICON_SENTIMENT = statement(
    """SELECT article_id, language, published_ts, clean_headline, matched_words,
        score::FLOAT AS sentiment_score
    FROM scored_articles"""
)

CUSTOM_SCORER_ENRICH = statement(
    """SELECT year, quarter, language, source_name, count(*) AS article_count,
        count(*) FILTER (abs(total) <= 1) AS scored_count,
        avg(total) FILTER (abs(total) <= 1) AS avg_sentiment
    FROM cleaned_articles JOIN sums USING (clean_headline) GROUP BY ALL""",
    sums="""
        SELECT clean_headline, coalesce(sum(weight), 0) AS total
        FROM (
            SELECT clean_headline, unnest(string_split(clean_headline, ' ')) AS word
            FROM (SELECT DISTINCT clean_headline FROM cleaned_articles))
        LEFT JOIN sentiment_lexicon ON language = 'en' AND token = word
        GROUP BY ALL""",
)

QUARTERLY_AGGREGATE = statement(_CURATED.format("cleaned_articles"))

MONTHLY_BATCH_RUN = statement(
    _CURATED.format("cleaned_records WHERE year = 2020 AND month IN (7, 8)")
)

BACKFILL_MONTHS = statement(_CURATED.format("cleaned_records WHERE year >= 2021"))

REPROCESS_LATE_MONTH = statement("""SELECT year, quarter, language, source_name,
        count(*) FILTER (collected_ts < '2020-10-01') AS count_before, count(*) AS article_count
    FROM cleaned_articles
    WHERE year = 2020 AND quarter = 3 AND (month = 9 OR collected_ts < '2020-10-01')
    GROUP BY ALL""")

REPROCESS_EMPTY_MONTH = statement(
    """SELECT year, quarter, language, source_name, count(*) AS article_count
    FROM cleaned_articles WHERE NOT (year = 2020 AND month = 8) GROUP BY ALL"""
)

RESCORE_WITHOUT_REINGEST = statement(
    """SELECT year, quarter, language, source_name, count(*) AS article_count,
        avg(score::FLOAT) AS avg_sentiment
    FROM scored_articles GROUP BY ALL"""
)

CATCH_UP_LATE_ARTICLES = QUARTERLY_AGGREGATE

INGEST_TYPED_EXTRA_FIELDS = statement(
    """SELECT file_id, article_id, published_ts, record ->> 'description' AS description,
        len(tags)::INT AS tag_count,
        CASE WHEN tags IS NOT NULL THEN coalesce(array_to_string(tags, '|'), '') END AS tag_text,
        record ->> '$.image.url' AS image_url, (record ->> '$.image.width')::BIGINT AS image_width
    FROM (SELECT *, from_json(record -> 'tags', '["VARCHAR"]') AS tags FROM timed_records)"""
)

PURGE_OUTLET_ARTICLES = statement(
    """SELECT year, quarter, count(*) FILTER (article_id IN (FROM purged)) AS purged_count,
        count(*) - purged_count AS raw_count, coalesce(any_value(remaining), 0) AS cleaned_count,
        cleaned_count AS curated_count, cleaned_count AS serving_count
    FROM timed_articles LEFT JOIN (
        SELECT year, quarter, count(*) AS remaining
        FROM cleaned_articles WHERE article_id NOT IN (FROM purged) GROUP BY ALL
    ) USING (year, quarter)
    GROUP BY year, quarter""",
    purged="""SELECT article_id FROM timed_articles WHERE source_name = (
        SELECT source_name FROM timed_articles WHERE source_name IS NOT NULL
        GROUP BY source_name ORDER BY count(*) DESC, source_name LIMIT 1)""",
)
