"""DuckDB reference queries that compute the expected results for the data quality tests."""

from newsmill.corpus_sql import (
    parse_export_time_sql,
    normalise_sql,
    statement,
    parse_time_sql,
)

_HAS_HEADLINE = r"regexp_matches(coalesce(en_title, title, ''), '[\pL\pN_]')"
_TITLE_WITH_MARKS = normalise_sql("title", kept=r"\pL\pN\pM_")

PARSE_PUBLISH_TIMES = statement(
    """SELECT article_id, published_at, published_ts, year(published_ts)::INT AS year,
        month(published_ts)::INT AS month, quarter(published_ts)::INT AS quarter,
        strftime(published_ts, 'year=%Y/month=%m') AS partition_path
    FROM parsed_articles"""
)

CLEAN_HEADLINES_KEEP_MARKS = statement(
    f"""SELECT article_id, language, {normalise_sql("title")} AS default_text,
        {_TITLE_WITH_MARKS} AS marks_text, default_text <> marks_text AS differs
    FROM articles"""
)

CLEANED_MONTH_PREVIEW = statement(
    """SELECT column_name,
        CASE column_name WHEN 'article_id' THEN 'bigint' WHEN 'published_ts' THEN 'timestamp'
            WHEN 'sentiment_score' THEN 'float' ELSE 'string' END AS data_type,
        non_null_count, row_count
    FROM (
        UNPIVOT filled ON COLUMNS(* EXCLUDE row_count)
        INTO NAME column_name VALUE non_null_count)""",
    filled="""
        SELECT count(COLUMNS(* EXCLUDE (collected_ts, year, month, quarter))),
            count(*) AS sentiment_score, count(*) AS row_count
        FROM cleaned_articles WHERE year = 2020 AND month = 8""",
)

QUALITY_SUITE = statement(
    """SELECT *, failed = 0 AS passed FROM (
        SELECT unnest(['present', 'type', 'not_null', 'range']) AS check_name, column_name,
            unnest([0, 0, total - filled, outside]) AS failed, unnest([1, 1, total, total]) AS total
        FROM counts)
    WHERE failed IS NOT NULL""",
    counts="""
        SELECT 'rating' AS column_name, count(*) AS total, count(rating) AS filled,
            count(*) FILTER (rating NOT BETWEEN -1 AND 1) AS outside
        FROM sentiment_labels
        UNION ALL SELECT 'sentiment_score', count(*), count(score), count(*) FILTER (abs(score) > 1)
        FROM scored_articles
        UNION ALL SELECT 'published_ts', count(*), count(published_ts), NULL FROM scored_articles
        UNION ALL SELECT 'clean_headline', count(*), count(clean_headline), NULL
            FROM scored_articles
        UNION ALL SELECT 'language', count(*), count(language), NULL FROM scored_articles
        UNION ALL SELECT 'source_name', count(*), count(source_name), NULL FROM scored_articles""",
)

QUALITY_GATED_PUBLISH = statement(
    """SELECT year, month, article_count, faulty_count, month_passed,
        bool_and(month_passed) OVER (PARTITION BY year, quarter) AS quarter_published
    FROM (
        SELECT year, quarter, month, count(*) AS article_count,
            count(*) FILTER (language IS NULL OR source_name IS NULL) AS faulty_count,
            faulty_count * 20 <= article_count AS month_passed
        FROM cleaned_articles GROUP BY year, quarter, month)"""
)

QUARANTINE_REJECTED_ARTICLES = statement(
    f"""SELECT article_id, title, en_title, published_at,
        CASE WHEN published_ts IS NULL THEN 'ingest' ELSE 'clean' END AS stage,
        CASE WHEN published_at IS NULL THEN 'missing_time'
            WHEN published_ts IS NULL THEN 'bad_time'
            WHEN en_title IS NOT NULL THEN 'empty_translation'
            ELSE 'empty_title' END AS reason
    FROM parsed_articles WHERE published_ts IS NULL OR NOT {_HAS_HEADLINE}"""
)

ZONE_RECONCILIATION = statement(f"""SELECT year, quarter, count(*) AS raw_count,
        count(*) FILTER ({_HAS_HEADLINE}) AS cleaned_count,
        count(*) FILTER ({_HAS_HEADLINE} AND coalesce(collected_ts < '2021-07-01', true))
            AS curated_count,
        raw_count - cleaned_count AS dropped_count, curated_count <> cleaned_count AS stale
    FROM timed_articles GROUP BY year, quarter""")

DUMP_INGEST_AUDIT = statement(
    f"""SELECT f.file_id, t.time_field, count(r.file_id) AS record_count,
        count(r.file_id) - count(record) AS corrupt_count,
        count(record) - count(published_ts) AS bad_time_count,
        count(published_ts) FILTER (NOT {_HAS_HEADLINE}) AS empty_headline_count,
        count(published_ts) FILTER ({_HAS_HEADLINE}) AS accepted_count
    FROM dump_files f
    LEFT JOIN dump_time_fields t ON t.file_id = f.file_id
    LEFT JOIN parsed_records r ON r.file_id = f.file_id
    GROUP BY f.file_id, t.time_field"""
)

DUMP_SCHEMA_INVENTORY = statement("""SELECT field_name,
        CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
        count(*) AS record_count, count(DISTINCT file_id) AS file_count,
        min(delivered_at) AS first_delivered, max(delivered_at) AS last_delivered
    FROM (
        SELECT *, json_type(record, field_name) AS kind
        FROM (SELECT *, unnest(json_keys(record)) AS field_name FROM dump_records))
    JOIN dump_files USING (file_id)
    GROUP BY ALL""")

DUMP_SCHEMA_CONFORMANCE = statement(
    """SELECT file_id, field_name, 'missing' AS problem, count(*) AS record_count
    FROM required GROUP BY file_id, field_name HAVING count(json_type(record, field_name)) = 0
    UNION ALL
    SELECT file_id, field_name, 'wrong_type', count(*)
    FROM required WHERE json_type(record, field_name) NOT IN ('VARCHAR', 'NULL')
    GROUP BY file_id, field_name
    UNION ALL
    SELECT file_id, 'publishedAt', 'missing', count(*)
    FROM dump_records ANTI JOIN dump_time_fields USING (file_id) WHERE record IS NOT NULL
    GROUP BY file_id""",
    required="""
        SELECT *, unnest(['title', 'en-title', 'language', 'source-name']) AS field_name
        FROM dump_records WHERE record IS NOT NULL""",
)

CSV_INGEST_AUDIT = statement(f"""SELECT f.file_id,
        coalesce(array_to_string(list_filter(
            ['category', 'collected_at', 'headline', 'id', 'language', 'published_at', 'source',
             'title', 'url'],
            lambda name: list_position(header, name) IS NULL), ','), '') AS missing_columns,
        count(r.file_id) AS record_count, count(*) FILTER (ragged) AS ragged_count,
        count(exact) AS accepted_count, count(valid) - count(exact) AS other_form_count,
        count(r.file_id) - count(valid) AS bad_time_count
    FROM export_lines f LEFT JOIN (
        SELECT *, {parse_export_time_sql("published_at")} AS exact, {parse_time_sql("published_at")} AS valid
        FROM export_records) r ON r.file_id = f.file_id
    GROUP BY f.file_id, header""")

LANGUAGE_MONTH_COVERAGE = statement(
    r"""SELECT language, year, month, count(*) AS article_count,
        count(*) FILTER (regexp_matches(en_title, '[\pL\pN_]')) AS translated_count,
        date_diff('month',
            lag(make_date(year, month, 1)) OVER (PARTITION BY language ORDER BY year, month),
            make_date(year, month, 1))::INT - 1 AS gap_months
    FROM timed_articles WHERE language IS NOT NULL GROUP BY language, year, month"""
)

LATE_ARRIVAL_REPORT = statement(
    """SELECT year, month, months_late, count(*) AS article_count,
        count(*) / sum(count(*)) OVER (PARTITION BY year, month) AS share
    FROM (
        SELECT *, CASE WHEN collected_ts < published_ts THEN 0
            ELSE date_diff('month', published_ts, collected_ts) END::INT AS months_late
        FROM timed_articles)
    GROUP BY year, month, months_late"""
)

SOURCE_FEED_HEALTH = statement(
    """SELECT source_name, count(*) AS row_count, count(DISTINCT article_id) AS distinct_articles,
        count(*) - count(DISTINCT (article_id, title, en_title, language, source_id, category, url,
            published_at, collected_at)) AS repeated_rows,
        count(DISTINCT article_id) FILTER (titles > 1) AS revised_articles,
        count(*) FILTER (published_ts IS NULL) AS bad_time_rows,
        count(*) FILTER (en_title IS NULL AND language <> 'en') AS untranslated_rows
    FROM (
        SELECT *, count(DISTINCT title) OVER (PARTITION BY source_name, article_id) AS titles
        FROM parsed_articles)
    GROUP BY source_name"""
)
