"""DuckDB batch queries that define the expected final output of each streaming job in tests."""

from newsmill.corpus_sql import statement

STREAM_DUMP_FOLDER = statement(
    """SELECT year, month, file_id, count(*) AS article_count, max(published_ts) AS last_published
    FROM timed_records GROUP BY ALL"""
)

STREAM_INGEST_FEED = statement(
    """SELECT message_id, article_id, title, en_title, language, source_name, source_id, category,
        url, published_ts, year, month
    FROM timed_messages"""
)

STREAM_CLEAN_ENRICH = statement(
    """SELECT message_id, article_id, language, source_name, published_ts, clean_headline,
        score::FLOAT AS sentiment_score
    FROM scored_messages"""
)

STREAM_LATEST_ARTICLES = statement(
    """SELECT article_id, message_id, title, category, published_ts,
        count(*) OVER article AS message_count, min(received_at) OVER article AS first_received
    FROM timed_messages WHERE article_id IS NOT NULL
    WINDOW article AS (PARTITION BY article_id)
    QUALIFY row_number() OVER (article ORDER BY received_at DESC, message_id DESC) = 1"""
)

STREAM_QUARTERLY_AGGREGATE = statement(
    """SELECT year, quarter, language, source_name, count(*) AS article_count,
        avg(score::FLOAT) AS avg_sentiment
    FROM scored_messages GROUP BY ALL"""
)

STREAM_HOURLY_COUNTS = statement(
    """SELECT date_trunc('hour', published_ts) AS window_start, language, count(*) AS article_count
    FROM timed_messages WHERE received_at BETWEEN published_ts AND published_ts + INTERVAL 24 HOURS
    GROUP BY ALL"""
)

STREAM_SLIDING_SENTIMENT = statement(
    """SELECT window_start, window_start + INTERVAL 24 HOURS AS window_end, category,
        count(*) AS article_count, avg(score::FLOAT) AS avg_sentiment
    FROM (
        SELECT *, time_bucket(INTERVAL 6 HOURS, published_ts) - to_hours(unnest([0, 6, 12, 18]))
            AS window_start
        FROM scored_messages)
    GROUP BY ALL"""
)

STREAM_SOURCE_SESSIONS = statement(
    """SELECT source_name, session_start, max(received_at) AS session_end, count(*) AS message_count
    FROM (
        SELECT *, max(CASE WHEN NOT continues THEN received_at END)
            OVER (PARTITION BY source_name ORDER BY received_at) AS session_start
        FROM (
            SELECT *, coalesce(received_at - INTERVAL 60 MINUTES
                <= lag(received_at) OVER (PARTITION BY source_name ORDER BY received_at), false)
                AS continues
            FROM timed_messages WHERE source_name IS NOT NULL))
    GROUP BY ALL"""
)

STREAM_FEED_MONITOR = statement(
    r"""SELECT received_date, delivery_count, delivery_count - count(*) AS redelivery_count,
        count(*) - count(record) AS corrupt_count,
        count(record) - count(published_ts) AS bad_time_count,
        count(published_ts) FILTER (NOT usable) AS empty_headline_count,
        count(published_ts) FILTER (usable) AS accepted_count
    FROM (
        SELECT *, regexp_matches(coalesce(en_title, title, ''), '[\pL\pN_]') AS usable
        FROM parsed_messages)
    JOIN (
        SELECT received_at::DATE AS received_date, count(*) AS delivery_count
        FROM feed_messages GROUP BY ALL) ON received_date = received_at::DATE
    GROUP BY received_date, delivery_count"""
)
