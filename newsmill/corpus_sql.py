"""Shared DuckDB CTEs that derive query inputs from the corpus tables.

Each package's ``sql`` module builds its reference queries on these CTEs. The SQL shares no code
with the Spark jobs and favours the simplest formulation; the tests compare their results.
"""

from __future__ import annotations

import re


def parse_time_sql(expr: str) -> str:
    """Build SQL that parses a string to a UTC timestamp, or null if it is invalid."""
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    offset_pattern = r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?"
    timestamp_pattern = rf"\d{{4}}(-\d\d?-\d\d?([T ]{time_pattern}(\.\d{{1,6}})?{offset_pattern})?|/\d\d/\d\d {time_pattern})"
    trimmed = f"trim({expr}, ' ')"
    return rf"""CASE WHEN regexp_full_match({trimmed}, '{timestamp_pattern}') THEN
        try_cast(regexp_replace(replace({trimmed}, '/', '-'), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
        - to_minutes(CASE WHEN regexp_matches({trimmed}, '[+-]\d\d:\d\d$')
            THEN CAST({trimmed}[-6] || '1' AS INT)
                * (CAST({trimmed}[-5:-4] AS INT) * 60 + CAST({trimmed}[-2:] AS INT))
            ELSE 0 END) END"""


def parse_export_time_sql(expr: str) -> str:
    """Build SQL that strictly parses ``YYYY-MM-DDTHH:MM:SSZ``, yielding null for anything else."""
    timestamp_pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ"
    return f"CASE WHEN regexp_full_match({expr}, '{timestamp_pattern}') THEN {parse_time_sql(expr)} END"


def lowercase_sql(expr: str) -> str:
    """Build SQL for full Unicode lowercasing; DuckDB lacks the final sigma and dotted I rules."""
    cased = r"\p{Lu}\p{Ll}\p{Lt}"
    case_ignorable = r"\p{Mn}\p{Me}\p{Lm}"
    final_sigma = f"([{cased}][{case_ignorable}]*)Σ([{case_ignorable}]*(?:$|[^{cased}{case_ignorable}]))"
    with_sigma = rf"regexp_replace({expr}, '{final_sigma}', '\1ς\2', 'g')"
    return f"lower(replace({with_sigma}, 'İ', 'i' || chr(775)))"


def normalise_sql(expr: str, kept: str = r"\pL\pN_") -> str:
    """Build SQL that reduces text to lowercase, single-spaced tokens of ``kept`` characters."""
    return lowercase_sql(
        f"trim(regexp_replace(coalesce({expr}, ''), '[^{kept}]+', ' ', 'g'), ' ')"
    )


def _date_parts_sql(relation: str) -> str:
    return f"""
        SELECT *, year(published_ts)::INT AS year, month(published_ts)::INT AS month,
            quarter(published_ts)::INT AS quarter
        FROM {relation} WHERE published_ts IS NOT NULL"""


def _clean_headlines_sql(relation: str) -> str:
    return f"""
        SELECT * FROM (
            SELECT *, {normalise_sql("coalesce(en_title, title)")} AS clean_headline FROM {relation})
        WHERE clean_headline <> ''"""


def _score_headlines_sql(relation: str) -> str:
    language_expr = "CASE WHEN en_title IS NOT NULL THEN 'en' ELSE language END"
    return f"""
        SELECT a.*, coalesce(m.matches, 0)::INT AS matched_words, coalesce(m.mean, 0) AS score
        FROM {relation} a LEFT JOIN (
            SELECT w.text, w.list, count(*) AS matches, avg(l.weight) AS mean
            FROM (
                SELECT *, unnest(string_split(text, ' ')) AS word
                FROM (SELECT DISTINCT clean_headline AS text, {language_expr} AS list FROM {relation})) w
            JOIN sentiment_lexicon l ON l.language = w.list AND l.token = w.word
            GROUP BY ALL
        ) m ON m.text = a.clean_headline AND m.list = {language_expr}"""


def _parse_records_sql(key_columns: str, relation: str) -> str:
    return f"""
        SELECT {key_columns}, record, {_RECORD_FIELDS},
            CASE WHEN time_type IN ('BIGINT', 'UBIGINT')
                THEN make_timestamp(time_text::BIGINT * 1000000)
                ELSE {parse_time_sql("time_text")} END AS published_ts
        FROM (
            SELECT *, json_type(record, time_field) AS time_type,
                json_extract_string(record, time_field) AS time_text
            FROM {relation})"""


_AS_OBJECT = "CASE WHEN json_valid({0}) THEN CASE WHEN json_type({0}) = 'OBJECT' THEN {0} END END"

_RECORD_FIELDS = r"""
    CASE WHEN regexp_full_match(json_extract_string(record, 'id'), '-?\d+')
        THEN try_cast(json_extract_string(record, 'id') AS BIGINT) END AS article_id,
    json_extract_string(record, 'title') AS title,
    json_extract_string(record, 'en-title') AS en_title,
    json_extract_string(record, 'language') AS language,
    json_extract_string(record, 'source-name') AS source_name,
    json_extract_string(record, 'source-id') AS source_id,
    json_extract_string(record, 'category') AS category,
    json_extract_string(record, 'url') AS url"""

_CSV_FIELDS = r"""
    list_transform(
        regexp_extract_all(',' || {0}, ',((?:"[^"]*")+|[^,]*)', 1),
        lambda raw: nullif(
            CASE WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE raw END, ''))"""

# CTEs in dependency order: each may reference earlier ones.
_DEFINITIONS = {
    "parsed_articles": f"""
        SELECT *, {parse_time_sql("published_at")} AS published_ts,
            {parse_time_sql("collected_at")} AS collected_ts
        FROM articles""",
    "timed_articles": _date_parts_sql("parsed_articles"),
    "cleaned_articles": _clean_headlines_sql("timed_articles"),
    "scored_articles": _score_headlines_sql("cleaned_articles"),
    "article_terms": """
        SELECT * FROM (
            SELECT *, unnest(list_distinct(string_split(clean_headline, ' '))) AS term
            FROM cleaned_articles)
        WHERE term NOT IN (SELECT token FROM stop_words)""",
    "phrase_runs": """
        SELECT text, first, first + extra AS last, phrase
        FROM (
            SELECT text, first, unnest([0, 1, 2]) AS extra,
                unnest([word, word || ' ' || second, word || ' ' || second || ' ' || third])
                    AS phrase
            FROM (
                SELECT *, lead(word, 1) OVER along AS second, lead(word, 2) OVER along AS third
                FROM (
                    SELECT text, unnest(words) AS word, generate_subscripts(words, 1) AS first
                    FROM (
                        SELECT DISTINCT sha256(clean_headline) AS text,
                            string_split(clean_headline, ' ') AS words
                        FROM cleaned_articles))
                WINDOW along AS (PARTITION BY text ORDER BY first)))
        WHERE phrase IN (SELECT phrase FROM entity_names)""",
    "headline_mentions": """
        SELECT r.text, r.first::INT AS word_position, r.phrase, e.entity_id, e.entity_type
        FROM phrase_runs r JOIN entity_names e USING (phrase)
        WHERE NOT EXISTS (
            FROM phrase_runs o
            WHERE o.text = r.text AND o.first <= r.first AND o.last >= r.last
                AND o.phrase <> r.phrase)""",
    "dump_records": rf"""
        SELECT file_id, {_AS_OBJECT.format("line")} AS record
        FROM (
            SELECT file_id, unnest(string_split(body, chr(10))) AS line
            FROM dump_files WHERE layout = 'lines')
        WHERE regexp_matches(line, '\S')
        UNION ALL
        SELECT file_id, unnest(
            CASE WHEN len(list_filter(items, lambda item: json_type(item) <> 'OBJECT')) = 0
                THEN list_transform(items, lambda item: item::VARCHAR) ELSE [NULL] END)
        FROM (
            SELECT file_id, CASE WHEN json_valid(body) THEN
                CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END END AS items
            FROM dump_files WHERE layout <> 'lines' AND regexp_matches(body, '\S'))""",
    "dump_time_fields": """
        SELECT file_id, first(name ORDER BY priority, name) AS time_field
        FROM (
            SELECT *, list_position(
                ['publishedat', 'published_at', 'published', 'pubdate', 'publisheddate', 'date',
                 'timestamp', 'collectedat', 'collected_at', 'collected'], lower(name)) AS priority
            FROM (SELECT file_id, unnest(json_keys(record)) AS name FROM dump_records))
        WHERE priority IS NOT NULL
        GROUP BY file_id""",
    "parsed_records": _parse_records_sql(
        "file_id", "dump_records LEFT JOIN dump_time_fields USING (file_id)"
    ),
    "timed_records": _date_parts_sql(
        "parsed_records JOIN (SELECT file_id, delivered_at FROM dump_files) USING (file_id)"
    ),
    "cleaned_records": _clean_headlines_sql("timed_records"),
    "export_lines": rf"""
        SELECT file_id, {_CSV_FIELDS.format("lines[1]")} AS header, lines[2:] AS lines
        FROM (
            SELECT file_id, regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+') AS lines
            FROM csv_files)""",
    "export_records": f"""
        SELECT file_id, len(fields) <> len(header) AS ragged,
            fields[list_position(header, 'id')] AS id,
            fields[list_position(header, 'title')] AS title,
            fields[list_position(header, 'headline')] AS headline,
            fields[list_position(header, 'source')] AS source,
            fields[list_position(header, 'language')] AS language,
            fields[list_position(header, 'published_at')] AS published_at,
            fields[list_position(header, 'collected_at')] AS collected_at,
            fields[list_position(header, 'url')] AS url,
            fields[list_position(header, 'category')] AS category
        FROM (
            SELECT *, {_CSV_FIELDS.format("line")} AS fields
            FROM (SELECT file_id, header, unnest(lines) AS line FROM export_lines))""",
    "dated_exports": _date_parts_sql(
        f"(SELECT *, {parse_time_sql('published_at')} AS published_ts FROM export_records)"
    ),
    "timed_exports": _date_parts_sql(
        f"(SELECT *, {parse_export_time_sql('published_at')} AS published_ts FROM export_records)"
    ),
    "message_records": f"""
        SELECT DISTINCT message_id, received_at, {_AS_OBJECT.format("payload")} AS record,
            'publishedAt' AS time_field
        FROM feed_messages""",
    "parsed_messages": _parse_records_sql("message_id, received_at", "message_records"),
    "timed_messages": _date_parts_sql("parsed_messages"),
    "cleaned_messages": _clean_headlines_sql("timed_messages"),
    "scored_messages": _score_headlines_sql("cleaned_messages"),
}


def statement(select: str, **extra_ctes: str) -> str:
    """Prepend the CTEs that ``select`` depends on, from the shared ones and ``extra_ctes``."""
    required_ctes: list[str] = []
    for name, body in reversed({**_DEFINITIONS, **extra_ctes}.items()):
        if re.search(rf"\b{name}\b", " ".join([select, *required_ctes])):
            required_ctes.insert(0, f"{name} AS MATERIALIZED ({body})")
    return (
        "WITH RECURSIVE " + ",\n".join(required_ctes) + "\n" + select
        if required_ctes
        else select
    )
