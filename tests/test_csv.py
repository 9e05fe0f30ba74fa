"""CSV read and write tests. All exports are synthetic, and ragged rows are intentional."""

import csv
import io
import random
from collections import Counter
from pathlib import Path

import pytest

from newsmill.operators.cleaning import filter_valid_publication_times
from newsmill.periods import Month
from newsmill.plans.ingest import ingest_csv
from newsmill.quality.deliveries import audit_exports
from newsmill.schema import CATEGORIES, EXPORT_COLUMNS
from newsmill.serving.csv_export import as_export_records, write_csv
from newsmill.sources.exports import read_exports
from newsmill.sources.synthetic import HEADLINES, LANGUAGES, synthetic_articles
from tests.support import article, to_multiset, table, values, write_files


def generate_edge_case_texts(count: int) -> list[str]:
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "#",
        "\t",
        "a",
        "ж",
        "😀",
        "\u2028",
    ]
    rng = random.Random(1)
    return ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(count)]


def test_read_with_per_file_headers_matches_python_csv(spark, tmp_path):
    rng = random.Random(2)
    texts = generate_edge_case_texts(500)
    files = {}
    expected = Counter()
    for file_index in range(30):
        header = rng.sample([*EXPORT_COLUMNS, "extra"], rng.randint(1, 10))
        records = [
            rng.choices(texts, k=rng.randint(0, 11)) for _ in range(rng.randrange(20))
        ]
        buffer = io.StringIO(newline="")
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerows([header, *records])
        files[f"{file_index}.csv"] = buffer.getvalue()
        for fields in filter(None, records):
            row = dict(zip(header, fields))
            expected[tuple(row.get(column) or None for column in EXPORT_COLUMNS)] += 1
    source = write_files(tmp_path / "in", files)
    assert to_multiset(read_exports(spark, source), *EXPORT_COLUMNS) == expected


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_large_exports_are_split_across_tasks_at_any_line(
    spark, tmp_path, settings, ending
):
    titles = [
        "plain",
        '"two\nlines"',
        '"a ""b""\r\n\n,""\nc"',
        '"' + "long\n" * 300 + '"',
        '""',
    ]
    records = [f"{n},{titles[n % 5]}" + ',"x\ny"' * (n % 2) for n in range(60)]
    headers = {"a.csv": "\ufeffid,title,url", "b.csv": ending + "title,id"}
    files = {
        name: ending.join([header, "", *records]) for name, header in headers.items()
    }
    source = write_files(tmp_path / "in", {**files, "small.csv": "id\n1"})
    settings({"spark.sql.files.maxPartitionBytes": 700})
    split_rows = to_multiset(read_exports(spark, source, whole_bytes=700))
    assert (
        split_rows == to_multiset(read_exports(spark, source))
        and split_rows.total() == 121
    )


def test_unescaped_quote_parsing_matches_python_csv_at_any_file_size(
    spark, tmp_path, settings
):
    rng = random.Random(3)
    files = {}
    expected = Counter()
    tokens = [
        '55" screen',
        '"',
        '""',
        ',"',
        '",',
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        "a",
        "ж ",
    ]
    for file_index in range(6):
        body = "".join(rng.choices(tokens, k=1500))
        files[f"{file_index}.csv"] = text = (
            f'\ntitle,"two\nlines",id\n{body}a"\nlast,,1'
        )
        header, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
        rows = [dict(zip(header, fields)) for fields in records]
        expected.update((row["title"] or None, row.get("id") or None) for row in rows)
    source = write_files(tmp_path / "in", files)
    settings({"spark.sql.files.maxPartitionBytes": 300})
    for whole_bytes in (0, 1 << 20):
        assert (
            to_multiset(
                read_exports(spark, source, whole_bytes=whole_bytes), "title", "id"
            )
            == expected
        )


def test_truncated_quoted_field_parses_consistently_at_any_file_size(spark, tmp_path):
    # Synthetic exports, intentionally truncated.
    bodies = [
        f'{bom}title\nwhole\n"cut\né{end}'
        for bom in ("", "\ufeff")
        for end in ("", "\n")
    ]
    source = write_files(
        tmp_path / "in", {f"{n}.csv": body for n, body in enumerate(bodies)}
    )
    for whole_bytes in (0, 1 << 20):
        titles = to_multiset(
            read_exports(spark, source, whole_bytes=whole_bytes), "title"
        )
        assert titles == {("whole",): 4, ("cut\né",): 2, ("cut\né\n",): 2}


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    title = 'a "b",\n' * 200_000
    source = write_files(
        tmp_path / "in", {"a.csv": 'title\n"' + title.replace('"', '""') + '"'}
    )
    assert read_exports(spark, source).first().title == title


def test_export_round_trip(spark, tmp_path):
    texts = generate_edge_case_texts(400)
    articles = table(
        spark, "articles", [article(7, title=text, category=text) for text in texts]
    )
    files = write_csv(
        as_export_records(articles), str(tmp_path / "out"), records_per_file=40
    )
    expected = Counter(
        ("article_00000007", text or None, text or None) for text in texts
    )
    assert (
        to_multiset(read_exports(spark, files), "id", "title", "category") == expected
    )

    python_csv_titles = Counter()
    for file in Path(tmp_path / "out").glob("*.csv"):
        with file.open(encoding="utf-8", newline="") as csv_file:
            python_csv_titles.update(row["title"] for row in csv.DictReader(csv_file))
    assert python_csv_titles == Counter(texts)


def test_ingest_overwrites_only_target_month_even_with_no_valid_rows(lake, tmp_path):
    body = "published_at,id,source\n2021-01-31T23:59:59Z,article_00000012, W \n2021-02-01T00:00:00Z,x,"
    valid_source = write_files(tmp_path / "full", {"a.csv": body})
    ingest_csv(lake.raw, valid_source)
    assert ingest_csv(lake.raw, valid_source, Month(2021, 1)).total == 1
    stored = to_multiset(lake.raw.read(), "article_id", "source_name", "month")
    assert set(stored) == {(12, " W ", 1), (None, None, 2)}

    date_only_source = write_files(
        tmp_path / "loose", {"a.csv": "published_at\n2021-01-05\n"}
    )
    assert ingest_csv(lake.raw, date_only_source, Month(2021, 1)).emptied == (
        Month(2021, 1),
    )
    assert values(lake.raw.read(), "month") == [2]


def test_uniform_exports_are_split_across_tasks(spark, tmp_path, settings):
    body = "title,id\n" + "".join(f'"A, ""{n}""",{n}\n' for n in range(500))
    source = write_files(tmp_path / "in", {"a.csv": body})
    settings({"spark.sql.files.maxPartitionBytes": 1000})
    split_df = read_exports(spark, source, uniform=True)
    assert split_df.rdd.getNumPartitions() > 1
    assert to_multiset(split_df) == to_multiset(read_exports(spark, source))


def test_uniform_read_fails_on_header_mismatch(spark, tmp_path):
    source = write_files(
        tmp_path / "in", {"a.csv": "id,title\n1,A", "b.csv": "title,id\nB,2"}
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_exports(spark, source, uniform=True).collect()


def test_audit_counts_ragged_records_and_timestamp_formats(spark):
    header = ",".join(reversed(EXPORT_COLUMNS))
    body = 'published_at,id\n2021-01-01T00:00:00Z,"a\nb"\n\n 2021-01-01T00:00:00Z\nsoon,1,2\n'
    exports = spark.createDataFrame(
        enumerate([header, body, ""]), "file_id long, body string"
    )
    audit = audit_exports(exports)
    assert set(to_multiset(audit)) == {
        (0, "", 0, 0, 0, 0, 0),
        (1, "category,collected_at,headline,language,source,title,url", 3, 2, 1, 1, 1),
        (2, ",".join(sorted(EXPORT_COLUMNS)), 0, 0, 0, 0, 0),
    }


def test_synthetic_articles_cover_full_year_and_are_deterministic_per_seed(spark):
    articles = synthetic_articles(spark, 3000, year=2040, seed=1)
    lag_expr = (
        "timestampdiff(SECOND, published_ts, to_timestamp(collected_at)) / 3600 AS lag"
    )
    rows = filter_valid_publication_times(articles).selectExpr("*", lag_expr).collect()
    assert len({row.id for row in rows}) == 3000
    assert {(row.year, row.month) for row in rows} == {
        (2040, month) for month in range(1, 13)
    }
    assert {row.lag for row in rows} == set(range(1, 25))
    assert {row.language for row in rows} == set(LANGUAGES)
    assert {row.category for row in rows} == set(CATEGORIES)
    assert all(
        row.headline in HEADLINES.get(row.language, HEADLINES["en"]) for row in rows
    )
    assert to_multiset(articles) == to_multiset(
        synthetic_articles(spark, 3000, year=2040, seed=1)
    )
    assert to_multiset(articles) != to_multiset(
        synthetic_articles(spark, 3000, year=2040, seed=2)
    )
