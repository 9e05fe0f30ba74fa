"""End-to-end CLI tests using synthetic dumps."""

import json

import pytest

from newsmill.cli import catalog, main
from newsmill.cli.commands import COMMANDS
from newsmill.periods import Month
from tests.support import table, values, write_files


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str) -> tuple[int, str]:
        capsys.readouterr()
        return main(command.split()), capsys.readouterr().out

    return run_command


@pytest.fixture
def dumps(tmp_path) -> str:
    common_fields = {"title": "Good news!", "language": "en", "source-name": "Wire"}
    records = [
        {"id": n, "publishedAt": f"2020-0{n}-15", **common_fields} for n in (6, 7, 8)
    ]
    return (
        write_files(tmp_path / "in", {"news-1.json": json.dumps(records)})
        + "/news-*.json"
    )


def test_pipeline_from_json_ingest_to_lookup(run, lake, dumps):
    lake_arg = f"--lake {lake.base}"
    assert (
        run(
            f"ingest-json --source {dumps} --target {lake.raw.root} --start 2020-07-01"
        )[0]
        == 0
    )
    assert run(f"clean {lake_arg} --month 2020-07")[0] == 0
    assert run(f"aggregate {lake_arg} --quarter 2020-09")[0] == 0
    assert run(f"validate {lake_arg}")[0] == 0
    assert run(f"datasets {lake_arg}") == (0, "year=2020/quarter=3\n")
    group = {
        "language": "en",
        "source_name": "Wire",
        "article_count": 1,
        "avg_sentiment": 0.0,
    }
    document = json.loads(run(f"lookup 2020 3 {lake_arg}")[1])
    assert document == {"year": 2020, "quarter": 3, "count": 1, "data": [group]}
    assert run(f"lookup 2020 2 {lake_arg}") == (4, "")
    assert "good news" in run(f"preview {lake_arg} --month 2020-07")[1]


def test_scheduled_run_with_custom_scorer(run, lake, dumps):
    command = f"run-month --lake {lake.base} --source {dumps} --run-date 2020-08-01"
    assert run(f"{command} --scorer builtins:bool")[0] == 0
    assert lake.cleaned.partitions() == [Month(2020, 7)]
    assert values(lake.curated.read(), "avg_sentiment") == [1.0]


def test_ingest_csv_loads_synthetic_articles(run, lake, tmp_path):
    folder = tmp_path / "csv"
    assert run(f"generate --output {folder} --count 600")[0] == 0
    assert (
        run(f"ingest-csv --source {folder} --target {lake.raw.root} --month 2021-02")[0]
        == 0
    )
    assert 20 < lake.raw.read().count() < 80 and lake.raw.partitions() == [
        Month(2021, 2)
    ]


def test_maintenance_and_report_commands_on_backfilled_lake(
    spark, run, lake, dumps, tmp_path
):
    lake_arg = f"--lake {lake.base}"
    assert run(f"backfill {lake_arg} --source {dumps} --name history")[0] == 0
    for command in (
        "compact",
        "catch-up --gated",
        "merge-latest",
        "reconcile",
        "load-stats",
    ):
        assert run(f"{command} {lake_arg}")[0] == 0
    [group] = json.loads(run(f"lookup 2020 3 {lake_arg} --by-category")[1])["data"]
    assert (group["category"], group["article_count"]) == (None, 2)
    assert run(f"export-csv {lake_arg} --output {tmp_path}/csv")[0] == 0
    assert (
        run(f"report daily-trend {lake_arg} --end 2020-07 --output {tmp_path}/trend")[0]
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/trend").count() == 2
    assert "publishedAt" in run(f"audit dumps --source {dumps}")[1]


def test_analysis_model_and_query_commands_use_corpus(
    run, lake, dumps, odd_folder, tmp_path
):
    common_args = f"--lake {lake.base} --corpus {odd_folder}"
    model_path = tmp_path / "model"
    assert run(f"backfill --lake {lake.base} --source {dumps}")[0] == 0
    assert "news" in run(f"analyse top-terms {common_args}")[1]
    assert run(f"train categories {common_args} --output {model_path}")[0] == 0
    assert (
        "predicted_category"
        in run(f"apply categories {common_args} --model {model_path}")[1]
    )
    assert "1969" in run(f"query monthly_article_counts --corpus {odd_folder}")[1]


def test_failure_types_have_distinct_exit_codes(run, lake, tmp_path):
    no_timestamp = write_files(tmp_path / "1", {"a.json": '[{"title": "A"}]'})
    assert run(f"ingest-json --source {no_timestamp} --target {lake.raw.root}")[0] == 3
    no_outlet = write_files(
        tmp_path / "2", {"a.json": '[{"title": "A", "date": "2020-07-01"}]'}
    )
    assert (
        run(f"run-month --lake {lake.base} --source {no_outlet} --month 2020-07")[0]
        == 0
    )
    assert run(f"validate --lake {lake.base}")[0] == 5
    assert run(f"aggregate --lake {lake.base} --quarter 2020-07 --gated")[0] == 5


def test_unmatched_source_glob_leaves_stored_files_unchanged(
    run, lake, dumps, tmp_path
):
    lake_arg = f"--lake {lake.base}"
    target_arg = f"--target {lake.raw.root}"
    assert run(f"backfill {lake_arg} --source {dumps}")[0] == 0
    files_before = sorted((tmp_path / "lake").rglob("*"))
    for command in (
        f"run-month {lake_arg} --month 2020-07",
        f"backfill {lake_arg}",
        f"backfill {lake_arg} --name history",
        f"ingest-json {target_arg} --overwrite",
        f"ingest-csv {target_arg} --month 2020-07",
    ):
        assert run(f"{command} --source {dumps.replace('.json', '.jsno')}")[0] == 3
    assert sorted((tmp_path / "lake").rglob("*")) == files_before
    assert (
        run(f"purge-outlet Wire {lake_arg}")[0] == 0 and lake.curated.read().isEmpty()
    )


@pytest.mark.parametrize(
    "line",
    [
        "clean --lake x --month 2020-13",
        "run-month --lake x --source y",
        "backfill --lake x --source y --start 2021-01 --end 2020-01",
        "ingest-json --source x --target y --sample 0",
        "ingest-json --source x --target y --s3-access-key half-a-pair",
    ],
)
def test_invalid_arguments_are_rejected(line):
    with pytest.raises(SystemExit) as exc_info:
        main(line.split())
    assert exc_info.value.code == 2


def test_readme_lists_every_command_and_query(request):
    readme = (request.config.rootpath / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in (*COMMANDS, *catalog.QUERIES) if f"`{name}`" not in readme
    ] == []
