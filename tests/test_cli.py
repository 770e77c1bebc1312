import pytest

from footfall import catalog
from footfall.cli import main
from footfall.incremental.daily_conversion import DailyConversion
from footfall.incremental.session_summaries import SessionSummaries
from footfall.session import build_session
from footfall.sources.tables import SESSIONS, VIEWS
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_views_from_routes,
    write_data_set,
    write_rows,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def places(tmp_path):
    sessions = [(1, make_timestamp("2013-01-01"), "gsearch", None, None, None, None)]
    data = write_data_set(
        tmp_path / "data",
        {SESSIONS: sessions, VIEWS: make_views_from_routes(["/a", "/b", "/a"])},
    )
    return ["--data", data, "--output", str(tmp_path / "out")]


def test_list_describes_all_reports_jobs_and_streams(capsys):
    assert main(["list"]) == 0
    lines = [line.split(maxsplit=2) for line in capsys.readouterr().out.splitlines()]
    assert {name for _, name, _ in lines} == {
        *catalog.REPORTS,
        *catalog.JOBS,
        *catalog.STREAMS,
    }


def test_report_is_written_and_printed(spark, places, capsys):
    assert main(["report", "top_pages", *places]) == 0
    assert "/a" in capsys.readouterr().out
    assert_same_rows(
        spark.read.parquet(f"{places[-1]}/top_pages"), [("/a", 2), ("/b", 1)]
    )


def test_job_writes_output_table(spark, places):
    assert main(["job", "session_facts", *places]) == 0
    assert spark.read.parquet(f"{places[-1]}/session_facts").first().page_count == 3


@pytest.mark.parametrize(("flags", "shown"), [([], "true"), (["--no-resume"], "false")])
def test_no_resume_flag_disables_resume(places, monkeypatch, capsys, flags, shown):
    def stub_job(spark, data, output, resume):
        return spark.sql("SELECT :resume AS resumed", {"resume": resume})

    monkeypatch.setitem(catalog.JOBS, "run_all_reports", stub_job)
    assert main(["job", "run_all_reports", *places, *flags]) == 0
    assert shown in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "table"),
    [("merge-views", SessionSummaries), ("refresh-days", DailyConversion)],
)
def test_incremental_command_updates_stored_table(spark, places, command, table):
    assert main([command, *places]) == 0
    assert table(spark, places[-1]).result().count() == 1


def test_stream_processes_pending_inbox_files(places, tmp_path, capsys):
    write_rows(
        tmp_path / "inbox" / VIEWS.name / "1.parquet",
        VIEWS,
        make_views_from_routes(["/arrived"]),
    )
    assert (
        main(["stream", "entry_bounce", *places, "--inbox", str(tmp_path / "inbox")])
        == 0
    )
    assert "/arrived" in capsys.readouterr().out


def test_missing_input_prints_one_line_error(tmp_path, capsys):
    assert main(["report", "top_pages", "--data", str(tmp_path)]) == 1
    assert capsys.readouterr().err.startswith(
        "footfall: Table website_pageviews is missing"
    )


def test_explicit_config_overrides_local_defaults(spark):
    key = "spark.sql.files.openCostInBytes"
    default = spark.conf.get(key)
    try:
        assert build_session({key: "3m"}).conf.get(key) == "3m"
    finally:
        spark.conf.set(key, default)
