import math
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col, isnull, lit

from footfall import Clickstream, catalog
from footfall.jobs import derived_tables, load, studies
from footfall.jobs.publish import publish_reports
from footfall.operators import skew
from footfall.operators.sessions import is_in_sample
from footfall.plans import channels, content
from footfall.sources.clickstream import InputError
from footfall.sources.tables import EXPORTS, ORDERS, SESSIONS, VIEWS
from tests import awkward_shop
from tests.support import (
    Stop,
    assert_matches_sql,
    assert_same_rows,
    make_timestamp,
    make_dataframe,
    get_physical_plan,
    run_reference_query,
    recorded_writes,
    collect_sorted_rows,
    find_shuffles_with_column,
    make_views_from_routes,
    write_data_set,
)

STUDIES = [
    studies.site_content_reports,
    studies.channel_portfolio_reports,
    studies.board_review_reports,
    studies.run_all_reports,
]


def test_reports_share_their_scans_and_equal_those_run_alone(
    spark, tmp_path, as_if_large
):
    # Made-up rows, with nulls and with repeated session ids whose values disagree.
    paid = ("gsearch", "nonbrand", "ad", "mobile", None)
    untagged = (None, None, "ad", None, None)
    starts = {
        1: "2012-07-01",
        2: "2012-08-25",
        3: "2014-01-05",
        4: "2014-01-06",
        5: "2013-05-01",
    }
    sessions = [(n, make_timestamp(day), *paid) for n, day in starts.items()]
    sessions += [
        (6, make_timestamp("2012-07-02"), *paid),
        (6, make_timestamp("2012-07-30"), *paid),
    ]
    sessions += [(7, make_timestamp("2012-07-02"), *untagged), (8, None, *paid)]
    seen = [
        ("2012-07-01", 1, "/home"),
        ("2013-01-01", 1, "/cart"),
        ("2012-08-25", 2, "/lander-1"),
        ("2014-01-05", 3, "/lander-2"),
        ("2014-01-06", 4, "/shipping"),
        ("2012-07-03", 5, "/home"),
        ("2012-07-02", 6, None),
        ("2012-07-02", 7, "/home"),
        (None, 8, "/products"),
        ("2012-07-04", 8, "/lander-1"),
        ("2012-07-02", None, "/home"),
    ]
    views = [
        (n, day and make_timestamp(day), session, url)
        for n, (day, session, url) in enumerate(seen)
    ]
    orders = [
        (n, make_timestamp("2012-09-01"), session, None)
        for n, session in enumerate([1, 2, 2, 6, None])
    ]
    exports = {SESSIONS: sessions * 2, VIEWS: views * 2, ORDERS: orders * 2}
    data = write_data_set(tmp_path / "data", exports)
    output = str(tmp_path / "out")
    with recorded_writes() as writes:
        studies.run_all_reports(spark, data, output)

    def readers(table):
        scan = re.compile(rf"Location: .*/{table.name}\.parquet")
        return [
            w
            for w in writes
            if scan.search(w.plan) and "InMemoryRelation" not in w.plan
        ]

    assert [len(readers(table)) for table in (VIEWS, SESSIONS, ORDERS)] == [8, 3, 3]
    shared = [write.path for write in writes if not write.path.startswith(output)]
    assert not any(Path(path.removeprefix("file:")).exists() for path in shared)
    for report in studies.ALL_REPORTS:
        written = spark.read.parquet(f"{output}/{report.__name__}")
        alone = report(spark, data)
        assert written.dtypes == alone.dtypes
        assert_same_rows(written, alone)


def test_nothing_is_written_if_a_table_is_missing(spark, tmp_path):
    with pytest.raises(InputError, match="website_sessions"):
        studies.run_all_reports(spark, str(tmp_path / "nowhere"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_a_stopped_run_finishes_only_what_is_left(spark, tmp_path):
    data = write_data_set(
        tmp_path / "data", {VIEWS: make_views_from_routes(["/a", "/b"], ["/a"])}
    )
    runs = Counter()

    def steady(spark, data):
        runs["steady"] += 1
        return content.top_pages(spark, data)

    def flaky(spark, data):
        runs["flaky"] += 1
        depths = content.session_depth(spark, data)
        return depths.filter(
            isnull(assert_true(col("pvc") <= runs["flaky"], "stopped"))
        )

    def run():
        return publish_reports(
            spark, data, str(tmp_path), [steady, flaky], [VIEWS], resume=True
        )

    with pytest.raises(Exception, match="stopped"):
        run()
    assert_same_rows(run(), [("steady", 2), ("flaky", 2)])
    assert runs == {"steady": 1, "flaky": 2}
    run()
    assert runs == {"steady": 2, "flaky": 3}

    write_data_set(
        tmp_path / "data", {VIEWS: make_views_from_routes(["/a", "/b", "/c"])}
    )
    assert_same_rows(run(), [("steady", 3), ("flaky", 1)])


@pytest.mark.parametrize("in_catalog", [False, True])
def test_a_stopped_run_is_not_resumed_on_changed_input(spark, tmp_path, in_catalog):
    def data_with(views):
        if not in_catalog:
            return write_data_set(tmp_path / "data", {VIEWS: views})
        make_dataframe(spark, VIEWS, views).createOrReplaceGlobalTempView(VIEWS.name)
        return "catalog:global_temp"

    def stopping(spark, data):
        raise Stop

    def run(views, *more):
        reports = [content.top_pages, *more]
        return publish_reports(
            spark, data_with(views), str(tmp_path), reports, [VIEWS], resume=True
        )

    with pytest.raises(Stop):
        run(make_views_from_routes(["/a"]), stopping)
    assert_same_rows(run(make_views_from_routes(["/a", "/b"])), [("top_pages", 2)])


@pytest.mark.parametrize(
    ("job", "folder"),
    [(load.load_clickstream, "clean"), (derived_tables.sample_sessions, "sample")],
)
def test_a_derived_data_set_serves_the_reports_that_need_settings(
    spark, tmp_path, job, folder
):
    sessions = [(n, make_timestamp("2013-01-01"), *[None] * 5) for n in range(1, 101)]
    exports = {
        SESSIONS: sessions,
        VIEWS: make_views_from_routes(*[["/billing", "/cart"]] * 100),
    }
    job(
        spark,
        write_data_set(tmp_path / "data", exports | awkward_shop.CONFIG_ROWS),
        str(tmp_path),
    )
    names = "defined_funnels ordered_funnels session_channels page_test_readout page_test_progress"
    for name in names.split():
        assert catalog.REPORTS[name](spark, str(tmp_path / folder)).collect()


@pytest.mark.parametrize(
    ("job", "folder"),
    [(load.load_clickstream, "clean"), (derived_tables.sample_sessions, "sample")],
)
def test_a_job_refuses_to_replace_its_input(spark, tmp_path, job, folder):
    with pytest.raises(InputError, match="would replace the input"):
        job(spark, write_data_set(tmp_path / folder, {}), f"file://{tmp_path}/")


def test_load_accounts_for_every_row(spark, any_data):
    assert_matches_sql(
        load.load_clickstream(spark, any_data), load.load_clickstream, any_data
    )


def test_loading_shuffles_the_views_once(spark, awkward_data):
    with recorded_writes() as writes:
        load.load_clickstream(spark, awkward_data)
    (plan,) = (write.plan for write in writes if f"/clean/{VIEWS.name}" in write.path)
    assert len(find_shuffles_with_column(plan, "pageview_url")) == 1


def test_loading_counts_hot_copies_and_trusts_no_hash(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_IDS", 1)
    sessions = [(n, make_timestamp("2013-01-01"), *[None] * 5) for n in range(1, 101)]
    views = make_views_from_routes(*[["/a"]] * 300)
    data = write_data_set(
        tmp_path, {SESSIONS: sessions, VIEWS: views + views[:1] * 20_000}
    )
    assert_matches_sql(load.load_clickstream(spark, data), load.load_clickstream, data)


def test_loading_twice_leaves_clean_tables_and_a_quarantine_that_add_up(
    spark, awkward, tmp_path
):
    load.load_clickstream(spark, awkward.location, str(tmp_path))
    outcomes = load.load_clickstream(spark, awkward.location, str(tmp_path))
    clean = Clickstream(spark, str(tmp_path / "clean"))
    for table in EXPORTS:
        loaded = clean.read(table).withColumn("reason", lit("loaded"))
        kept = loaded.unionByName(
            spark.read.parquet(f"{tmp_path}/quarantine/{table.name}")
        )
        assert_same_rows(kept.select(table.columns), awkward.read(table).distinct())
        counted = outcomes.filter(col("table_name") == table.name).filter(
            "outcome != 'repeat'"
        )
        assert_same_rows(
            kept.groupBy("created_date", "reason").count(), counted.drop("table_name")
        )

    report = channels.mobile_share(spark, clean.location)
    assert "PartitionFilters: [isnotnull(created_date" in get_physical_plan(report)
    assert_matches_sql(report, channels.mobile_share, awkward.location)


def test_session_facts_replace_an_earlier_table(spark, any_data, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "session_facts"))
    facts = derived_tables.session_facts(spark, any_data, str(tmp_path))
    assert_matches_sql(facts, derived_tables.session_facts, any_data)
    assert_same_rows(spark.read.parquet(str(tmp_path / "session_facts")), facts)


def test_a_sample_holds_about_a_tenth_of_the_sessions_whole(spark, any_data, tmp_path):
    chosen = collect_sorted_rows(
        derived_tables.sample_sessions(spark, any_data, str(tmp_path))
    )
    everyone = run_reference_query(
        any_data,
        """SELECT website_session_id, coalesce(pvc, 0), bought, years_months
           FROM $sessions_with_orders LEFT JOIN $session_depth USING (website_session_id)""",
    )
    months = {row[:3]: row[3] for row in everyone}
    drawn = Counter(months[row] for row in chosen) + Counter(all=len(chosen))
    for month, size in (Counter(months.values()) + Counter(all=len(months))).items():
        assert abs(drawn[month] - size / 10) <= 2 + 1.5 * math.sqrt(size)

    sample = Clickstream(spark, str(tmp_path / "sample"))
    sample.require(*EXPORTS)
    assert [sample.read(table).count() for table in (SESSIONS, VIEWS, ORDERS)] == [
        len(chosen),
        sum(row[1] for row in chosen),
        sum(row[2] for row in chosen),
    ]


def test_samples_nest_and_differ_by_seed(spark):
    ids = spark.range(20_000).toDF("website_session_id")
    assert ids.filter(is_in_sample(0.1) & ~is_in_sample(0.3)).isEmpty()
    in_both = ids.filter(is_in_sample(0.5) & is_in_sample(0.5, seed=1))
    assert in_both.count() == pytest.approx(5_000, abs=300)
    assert [ids.filter(is_in_sample(fraction)).count() for fraction in (0, 1)] == [
        0,
        20_000,
    ]
