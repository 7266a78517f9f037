"""Test that batch jobs that write tables are safe to rerun."""

from datetime import timedelta

import pytest
from learnflow.plans.archive import ARCHIVE_QUARANTINE, DAILY_PAGES, reprocess_pages
from learnflow.plans.engagement import learner_daily_activity
from learnflow.storage.archive import Archive
from learnflow.storage.store import Store
from tests.building import (
    BASE_TIME,
    write_input_tables,
    make_exercise_line,
    make_df,
    make_page_line,
    records,
)
from tests.comparing import collect_sorted_rows


def test_daily_activity_overwrites_only_dates_present_in_input(spark, tmp_path):
    monday = BASE_TIME
    tuesday = BASE_TIME + timedelta(days=1)

    def run_job(run_name, *answers):
        log = [
            records([make_exercise_line(user)], user, start=day)[0]
            for user, day in answers
        ]
        data_dir = write_input_tables(
            tmp_path / run_name, qz_log=log, page_log=[], course_learn_log=[]
        )
        return learner_daily_activity(spark, data_dir, str(tmp_path / "output"))

    run_job("first", (1, monday), (2, tuesday))
    activity_df = run_job("corrected", (3, tuesday))
    assert collect_sorted_rows(activity_df.select("userid", "dt")) == [
        (1, monday.date()),
        (3, tuesday.date()),
    ]


def test_reprocessing_overwrites_only_requested_dates(spark, tmp_path):
    archive = Archive(spark, str(tmp_path), "pages")
    store = Store(spark, str(tmp_path / "tables"))
    lines = [
        (day, line)
        for day in ("20240301", "20240302")
        for line in (make_page_line(), "junk") * 2
    ]
    archive.append(make_df("dt string, line string", lines))
    stale_df = make_df(DAILY_PAGES.ddl, [("20240301", 9, 5), ("20240302", 9, 5)])
    with store.transaction() as txn:
        txn.replace(DAILY_PAGES, stale_df)

    reprocessed_df = reprocess_pages(archive, store, "20240302", "20240302")

    assert collect_sorted_rows(reprocessed_df) == [("20240302", 1, 2, 2)]
    assert collect_sorted_rows(store.read(DAILY_PAGES)) == [
        ("20240301", 9, 5),
        ("20240302", 1, 2),
    ]
    assert collect_sorted_rows(store.read(ARCHIVE_QUARANTINE)) == [
        ("20240302", "junk", "malformed_json", 2)
    ]
