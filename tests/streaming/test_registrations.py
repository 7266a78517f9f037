from dataclasses import replace
from datetime import date
from unittest.mock import patch

from pyspark.sql.functions import lit

from learnflow.cli import main
from learnflow.sources.topics import FolderTopic
from learnflow.state.tables import REGISTRATION_QUARANTINE
from learnflow.storage.store import Store, Transaction
from learnflow.streaming.registrations import (
    ACCOUNTS,
    DAILY_ACCOUNTS,
    start_registrations,
)
from learnflow.streaming.runner import JobSettings
from tests.building import make_records_df
from tests.comparing import collect_sorted_rows
from tests.faults import COMMIT_PATH_PATTERN, failing_at


def make_registration_line(user, app, day):
    return f"{user}\t{app}\t2024-03-{day:02} 09:00:00\t"


def test_late_registration_in_new_partition_reassigns_account_after_crash(
    spark, tmp_path
):
    topic = FolderTopic("log", f"{tmp_path}/topic")
    store = Store(spark, f"{tmp_path}/tables")
    command = f"registrations --topic-path {topic.path} --tables {store.folder} --drain".split()
    lines = [
        make_registration_line(1, "a", 5),
        *[make_registration_line(2, "a", 7)] * 2,
        "junk",
        make_registration_line(3, "a", 32),
    ]
    topic.append(make_records_df(lines).coalesce(1))
    main(command)
    extended_table = replace(DAILY_ACCOUNTS, ddl=f"{DAILY_ACCOUNTS.ddl}, remark string")
    with store.transaction() as txn:
        txn.replace(
            extended_table, txn.read(DAILY_ACCOUNTS).withColumn("remark", lit("seen"))
        )

    topic.append(
        make_records_df(
            [make_registration_line("+1", "", 2), make_registration_line(2, "b", 7)],
            partition=17,
        ).coalesce(1)
    )
    with failing_at(COMMIT_PATH_PATTERN.replace(r"\d+", "0*5")):
        main(command)
    main(command)

    assert collect_sorted_rows(store.read(extended_table)) == [
        ("", date(2024, 3, 2), 1, 1, None),
        ("a", date(2024, 3, 7), 1, 1, "seen"),
    ]
    reasons_df = store.read(REGISTRATION_QUARANTINE).select("reason")
    assert collect_sorted_rows(reasons_df) == [("arity",), ("bad_times",)]


def test_stored_accounts_are_looked_up_only_on_reassignment(spark, tmp_path):
    topic = FolderTopic("log", f"{tmp_path}/topic")
    settings = JobSettings(f"{tmp_path}/tables", rate_cap=None, drain=True)

    def append_and_run(partition, *lines):
        topic.append(make_records_df(lines, partition=partition).coalesce(1))
        lookup_patch = patch.object(
            Transaction, "lookup", autospec=True, side_effect=Transaction.lookup
        )
        with lookup_patch as lookup_spy:
            store = start_registrations(spark, topic, settings).wait()
        counts_by_day = {
            dt.day: n_new for _, dt, n_new, _ in store.read(DAILY_ACCOUNTS).collect()
        }
        return counts_by_day, any(
            call.args[1] == ACCOUNTS for call in lookup_spy.call_args_list
        )

    first_line = make_registration_line(1, "a", 5)
    assert append_and_run(0, first_line) == ({5: 1}, False)
    assert append_and_run(
        1,
        first_line,
        make_registration_line(1, "a", 9),
        make_registration_line(2, "a", 6),
    ) == ({5: 1, 6: 1}, False)
    assert append_and_run(2, make_registration_line(2, "a", 5)) == ({5: 2}, True)
