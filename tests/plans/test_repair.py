import math

from learnflow.plans.repair import OPEN_PROBLEMS, REPAIRS, mastery_repair_job
from learnflow.state.tables import DETAIL
from learnflow.storage.store import Store
from tests.building import write_input_tables, make_df
from tests.comparing import collect_sorted_rows


def test_repair_is_logged_preserves_other_columns_and_is_idempotent(spark, tmp_path):
    history_rows = [(user, 2, 3, "a,b,c", "t", "t") for user in (1, 4)]
    data_dir = write_input_tables(tmp_path, qz_point_history=history_rows)
    output_dir = str(tmp_path / "out")
    metrics = [(1, 2, 0.5), (2, 2, math.nan), (3, 0, 0.5), (5, 2, 0.5)]
    detail_rows = [
        (user, 2, 3, n, 6, 1, rate, 0.1, "t", "t", "note") for user, n, rate in metrics
    ]
    make_df(f"{DETAIL.ddl}, remark string", detail_rows).write.parquet(
        f"{data_dir}/{DETAIL.name}.parquet"
    )

    outcomes = [
        [row[1] for row in collect_sorted_rows(result_df.select("userid", "outcome"))]
        for result_df in (
            mastery_repair_job(spark, data_dir, output_dir, now)
            for now in ("now", "later")
        )
    ]

    assert outcomes[0] == ["repaired", "repaired", "unrepairable", "kept"]
    assert outcomes[1] == ["kept", "kept", "unrepairable", "kept"]
    snapshot = Store(spark, f"{output_dir}/mastery_repair").snapshot()
    assert collect_sorted_rows(snapshot.read(snapshot.tables[DETAIL.name])) == [
        (1, 2, 3, 2, 3, 1, 0.5, 0.05, "t", "now", "note"),
        (2, 2, 3, 2, 6, 1, 0.5, 0.1, "t", "now", "note"),
        *detail_rows[2:],
    ]
    repairs_df = snapshot.read(REPAIRS).select(
        "userid", "repaired_at", "old.qz_count", "new.qz_count"
    )
    assert collect_sorted_rows(repairs_df) == [(1, "now", 6, 3), (2, "now", 6, 6)]
    problems = collect_sorted_rows(snapshot.read(OPEN_PROBLEMS))
    assert problems == [(3, 2, 3, "unrepairable"), (4, 2, 3, "no_detail")]
