import random

import pytest

from learnflow.storage import archive as archive_module
from learnflow.storage.archive import Archive
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.faults import failing_at
from tests.odd_rows import EDGE_CASE_LINES

DAYS = ("20240301", "20240302")
LINES = sorted(
    (day, line) for day in DAYS for line in EDGE_CASE_LINES * 2 if line is not None
)


@pytest.fixture
def open_archive(spark, tmp_path):
    return lambda: Archive(spark, str(tmp_path), "log")


def append(archive, lines=LINES, note=None):
    archive.append(make_df("dt string, line string", lines).coalesce(2), note)


def test_lines_round_trip_through_snappy_files(open_archive):
    archive = open_archive()
    append(archive)
    assert collect_sorted_rows(archive.read()) == LINES
    assert all(entry.name.endswith(".snappy") for entry in archive.files_of(DAYS[0]))


def test_append_preserves_existing_files(open_archive):
    archive = open_archive()
    append(archive)
    original_files = set(archive.files_of(DAYS[0]))
    append(archive, [(DAYS[0], "more")])
    assert original_files < set(archive.files_of(DAYS[0]))


def test_date_range_read_prunes_partitions(open_archive):
    archive = open_archive()
    append(archive)
    assert all(
        f"dt={DAYS[1]}" in path for path in archive.read(first_day=DAYS[1]).inputFiles()
    )
    assert (
        collect_sorted_rows(archive.read(last_day=DAYS[0])) == LINES[: len(LINES) // 2]
    )
    assert collect_sorted_rows(archive.read("20250101")) == []


@pytest.mark.parametrize(
    ("moment", "counts"), [("/_appends/", False), (f"/dt={DAYS[1]}/", True)]
)
def test_interrupted_append_is_atomic_after_recovery(open_archive, moment, counts):
    with failing_at(moment):
        append(open_archive(), note="batch")
    reopened_archive = open_archive()
    assert reopened_archive.finish_appends() == (["batch"] if counts else [])
    assert collect_sorted_rows(reopened_archive.read()) == (LINES if counts else [])


@pytest.mark.parametrize(
    "moment", ["/_compactions/", f"=log/dt={DAYS[1]}/", f"/_retired/.*/dt={DAYS[1]}/"]
)
def test_interrupted_compaction_recovers_without_data_loss_or_duplicates(
    open_archive, moment
):
    archive = open_archive()
    append(archive)
    append(archive)
    original_file_count = len(archive.files_of(DAYS[1]))
    with failing_at(moment):
        archive.compact()
    assert collect_sorted_rows(archive.read()) == sorted(LINES * 2)

    open_archive().compact()
    assert collect_sorted_rows(archive.read()) == sorted(LINES * 2)
    assert len(archive.files_of(DAYS[1])) == 1 < original_file_count


def test_partition_larger_than_target_size_compacts_to_multiple_files(open_archive):
    archive, rng = open_archive(), random.Random(11)
    lines = [(DAYS[0], rng.randbytes(50).hex()) for _ in range(600)]
    for start in range(6):
        append(archive, lines[start::6])
    archive.compact(target_bytes=25_000)
    file_sizes = [entry.size for entry in archive.files_of(DAYS[0])]
    assert file_sizes == pytest.approx([20_000] * 3, rel=0.3)
    assert collect_sorted_rows(archive.read()) == sorted(lines)


def test_compaction_preserves_original_files_on_content_mismatch(
    open_archive, monkeypatch
):
    archive = open_archive()
    append(archive)
    append(archive)
    original_files = archive.files_of(DAYS[0])
    original_write = archive_module.write_file_per_task

    def lossy_write(lines_df, *args, **kwargs):
        original_write(lines_df.filter("line != ''"), *args, **kwargs)

    monkeypatch.setattr(archive_module, "write_file_per_task", lossy_write)
    with pytest.raises(RuntimeError, match="changed the lines"):
        archive.compact()
    assert archive.files_of(DAYS[0]) == original_files
