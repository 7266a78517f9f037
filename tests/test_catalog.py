from pathlib import Path

from learnflow.catalog import discover_jobs


def test_all_jobs_are_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in discover_jobs() if f"| `{name}` |" not in jobs_doc] == []


def test_job_discovery_excludes_helpers():
    assert {"read_attempts", "_transitions", "start_mastery"}.isdisjoint(
        discover_jobs()
    )
