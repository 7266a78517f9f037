from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, concat, create_map, length, lit, when

import corpus_pipeline
from learnflow.storage.workspace import materialised
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    replace_random_words,
    generate_text,
)


def table(spark, rows):
    source = when(col("doc_id") % 3 > 0, concat(lit("s"), col("doc_id") % 3))
    notes = create_map(lit("lang"), lit("en"))
    return documents(spark, rows).withColumns(
        {"odd.notes": notes, "source": source, "n_chars": length("text").cast("long")}
    )


def test_each_stage_processes_previous_stage_output(spark):
    article = generate_text("story", 300)
    footer = "all rights reserved"
    rows = [
        (1, f"{article}\n{footer}"),
        (2, f"{generate_text(2, 80)}\n{footer}"),
        (3, replace_random_words(article, 0, 2)),
    ]
    rows += [(4, "spam " * 99), (5, article), *make_edge_case_rows()]
    docs, stage_outputs = table(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage_outputs[name] = materialised(stage(spark, docs, "unused"))

    def collect_texts(stage_name):
        return dict(
            collect_sorted_rows(
                stage_outputs[stage_name]
                .filter("doc_id BETWEEN 1 AND 5")
                .select("doc_id", "text")
            )
        )

    assert collect_texts("quality_rules") == {
        doc_id: text for doc_id, text in rows[:5] if doc_id != 4
    }
    assert collect_texts("line_dedup") == {
        1: rows[0][1],
        2: generate_text(2, 80),
        3: rows[2][1],
        5: "",
    }
    assert set(collect_texts("jaccard_join")) == {1, 2, 5}
    for name in list(stage_outputs)[:-1]:
        assert stage_outputs[name].dtypes == table(spark, []).dtypes
        assert stage_outputs[name].filter("n_chars != length(text)").isEmpty()
    mixed_ids = collect_sorted_rows(stage_outputs["source_mixing"].select("doc_id"))
    assert mixed_ids.count((1,)) == 2
    assert collect_sorted_rows(docs.filter("piece = 0").select("doc_id")) == mixed_ids


@pytest.mark.parametrize("rows", [[], [(1, "too short")]])
def test_empty_or_fully_filtered_corpus_returns_no_rows(spark, tmp_path, rows):
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_rerun_resumes_after_completed_stages(spark, tmp_path, monkeypatch):
    table(spark, [(1, "text")]).write.parquet(str(tmp_path / "documents.parquet"))
    first_stage = Mock(side_effect=lambda spark, docs, sf_dir: docs)
    second_stage = Mock(side_effect=[OSError("made-up outage"), spark.range(3)])
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(OSError, match="outage"):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").count() == 3
    first_stage.assert_called_once()
