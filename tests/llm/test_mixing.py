import random
from fractions import Fraction

import pytest

from learnflow.llm.apportionment import allocate_capped_shares, sainte_lague
from learnflow.llm.documents import word_count
from learnflow.llm.mixing import MixSettings, mix_documents, plan_mix
from learnflow.llm.queries import MIX_SETTINGS, MIX_WEIGHTS, source_mix
from tests.comparing import as_pandas, collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_rows,
    documents,
    generate_text,
    words_of,
)

DOCS_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"


@pytest.mark.parametrize("seed", range(40))
def test_sainte_lague_matches_sequential_seat_allocation(seed):
    rng = random.Random(seed)
    votes = [
        1,
        *(rng.choice([0, 1, 3, 5, rng.randrange(999)]) for _ in range(seed % 9)),
    ]
    seats = rng.randrange(80)
    allocation = [0] * len(votes)
    for _ in range(seats):
        allocation[
            max(
                range(len(votes)),
                key=lambda n: Fraction(votes[n], 2 * allocation[n] + 1),
            )
        ] += 1
    assert sainte_lague(votes, seats) == allocation


def test_excess_is_redistributed_until_no_cap_is_exceeded():
    weights = [*map(Fraction, [5, 2, 1, 0])]
    caps = [*map(Fraction, [10, 30, 1000, 7])]
    assert allocate_capped_shares(Fraction(80), weights, caps) == [10, 30, 40, 0]


@pytest.fixture(scope="module")
def corpus(spark):
    sources = ["hot", "hot", "hot", "Z", "é", None]
    rows = [
        (n, " " + generate_text(n, 50 + n % 400), sources[n % 6])
        for n in range(1000, 4000)
    ]
    rows += [(*row, "odd") for row in make_edge_case_rows()]
    return documents(spark, [*rows, (1, "", "")], DOCS_WITH_SOURCE_SCHEMA)


def test_mix_matches_planned_word_count_per_source(corpus):
    plan = as_pandas(
        plan_mix(corpus, word_count("text"), MIX_WEIGHTS, MIX_SETTINGS).selectExpr(
            "coalesce(row.source, 'null') AS source", "size", "target", "taken"
        )
    )
    assert len(plan) == corpus.count() and (plan["taken"] <= 2 * plan["size"]).all()
    assert (plan["taken"] % plan["size"] > 0).mean() < 0.01
    by_source = plan.groupby("source").agg({"target": "first", "taken": "sum"})
    assert by_source["target"].sum() == pytest.approx(1.5 * plan["size"].sum())
    assert by_source["taken"].tolist() == pytest.approx(
        by_source["target"].tolist(), rel=0.005
    )

    mixed = as_pandas(mix_documents(corpus, MIX_WEIGHTS, MIX_SETTINGS))
    assert list(mixed.columns) == corpus.columns and (
        mixed[CONFLICTING_COLUMN_NAMES] == CONFLICTING_COLUMN_NAMES
    ).all(axis=None)
    word_counts = (
        mixed["text"]
        .map(words_of)
        .map(len)
        .groupby(mixed["source"].fillna("null"))
        .sum()
    )
    assert word_counts.to_dict() == by_source["taken"].drop("").to_dict()


def test_sampling_depends_on_seed_but_not_partitioning(corpus):
    def collect_sample(docs, seed):
        plan = plan_mix(
            docs, word_count("text"), {"hot": 1}, MixSettings(budget=0.1, seed=seed)
        )
        return collect_sorted_rows(
            plan.where("taken > 0").select("row.doc_id", "row.source", "taken")
        )

    baseline = collect_sample(corpus, 1)
    assert {source for _, source, _ in baseline} == {"hot"}
    assert (
        baseline
        == collect_sample(corpus.repartition(3), 1)
        != collect_sample(corpus, 2)
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    assert (
        mix_documents(
            documents(spark, rows, DOCS_WITH_SOURCE_SCHEMA), MIX_WEIGHTS, MIX_SETTINGS
        ).collect()
        == []
    )


def test_sample_targets_follow_cyclic_weights_up_to_caps(spark, samples):
    mix = as_pandas(source_mix(spark, str(samples / "sf0.001")))
    sources = mix.groupby("source").agg(
        {"size": "sum", "target": "first", "taken": "sum"}
    )
    sources["weight"] = ([5, 2, 1] * len(sources))[: len(sources)]
    target_per_weight = (sources["target"] / sources["weight"]).max()
    expected = (target_per_weight * sources["weight"]).clip(upper=2 * sources["size"])
    assert expected.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert sources["target"].tolist() == pytest.approx(expected.tolist())
    assert sources["taken"].tolist() == pytest.approx(expected.tolist(), rel=0.005)
