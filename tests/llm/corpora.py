"""Small synthetic corpora and the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = "row doc_key text_key size count position line keep kept data start node draw".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def generate_text(seed: object, n_words: int, vocabulary: int = 50_000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, very long text, unusual whitespace, and duplicate ids and rows."""
    duplicate_text = generate_text("twice", 90)
    null_id_text = generate_text("unnamed", 80)
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\v\f\r\n"),
        (903, "\n".join(generate_text(("long", line), 40) for line in range(2000))),
        (904, "École Σ x\x1fy \x00 😀 " + generate_text("spaces", 70)),
        (905, duplicate_text),
        (905, duplicate_text),
        (906, generate_text("same id", 70)),
        (906, generate_text("other text", 70)),
        (None, null_id_text),
        (None, None),
        (907, null_id_text),
        (-3, "one"),
    ]


def documents(spark: SparkSession, rows: list[tuple], schema: str = "") -> DataFrame:
    """Create a DataFrame with extra columns to expose name collisions. The schema defaults to id and text."""
    docs = spark.createDataFrame(rows, schema or "doc_id long, text string")
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def sort_rows(rows) -> list[tuple]:
    """Sort expected rows in the same order as ``collect_sorted_rows``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
