import pytest
from pyspark.sql.functions import col, lit

from learnflow.functions.rates import logistic, logit, format_percent
from tests.building import evaluate_expression


@pytest.mark.parametrize(
    ("part", "whole", "text"),
    [
        (1, 8, "12%"),
        (3, 8, "38%"),
        (25, 2, "1,250%"),
        (0, 5, "0%"),
        (5, 0, "0%"),
        (5, None, "0%"),
    ],
)
def test_format_percent_rounds_half_to_even_integer(part, whole, text):
    assert evaluate_expression(
        format_percent(lit(part), col("value")), "bigint", [whole]
    ) == [text]


def test_logistic_is_inverse_of_logit():
    probabilities = [0.001, 0.5, 0.9]
    assert evaluate_expression(
        logistic(logit(col("value"))), "double", probabilities
    ) == pytest.approx(probabilities)
