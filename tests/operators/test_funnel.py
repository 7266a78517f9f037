from learnflow.operators import funnel
from learnflow.state.tables import PAGES
from tests.building import make_df
from tests.comparing import collect_sorted_rows


def compute_funnel_rows(routes, existing_rows=None):
    jumps = make_df("last_page_id bigint, page_id bigint, next_page_id bigint", routes)
    totals = funnel.merge_page_totals(
        jumps, existing_rows and make_df(PAGES.ddl, existing_rows)
    )
    return collect_sorted_rows(funnel.with_jump_rates(totals))


def test_conversion_rate_is_relative_to_previous_step():
    routes = [(0, 1, 2)] * 8 + [(1, 2, 3)] + [(2, 3, 4)] * 2 + [(3, 4, 0)]
    assert [row[-1] for row in compute_funnel_rows(routes)] == [
        "100%",
        "12%",
        "200%",
        None,
    ]


def test_conversion_rate_is_zero_when_previous_step_is_missing():
    assert compute_funnel_rows([(0, 1, 3), (1, 3, 0)]) == [
        (1, 0, 3, 1, "100%"),
        (3, 1, 0, 1, "0%"),
    ]


def test_new_page_uses_numerically_smallest_neighbour_pair():
    int_min, int_max = -(2**31), 2**31 - 1
    routes = [
        (10, 5, int_min),
        (9, 5, int_max),
        (int_min, 6, int_max),
        (int_min, 6, int_min),
        (int_max, 7, int_max),
    ]
    assert [row[:3] for row in compute_funnel_rows(routes)] == [
        (5, 9, int_max),
        (6, int_min, int_min),
        (7, int_max, int_max),
    ]


def test_merge_updates_only_count_for_existing_page():
    existing_rows = [(1, 9, 9, 5, "7%"), (8, 9, 9, 2, None)]
    assert compute_funnel_rows([(0, 1, 0)], existing_rows) == [
        (1, 9, 9, 6, "7%"),
        (8, 9, 9, 2, None),
    ]


def test_stale_rates_are_refreshed_without_new_jumps():
    existing_rows = [(1, 0, 2, 4, "100%"), (2, 1, 3, 1, "99%")]
    assert compute_funnel_rows([], existing_rows)[1] == (2, 1, 3, 1, "25%")
