"""Test that results survive shuffle output loss and cleanup of their intermediate tables."""

from __future__ import annotations

import pytest

from tests.support import (
    NO_BROADCASTS,
    assert_survives_lost_shuffles,
    get_sample_folder,
)
from tripmart.analytics import duplicates, itineraries, network, places
from tripmart.session import overridden
from tripmart.storage import Folder
from tripmart.workspace import (
    intermediate_tables,
    materialize,
    get_shared_folder,
    materialize_and_clean_up,
)


@pytest.mark.parametrize(
    "report",
    [
        duplicates.duplicate_user_groups,
        itineraries.route_distances,
        network.co_visited_destinations,
        places.nearby_destinations,
    ],
)
def test_report_recomputes_lost_shuffle_output(spark, small_blocks, report):
    with overridden(spark, NO_BROADCASTS):
        assert_survives_lost_shuffles(report(spark, get_sample_folder("sf0.001")))


def test_materialize_and_clean_up_keeps_only_result_until_context_exit(spark):
    def list_tables() -> set[str]:
        return set(Folder(spark, get_shared_folder(spark)).names())

    initial_tables = list_tables()
    with intermediate_tables():
        result = materialize_and_clean_up(
            lambda: materialize(spark.range(5)).where("id > 1")
        )
        assert result.rows.count() == 3 and len(list_tables() - initial_tables) == 1
    assert list_tables() == initial_tables
