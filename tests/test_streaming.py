"""Streaming results must match batch results regardless of arrival order, batch boundaries or restarts."""

import pytest

from tests import made_up
from tests.support import rows
from tillbook.plans.upkeep.demand import MONTHLY_DEMAND
from tillbook.schemas import LINE_CHANGES, PRODUCT_UPDATES, RAW_ORDERLINES
from tillbook.streaming import activity, alerts, lines, units

JOBS = {
    lines.stream_monthly_demand: (
        lines.follow_line_changes,
        [LINE_CHANGES],
        MONTHLY_DEMAND,
    ),
    units.stream_orderline_rollup: (
        units.follow_unit_rows,
        [RAW_ORDERLINES],
        units.UNIT_COUNTS,
    ),
    alerts.stream_recall_alerts: (
        alerts.follow_recall,
        [LINE_CHANGES],
        alerts.RECALL_ALERTS,
    ),
    activity.stream_order_edit_sessions: (
        activity.follow_edit_sessions,
        [LINE_CHANGES],
        activity.EDIT_SESSIONS,
    ),
    activity.stream_refresh_windows: (
        activity.follow_refresh_windows,
        [LINE_CHANGES, PRODUCT_UPDATES],
        activity.REFRESH_WINDOWS,
    ),
}


def test_approx_best_sellers_stay_within_error_bounds_when_sketch_is_full(
    spark, tmp_path
):
    # Product 2 barely meets the threshold and arrives first, so every later batch decrements its counter.
    sold_ids = (
        [2] * 150 + [3] * 119 + [1] * 10_000 + [10 + n % 5000 for n in range(19_731)]
    )
    data_dir = made_up.write_tables(
        tmp_path,
        {
            RAW_ORDERLINES: [("1", str(product)) for product in sold_ids]
            + [("", "3")] * 99
        },
    )
    actual = rows(units.approx_best_sellers(spark, data_dir))
    assert [(product, total) for product, _, total in actual] == [
        (1, 30_000),
        (2, 30_000),
    ]
    assert all(
        0 < sold_ids.count(product) - estimate <= 15 for product, estimate, _ in actual
    )
