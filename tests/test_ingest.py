"""Tests for ingesting deliveries. The invalid rows are synthetic."""

import json

import pytest

from tests.made_up import SAMPLE_SHOP
from tests.support import rows
from tillbook.plans.ingest.impact import load_fault_impact
from tillbook.plans.ingest.integrity import check_constraints
from tillbook.schemas import PRICE_HISTORY
from tillbook.sources.tables import Shop


def assert_matches_sample_shop(warehouse):
    for table, expected in SAMPLE_SHOP.items():
        assert rows(warehouse.read(table).drop("last_seq")) == expected
    assert warehouse.read(PRICE_HISTORY).isEmpty()


def test_counts_constraint_violations(corner):
    shop = Shop.from_snapshot(corner.snapshot())
    invalid_shop = shop.with_tables(
        city=shop.city.union(shop.city.where("zip = 501")),
        product=shop.product.where("product_id > 1"),
    )
    assert rows(check_constraints(invalid_shop).where("broken_rows > 0")) == [
        ("city", "primary key", 5, 2),
        ("orderline", "refers to product", 7, 3),
    ]
