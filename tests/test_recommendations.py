"""Recommendations on purchases that are made up for the test: two tastes, and one product that all buy."""

from __future__ import annotations

import random

import pytest

from martlet.plans.recommendations import recommend


@pytest.fixture(scope="module")
def tastes(spark):
    draw = random.Random(3)
    # Customers with even ids buy from 1..20, the others from 101..120; ids beyond 32 bits occur too.
    sold = {customer * 10**10 + customer % 2: draw.sample(range(1, 21), 12) for customer in range(1, 121)}
    bought = [(customer, product + 100 * (customer % 2), 1) for customer, products in sold.items() for product in products]
    bought += [(customer, 999, 3) for customer in sold]
    return spark.createDataFrame(bought, "customer_id long, product_id long, times long")


def test_recommends_new_products_of_the_customers_taste(tastes):
    owned = {(row.customer_id, row.product_id) for row in tastes.collect()}
    found = recommend(tastes, 5).collect()
    assert len(found) == 120 * 5 and not owned & {(row.customer_id, row.product_id) for row in found}
    right = sum(row.product_id > 100 if row.customer_id % 2 else row.product_id <= 20 for row in found)
    # A list of best sellers suits half of the customers at most.
    assert right > 0.95 * len(found)
    for customer in {row.customer_id for row in found}:
        scores = [row.score for row in sorted(found, key=lambda row: row["rank"]) if row.customer_id == customer]
        assert len(scores) == 5 and scores == sorted(scores, reverse=True)


def test_blocks_of_products_change_nothing(tastes):
    whole, parts = (recommend(tastes, 50, block=size).collect() for size in (10**6, 300))
    assert len(whole) == 120 * (41 - 13)
    assert {(row.customer_id, row.product_id) for row in whole} == {(row.customer_id, row.product_id) for row in parts}


def test_no_purchases_give_no_recommendations(tastes):
    assert recommend(tastes.limit(0)).count() == 0
