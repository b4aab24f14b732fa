"""Tests comparing data mining jobs with brute-force results. The customer accounts are synthetic."""

import random
from collections import defaultdict
from datetime import date
from itertools import combinations

import pytest

from tests.support import assert_matches_sql, assert_same_rows, rows
from tillbook.plans.facts import get_distinct_purchases
from tillbook.plans.mining import accounts, baskets, centrality, similarity
from tillbook.queries import get_query_sql
from tillbook.schemas import CUSTOMER
from tillbook.sources.tables import Shop


def edit_distance(left, right):
    prev_row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        row = [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
        prev_row = row
    return prev_row[-1]


def duplicate_pairs(customers_df):
    blocks = defaultdict(list)
    for c in sorted(customers_df.collect()):
        if None not in (c.zip, c.birthdate, c.first_name, c.last_name):
            blocks[c.zip, c.birthdate].append(
                (
                    c.customer_id,
                    f"{c.first_name.strip(' ')} {c.last_name.strip(' ')}".lower(),
                )
            )
    pairs = (pair for block in blocks.values() for pair in combinations(block, 2))
    return [
        (id_a, id_b, distance)
        for (id_a, name_a), (id_b, name_b) in pairs
        if (distance := edit_distance(name_a, name_b)) <= 2
    ]


def make_customer_row(
    customer_id, first_name="A", last_name="B", email=None, street=None
):
    return (
        customer_id,
        first_name,
        last_name,
        email,
        street,
        None,
        None,
        date(1970, 1, 1),
        1,
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_duplicate_pairs_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = duplicate_pairs(Shop.from_folder(spark, data_dir).customer)
    assert expected
    assert_same_rows(accounts.duplicate_customer_pairs(spark, data_dir), expected)


def test_finds_duplicates_with_skewed_blocking_key(spark):
    rng = random.Random(3)
    names = [
        ["".join(rng.choices("abÄ😀", k=rng.randrange(6))) for _ in range(2)]
        for _ in range(150)
    ]
    names += [["x" * 30, "y" * length] for length in range(29, 39)]
    customers_df = spark.createDataFrame(
        [make_customer_row(n, *name) for n, name in enumerate(names)], CUSTOMER.ddl
    )
    assert_same_rows(
        accounts.find_likely_duplicates(customers_df), duplicate_pairs(customers_df)
    )


def test_households_link_transitively_and_ignore_placeholder_emails(spark):
    chained_rows = [
        make_customer_row(
            n, email=f"{n // 2}@example.com", street=f"{(n + 1) // 2} Oak St"
        )
        for n in range(12)
    ]
    shared_email_rows = [
        make_customer_row(100 + n, email="family@example.com") for n in range(20)
    ]
    placeholder_rows = [
        make_customer_row(200 + n, email="none@example.com") for n in range(21)
    ]
    households_df = accounts.assign_households(
        spark.createDataFrame(
            chained_rows + shared_email_rows + placeholder_rows, CUSTOMER.ddl
        )
    )
    expected = [(0, 12), (100, 20), *((200 + n, 1) for n in range(21))]
    assert rows(households_df.drop("customer_id").distinct()) == expected


@pytest.mark.parametrize("max_short, edges_per_salt", [(4, 1000), (256, 5)])
def test_copurchase_rank_matches_sql_with_large_orders_and_salted_hubs(
    awkward_shop, awkward_dir, max_short, edges_per_salt
):
    ranked_df = centrality.compute_copurchase_rank(
        awkward_shop.orderline, max_short=max_short, edges_per_salt=edges_per_salt
    )
    assert_matches_sql(
        ranked_df, awkward_dir, get_query_sql(centrality.product_copurchase_rank)
    )


def test_no_frequent_itemsets_with_too_few_orders(spark, corner_dir):
    assert baskets.frequent_product_sets(spark, corner_dir).isEmpty()


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_similar_products_have_exact_scores_and_high_recall(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    buyers = defaultdict(set)
    for product, customer in rows(
        get_distinct_purchases(Shop.from_folder(spark, data_dir))
    ):
        buyers[product].add(customer)
    eligible_products = [product for product in buyers if len(buyers[product]) >= 10]
    exact_jaccard = {
        (a, b): len(buyers[a] & buyers[b]) / len(buyers[a] | buyers[b])
        for a, b in combinations(eligible_products, 2)
    }

    actual = {
        (a, b): score
        for a, b, score in rows(similarity.approx_similar_products(spark, data_dir))
    }
    assert all(score == exact_jaccard[pair] >= 0.25 for pair, score in actual.items())
    similar_pairs = {pair for pair, score in exact_jaccard.items() if score >= 0.3}
    assert similar_pairs and len(similar_pairs & actual.keys()) >= 0.95 * len(
        similar_pairs
    )


def test_customer_buying_all_products_creates_no_candidate_pairs(spark):
    purchases_df = spark.range(50_000).selectExpr(
        "id DIV 10 AS product_id", "if(id % 10 = 0, -1, id) AS customer_id"
    )
    assert similarity.find_candidate_pairs(
        similarity.compute_minhash_signatures(purchases_df)
    ).isEmpty()
