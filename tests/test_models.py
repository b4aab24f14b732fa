"""Tests for model quality on holdout data and for data leakage. Metrics are computed independently of the library."""

import json
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, date_add, date_format, when, xxhash64

from tests.support import assert_same_rows, rows, run_sql
from tillbook.plans.models import (
    forecast,
    fraud,
    recommendations,
    repeat_purchase,
    segments,
    shipping_time,
)
from tillbook.plans.models.lifecycle import (
    ModelStore,
    QualityCheck,
    get_latest_order_date,
)
from tillbook.sources.tables import Shop

CUTOFF = "(SELECT max(date_placed) - 180 FROM pos_order)"


@pytest.fixture(scope="module")
def shop(spark, medium_dir):
    return Shop.from_folder(spark, medium_dir)


def columns(df, *names):
    return np.array(rows(df, *names), dtype=float).T


def read_reported_metric(model_dir):
    report = json.loads((model_dir / "quality.json").read_text())
    assert report["met"]
    return report["value"], report["bar"]


def is_after_cutoff(shop):
    return col("date_placed") > get_latest_order_date(shop.orders) - timedelta(days=180)


def purchases_around_cutoff(data_dir):
    sql = f"""SELECT customer_id, product_id, date_placed > {CUTOFF}
        FROM pos_order JOIN pos_orderline USING (order_id)
        WHERE customer_id IS NOT NULL AND date_placed IS NOT NULL"""
    splits = defaultdict(set), defaultdict(set)
    for customer, product, is_holdout in run_sql(data_dir, sql).fetchall():
        splits[is_holdout][customer].add(product)
    return splits


def validate_offers(df, past_purchases):
    """Assert that recommendations are new, distinct, complete and sorted by score, and return them per customer."""
    catalog = set().union(*past_purchases.values())
    recs_by_customer = defaultdict(list)
    for customer, *rec in rows(df):
        recs_by_customer[customer].append(rec)
    for customer, products in past_purchases.items():
        ranks, recommended, scores = (
            zip(*recs_by_customer[customer])
            if recs_by_customer[customer]
            else ((), (), ())
        )
        assert ranks == tuple(range(1, min(10, len(catalog - products)) + 1))
        assert len(set(recommended) & (catalog - products)) == len(recommended)
        assert list(scores) == sorted(scores, reverse=True)
    assert recs_by_customer.keys() == past_purchases.keys()
    return {
        customer: {product for _, product, _ in recommended}
        for customer, recommended in recs_by_customer.items()
    }


def test_forecast_beats_previous_month_baseline_without_leakage(
    spark, shop, medium_dir, tmp_path
):
    result_df = forecast.demand_forecast(spark, medium_dir, str(tmp_path))
    actual, previous, predicted = columns(
        result_df, "actual_units", "previous_units", "forecast_units"
    )
    errors = np.abs(predicted - actual).sum(), np.abs(previous - actual).sum()
    assert predicted.min() >= 0 and errors[0] < errors[1]
    assert read_reported_metric(tmp_path) == pytest.approx(errors)

    holdout_orders_df = shop.orders.where(
        date_format("date_placed", "yyyy-MM") == result_df.first().month
    )
    downsampled_lines_df = shop.orderline.join(
        holdout_orders_df.where("order_id % 2 = 0"), "order_id", "left_anti"
    )
    perturbed_result_df = forecast.forecast_latest_month(
        shop.with_tables(orderline=downsampled_lines_df), ModelStore(spark)
    ).rows
    assert_same_rows(
        perturbed_result_df.select("product_id", "forecast_units"),
        rows(result_df, "product_id", "forecast_units"),
    )

    train_shop = shop.with_tables(
        orderline=shop.orderline.join(holdout_orders_df, "order_id", "left_anti")
    )
    next_month_df = forecast.forecast_coming_month(
        train_shop, ModelStore(spark, str(tmp_path))
    )
    assert_same_rows(next_month_df, rows(result_df.drop("actual_units")))


def test_recommendations_beat_popularity_baseline(spark, shop, medium_dir, tmp_path):
    past_purchases, holdout_purchases = purchases_around_cutoff(medium_dir)
    model_recs = validate_offers(
        recommendations.product_recommendations(spark, medium_dir, str(tmp_path)),
        past_purchases,
    )
    buyer_counts = Counter(
        product for products in past_purchases.values() for product in products
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_recs = {
        customer: set([p for p in ranking if p not in past_purchases[customer]][:10])
        for customer in past_purchases
    }
    hits = tuple(
        sum(
            len(recs[customer] & holdout_purchases[customer])
            for customer in past_purchases
        )
        for recs in (model_recs, baseline_recs)
    )
    assert hits[0] > hits[1] and read_reported_metric(tmp_path) == hits

    train_shop = shop.with_tables(orders=shop.orders.where(~is_after_cutoff(shop)))
    saved_model_result_df = recommendations.recommend_now(
        train_shop, ModelStore(spark, str(tmp_path))
    )
    assert validate_offers(saved_model_result_df, past_purchases) == model_recs


def test_recommendations_with_few_unpurchased_products(spark, awkward_dir):
    past_purchases, _ = purchases_around_cutoff(awkward_dir)
    recs = validate_offers(
        recommendations.product_recommendations(spark, awkward_dir), past_purchases
    )
    assert min(map(len, recs.values())) < 10


def test_repeat_purchase_model_meets_auc_threshold_without_leakage(
    spark, shop, medium_dir, tmp_path
):
    result_df = repeat_purchase.repeat_purchase_model(spark, medium_dir, str(tmp_path))
    sql = f"""SELECT customer_id, count(*) FILTER (date_placed <= {CUTOFF}) AS past,
            bool_or(date_placed > {CUTOFF})
        FROM pos_order WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING past > 0"""
    assert_same_rows(result_df.drop("probability"), run_sql(medium_dir, sql).fetchall())
    labels, probabilities = columns(result_df, "ordered_again", "probability")
    auc = (
        np.sign(probabilities[labels == 1][:, None] - probabilities[labels == 0]).mean()
        + 1
    ) / 2
    assert auc >= 0.85 and read_reported_metric(tmp_path) == pytest.approx((auc, 0.85))

    masked_orders_df = shop.orders.withColumn(
        "customer_id", when(~is_after_cutoff(shop), col("customer_id"))
    )
    masked_shop = shop.with_tables(orders=masked_orders_df)
    perturbed_result_df = repeat_purchase.predict_repeat_purchases(
        masked_shop, ModelStore(spark)
    ).rows
    assert columns(perturbed_result_df, "customer_id", "probability") == pytest.approx(
        columns(result_df, "customer_id", "probability")
    )

    train_shop = shop.with_tables(orders=shop.orders.where(~is_after_cutoff(shop)))
    saved_model_result_df = repeat_purchase.score_customers_now(
        train_shop, ModelStore(spark, str(tmp_path))
    )
    assert_same_rows(saved_model_result_df, rows(result_df.drop("ordered_again")))


def test_shipping_time_model_beats_median_baseline_without_leakage(
    spark, shop, medium_dir, tmp_path
):
    result_df = shipping_time.shipping_time_model(spark, medium_dir, str(tmp_path))
    valid_orders_clause = "FROM pos_order WHERE date_shipped >= date_placed"
    expected = run_sql(
        medium_dir,
        f"SELECT order_id, date_shipped - date_placed {valid_orders_clause} AND date_placed > {CUTOFF}",
    )
    assert_same_rows(result_df.drop("predicted_days"), expected.fetchall())
    sql = f"SELECT median(date_shipped - date_placed) {valid_orders_clause} AND date_shipped <= {CUTOFF}"
    ((median,),) = run_sql(medium_dir, sql).fetchall()
    actual, predicted = columns(result_df, "actual_days", "predicted_days")
    mae = np.abs(predicted - actual).mean()
    threshold = 0.75 * np.abs(median - actual).mean()
    assert mae <= threshold and read_reported_metric(tmp_path) == pytest.approx(
        (mae, threshold)
    )

    delayed_orders_df = shop.orders.withColumn(
        "date_shipped", date_add("date_shipped", is_after_cutoff(shop).cast("int"))
    )
    perturbed_result_df = shipping_time.predict_shipping_times(
        shop.with_tables(orders=delayed_orders_df), ModelStore(spark)
    ).rows
    assert_same_rows(
        perturbed_result_df.join(result_df, "order_id", "left_semi").drop(
            "actual_days"
        ),
        rows(result_df.drop("actual_days")),
    )


def test_segments_have_low_inertia_and_are_ordered_by_spend(
    spark, medium_dir, tmp_path
):
    result_df = segments.customer_segments(spark, medium_dir, str(tmp_path))
    labels, *features = columns(
        result_df, "segment", "recency_days", "n_orders", "total_spent"
    )
    points = np.log1p(np.maximum(features, 0)).T
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(1, 6)]
    )
    nearest_labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) + 1
    unexplained_variance_ratio = (
        (points - centroids[labels.astype(int) - 1]) ** 2
    ).sum() / (points**2).sum()
    assert (
        nearest_labels == labels
    ).mean() >= 0.95 and unexplained_variance_ratio <= 0.35
    assert read_reported_metric(tmp_path) == pytest.approx(
        (unexplained_variance_ratio, 0.35)
    )
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


def test_injected_fraud_below_fixed_threshold_ranks_high(spark, shop):
    # Simulate fraud by multiplying the quantities of some low-value orders by 30.
    baseline_df = fraud.score_orders(shop, ModelStore(spark))
    low_value_df = baseline_df.where(
        "order_total BETWEEN 100 AND 290 AND customer_id IS NOT NULL"
    )
    fraud_order_ids = [
        row.order_id for row in low_value_df.orderBy(xxhash64("order_id")).take(20)
    ]
    quantity = col("quantity") * when(
        col("order_id").isin(fraud_order_ids), 30
    ).otherwise(1)
    scored_df = fraud.score_orders(
        shop.with_tables(orderline=shop.orderline.withColumn("quantity", quantity)),
        ModelStore(spark),
    )

    ranked = rows(scored_df, "place", "order_id", "order_total", "stands_out")
    assert [rank for rank, *_ in ranked] == list(range(1, shop.orders.count() + 1))
    detected = [
        row for row in ranked[: len(ranked) // 100] if row[1] in fraud_order_ids
    ]
    assert len(detected) >= 18 and all(
        total < 9000 and reason == "units" for _, _, total, reason in detected
    )


def test_fraud_score_is_relative_to_customer_history(spark, corner):
    # Synthetic history: customer 2 always buys about 40 rugs; customer 10 buys 1 or 2 until a spike in order 59.
    orders_df = spark.range(60).selectExpr(
        "id AS order_id", "bigint(if(id < 30, 2, 10)) AS customer_id"
    )
    lines_df = orders_df.selectExpr(
        "order_id",
        "4L AS product_id",
        "int(if(order_id BETWEEN 30 AND 58, 1, 40) + order_id % 2) AS quantity",
    )
    shop = Shop.from_snapshot(corner.snapshot()).with_tables(
        orders=orders_df, orderline=lines_df
    )
    assert (
        fraud.score_orders(shop, ModelStore(spark)).where("place = 1").first().order_id
        == 59
    )


@pytest.mark.parametrize(
    "query, output",
    [
        (forecast.demand_forecast, "forecast_units"),
        (repeat_purchase.repeat_purchase_model, "probability"),
        (shipping_time.shipping_time_model, "predicted_days"),
        (segments.customer_segments, "segment"),
        (fraud.order_fraud_scores, "score"),
    ],
)
def test_outputs_are_finite_on_edge_case_tables(spark, awkward_dir, query, output):
    (values,) = columns(query(spark, awkward_dir), output)
    assert np.isfinite(values).all() and values.min() >= 0


def test_forecast_is_robust_to_outlier_month(spark, shop):
    # Simulate a data entry error that gives a third of all orders the same date.
    date_placed = when(col("order_id") % 3 == 0, date(2024, 3, 5)).otherwise(
        col("date_placed")
    )
    misdated_shop = shop.with_tables(
        orders=shop.orders.withColumn("date_placed", date_placed)
    )
    assert forecast.forecast_latest_month(misdated_shop, ModelStore(spark)).quality.met


def test_insufficient_history_falls_back_to_prior_and_warns(spark, corner, caplog):
    shop = Shop.from_snapshot(corner.snapshot())
    date_placed = when(col("order_id") < 102, date(2024, 1, 5)).otherwise(
        date(2024, 9, 1)
    )
    orders_df = shop.orders.withColumns(
        {"date_placed": date_placed, "date_shipped": date_add(date_placed, 3)}
    )
    short_history_shop = shop.with_tables(orders=orders_df)

    repeat_result = repeat_purchase.predict_repeat_purchases(
        short_history_shop, ModelStore(spark)
    )
    assert rows(repeat_result.rows, "customer_id", "probability") == [
        (2, 0.5),
        (10, 0.5),
    ]
    assert not repeat_result.quality.met and "too short" in caplog.text
    shipping_result = shipping_time.predict_shipping_times(
        short_history_shop, ModelStore(spark)
    )
    assert rows(shipping_result.rows, "predicted_days") == [(3.0,)] * 4
    assert rows(
        forecast.forecast_latest_month(short_history_shop, ModelStore(spark)).rows,
        "product_id",
    ) == [(1,), (2,)]
    single_customer_shop = short_history_shop.with_tables(
        orders=orders_df.where("customer_id = 2")
    )
    assert rows(
        segments.segment_customers(single_customer_shop, ModelStore(spark)).rows,
        "segment",
    ) == [(1,)]


def test_model_can_be_retrained_in_same_directory(spark, tmp_path):
    for run_number, is_finished in ((1, True), (2, True), (3, False)):
        store = ModelStore(spark, str(tmp_path))
        weights_df = store.keep_table(
            "weights", store.or_prior(spark.range(run_number), "id", [{"id": 7}])
        )
        if is_finished:
            store.report(weights_df, QualityCheck("rows", run_number, ">", 0))
    assert rows(ModelStore(spark, str(tmp_path)).table("weights")) == [(0,), (1,)]
    reports = (
        json.loads((tmp_path / name).read_text())
        for name in ("quality.json", "quality-2.json")
    )
    assert [report["prior_only"] for report in reports] == [True, False]
