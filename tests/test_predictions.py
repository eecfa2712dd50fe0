"""Test that the models beat their baselines on held-out data without data leakage."""

import itertools
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from statistics import mean

import pytest

from gavelpoint.operators.models import demand
from gavelpoint.operators.relational import create_small_df
from gavelpoint.plans import predictions
from gavelpoint.plans.market_jobs_sql import REFRESH_CITY_SALES
from gavelpoint.plans.predictions import AUCTION_CUT, BID_CUT, FORECAST_START
from gavelpoint.sources.output import OutputFolder
from tests.support import (
    INPUT_TABLES,
    assert_same_rows,
    timestamp_at,
    read_tables,
    collect_rows,
    run_sql,
    write_tables,
)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample(request, data_dir):
    return data_dir / request.param


def read_score_row(spark, output_dir, name):
    return OutputFolder(spark, output_dir)[f"{name}_score"].first()


def test_sale_probabilities_meet_auc_threshold(spark, sample, tmp_path):
    probabilities = dict(
        collect_rows(predictions.predict_auction_sale(spark, sample, tmp_path))
    )
    by_status = defaultdict(list)
    query = f"""SELECT auction_id, auction_status FROM auction JOIN product USING (product_id)
        WHERE list_price > 0 AND listed_date >= '{AUCTION_CUT}'"""
    for auction_id, status in collect_rows(run_sql(sample, query)):
        by_status[status].append(probabilities.pop(auction_id))
    assert not probabilities

    expired = sorted(by_status["Expired"])
    doubled_ranks = [
        bisect_left(expired, p) + bisect_right(expired, p) for p in by_status["Sold"]
    ]
    auc = mean(doubled_ranks) / (2 * len(expired))
    assert auc >= 0.68
    assert read_score_row(spark, tmp_path, "sale_prediction")[0] == pytest.approx(
        auc, abs=0.002
    )


def test_closing_price_predictions_beat_training_mean(spark, sample, tmp_path):
    predicted = dict(
        collect_rows(predictions.predict_closing_price(spark, sample, tmp_path))
    )
    assert all(0 <= ratio <= 1 for ratio in predicted.values())
    query = f"""SELECT auction_id, max(bid_amount / list_price),
            greatest(listed_date, coalesce(updated_date, 'infinity')) < '{AUCTION_CUT}'
        FROM auction JOIN product USING (product_id) JOIN bid USING (auction_id)
        WHERE list_price > 0 AND auction_status = 'Sold' GROUP BY ALL"""
    sales = collect_rows(run_sql(sample, query))
    training_mean = mean(ratio for _, ratio, is_training in sales if is_training)
    held_out = [
        (ratio, predicted[auction])
        for auction, ratio, _ in sales
        if auction in predicted
    ]
    mae = mean(abs(ratio - prediction) for ratio, prediction in held_out)
    baseline_mae = mean(abs(ratio - training_mean) for ratio, _ in held_out)
    assert mae <= 0.85 * baseline_mae
    score = read_score_row(spark, tmp_path, "price_prediction")
    assert tuple(score) == pytest.approx((len(held_out), mae, baseline_mae))


def test_forecasts_beat_prior_year_mean(spark, data_dir, tmp_path):
    input_dir = data_dir / "sf0.1"
    forecasts = collect_rows(
        predictions.forecast_state_demand(spark, input_dir, tmp_path)
    )
    actual, prior_year_mean = Counter(), Counter()
    for _, state, month, sales, _ in collect_rows(
        run_sql(input_dir, REFRESH_CITY_SALES)
    ):
        actual[state, month] += float(sales)
        prior_year_mean[state] += (
            float(sales) / 12 * (date(2023, 7, 1) <= month < FORECAST_START)
        )
    months = [date(2024, month, 1) for month in range(7, 13)]
    assert sorted(row[:2] for row in forecasts) == sorted(
        itertools.product(prior_year_mean, months)
    )
    error = sum(abs(sales - actual[state, month]) for state, month, sales in forecasts)
    baseline_error = sum(
        abs(prior_year_mean[state] - actual[state, month])
        for state, month, _ in forecasts
    )
    assert error <= 0.8 * baseline_error
    assert tuple(read_score_row(spark, tmp_path, "demand_forecast")) == pytest.approx(
        (error, baseline_error)
    )


def test_forecast_handles_short_history_and_negative_sales(spark):
    history = [("Flat", date(2024, 6, 1), 3, 90), ("Refunds", date(2024, 6, 1), 1, -5)]
    monthly_df = create_small_df(
        spark, history, "state string, month date, orders long, sales long"
    )
    forecast_df = demand.forecast(monthly_df, FORECAST_START, 1)
    assert_same_rows(
        forecast_df, [("Flat", FORECAST_START, 90.0), ("Refunds", FORECAST_START, 0.0)]
    )


def test_forecast_gives_older_sales_lower_nonzero_weight(spark):
    def forecast_with_spike(year):
        months = [date(y, m, 1) for y in range(2019, 2025) for m in range(1, 13)]
        history = [
            ("Old", month, 3, 5000 if month == date(year, 7, 1) else 90)
            for month in months
        ]
        monthly_df = create_small_df(
            spark, history, "state string, month date, orders long, sales long"
        )
        return demand.forecast(monthly_df, FORECAST_START, 1).first().forecast_sales

    no_spike, old_spike, recent_spike = map(forecast_with_spike, (1, 2019, 2023))
    assert no_spike == pytest.approx(90) and no_spike + 1 < old_spike < recent_spike


def test_forecast_is_finite_with_order_dated_year_one(spark):
    history = [("Old", date(1, 1, 1), 3, 90), ("Fading", date(2022, 7, 1), 10**6, 90)]
    monthly_df = create_small_df(
        spark, history, "state string, month date, orders long, sales long"
    )
    assert all(
        0 <= row[2] < 90
        for row in collect_rows(demand.forecast(monthly_df, FORECAST_START, 12))
    )


def get_products_by_customer(input_dir, condition):
    query = f"""SELECT customer_id, list(DISTINCT product_id)
        FROM bid JOIN auction USING (auction_id) WHERE {condition} GROUP BY ALL"""
    return {
        customer: set(products)
        for customer, products in collect_rows(run_sql(input_dir, query))
    }


def validate_recommendations(result_df, seen, top_k):
    recommended = defaultdict(list)
    known_products = set().union(*seen.values())
    for customer, rank, product in sorted(collect_rows(result_df)):
        recommended[customer].append(product)
        assert rank == len(recommended[customer])
        assert product in known_products and product not in seen[customer]
    for customer, products in seen.items():
        expected_count = min(top_k, len(known_products) - len(products))
        assert (
            len(set(recommended[customer]))
            == len(recommended[customer])
            == expected_count
        )
    return recommended


def test_recommendations_double_popularity_baseline_hits(spark, data_dir, tmp_path):
    input_dir = data_dir / "sf0.01"
    seen = get_products_by_customer(input_dir, f"bid_date < '{BID_CUT}'")
    held_out = get_products_by_customer(input_dir, f"bid_date >= '{BID_CUT}'")
    result_df = predictions.recommend_products(spark, input_dir, tmp_path)
    recommended = validate_recommendations(result_df, seen, 10)
    bidder_counts = Counter(
        product for products in seen.values() for product in products
    )
    popular = sorted(
        bidder_counts, key=lambda product: (-bidder_counts[product], product)
    )
    baseline = {
        customer: [p for p in popular if p not in products][:10]
        for customer, products in seen.items()
    }
    hits, baseline_hits = (
        sum(
            not held_out.get(customer, set()).isdisjoint(products)
            for customer, products in recs.items()
        )
        for recs in (recommended, baseline)
    )
    assert hits >= 2 * baseline_hits
    assert tuple(read_score_row(spark, tmp_path, "suggestion")) == (
        len(seen),
        hits,
        baseline_hits,
    )


def test_top_k_recommendations_are_prefix_of_full_ranking(
    spark, odd_folder, fine_slices
):
    seen = get_products_by_customer(odd_folder, f"bid_date < '{timestamp_at()}'")

    def recommend(top_k):
        result_df = predictions.recommend_products(
            spark, odd_folder, cut=timestamp_at(), suggestions=top_k
        )
        return validate_recommendations(result_df, seen, top_k)

    assert recommend(2) == {
        customer: products[:2] for customer, products in recommend(1000).items()
    }


@pytest.fixture(scope="module")
def other_future(data_dir, tmp_path_factory):
    """Write a copy of the sample tables with altered outcomes after each training cutoff."""
    tables = read_tables(data_dir / "sf0.001", *INPUT_TABLES)
    held_out_auction_ids = set()
    for auction in tables["auction"]:
        if auction["listed_date"] >= AUCTION_CUT:
            held_out_auction_ids.add(auction["auction_id"])
            auction.update(
                auction_status="Sold",
                updated_date=timestamp_at(days=-100),
                winning_customer_id=1,
            )
    for bid in tables["bid"]:
        if bid["auction_id"] in held_out_auction_ids:
            bid["bid_amount"] = Decimal(1)
        if bid["bid_date"] >= BID_CUT:
            bid["customer_id"] = 1
    for order in tables["sales_order_header"]:
        if order["order_date"].date() >= FORECAST_START:
            order.update(sub_total=Decimal(1), ship_to_address_id=1)
    return write_tables(tmp_path_factory.mktemp("other_future"), **tables)


@pytest.mark.parametrize(
    "job",
    [
        predictions.predict_auction_sale,
        predictions.predict_closing_price,
        predictions.forecast_state_demand,
        predictions.recommend_products,
    ],
)
def test_predictions_avoid_data_leakage_and_handle_empty_input(
    spark, data_dir, other_future, empty_folder, job
):
    assert_same_rows(
        job(spark, other_future), collect_rows(job(spark, data_dir / "sf0.001"))
    )
    assert job(spark, empty_folder).isEmpty()


@pytest.mark.parametrize(
    "job, untrained",
    [(predictions.predict_auction_sale, 0.5), (predictions.predict_closing_price, 1.0)],
)
def test_scores_edge_case_auctions_with_and_without_training_data(
    spark, odd_folder, job, untrained
):
    assert {value for _, value in collect_rows(job(spark, odd_folder))} == {untrained}
    trained = {
        value
        for _, value in collect_rows(job(spark, odd_folder, cut=timestamp_at(days=-2)))
    }
    assert len(trained) > 1 and all(0 <= value <= 1 for value in trained)
