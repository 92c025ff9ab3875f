"""Check that models outperform simple baselines on held-out data without data leakage."""

import math
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.plans.ads.fraud_model import apply_fraud_model, score_clickers
from eventlens.plans.shopping import segments
from eventlens.plans.shopping.cart_model import predict_cart_purchases
from eventlens.plans.shopping.recommendations import recommend_items
from eventlens.plans.traffic.forecast import forecast_category_traffic
from eventlens.sources.logs import AD_CLICKS, BEHAVIOR, CLICKER_REVIEWS
from eventlens.storage.tables import read_table
from tests.support import (
    to_multiset,
    frame,
    make_log_df,
    sql,
    read_table_rows,
    worked_ahead,
)

MODELS = {
    "fraud": (score_clickers, [AD_CLICKS, CLICKER_REVIEWS]),
    "carts": (predict_cart_purchases, [BEHAVIOR]),
    "forecast": (forecast_category_traffic, [BEHAVIOR]),
    "recommendations": (recommend_items, [BEHAVIOR]),
    "segments": (segments.segment_visitors, [BEHAVIOR]),
}


@pytest.fixture(scope="module")
def trained(spark, shop_dir, awkward_dir, tmp_path_factory):
    """Yield a function that returns a model's result rows and output directory for either dataset."""
    output_dirs = {
        (name, data_dir): str(tmp_path_factory.mktemp(name))
        for data_dir in (shop_dir, awkward_dir)
        for name in MODELS
    }

    def train(case):
        job, inputs = MODELS[case[0]]
        return (
            job(
                *(table.load(spark, case[1]) for table in inputs), output_dirs[case]
            ).collect(),
            output_dirs[case],
        )

    with worked_ahead(train, output_dirs) as get_result:
        yield lambda name, data_dir: get_result((name, data_dir))


def roc_area(scores, labels):
    positives, negatives = (
        [s for s, label in zip(scores, labels) if label is target]
        for target in (True, False)
    )
    return mean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )


def log_loss(probabilities, labels):
    return -mean(
        math.log(p if label else 1 - p) for p, label in zip(probabilities, labels)
    )


def split_views(data_dir, *required_columns):
    rows = (
        row
        for row in read_table_rows(data_dir, "behavior_log")
        if row["behavior"] == "pv"
    )
    rows = [
        row
        for row in rows
        if all(row[name] is not None for name in ("event_time", *required_columns))
    ]
    cutoff = max(row["event_time"] for row in rows) // 86_400 * 86_400
    return (
        [r for r in rows if r["event_time"] < cutoff],
        [r for r in rows if r["event_time"] >= cutoff],
        cutoff,
    )


def quality(spark, output_dir):
    return read_table(spark, f"{output_dir}/quality").first()


def test_fraud_labels_and_splits(trained, data_dir):
    expected = sql(
        data_dir,
        """
        WITH clear AS (SELECT * FROM clicker_reviews WHERE verdict IN ('fraud', 'genuine') AND review_time IS NOT NULL),
        latest AS (SELECT DISTINCT ON (user_id) * FROM clear ORDER BY review_time DESC, verdict)
        SELECT user_id, count(*), verdict,
               CASE WHEN review_time // 86400 = last_day THEN 'test' WHEN verdict IS NOT NULL THEN 'train'
                    ELSE 'unlabelled' END
        FROM ad_click_log LEFT JOIN latest USING (user_id), (SELECT max(review_time) // 86400 AS last_day FROM clear)
        WHERE user_id IS NOT NULL GROUP BY ALL
        """,
    )
    rows, _ = trained("fraud", data_dir)
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
    assert all(0 <= row.fraud_score <= 1 for row in rows)


def test_fraud_scores_on_held_out_users(spark, trained, shop_dir, tmp_path):
    clicks = AD_CLICKS.load(spark, shop_dir)
    reviews = CLICKER_REVIEWS.load(spark, shop_dir)
    rows, output_dir = trained("fraud", shop_dir)
    test_rows = [row for row in rows if row.data_split == "test"]
    labels = [row.label == "fraud" for row in test_rows]
    base_rate = mean(row.label == "fraud" for row in rows if row.data_split == "train")
    auc = roc_area([row.fraud_score for row in test_rows], labels)
    brier_score = mean(
        (row.fraud_score - label) ** 2 for row, label in zip(test_rows, labels)
    )
    assert auc >= roc_area([row.click_count for row in test_rows], labels) - 0.05
    assert brier_score < mean((base_rate - label) ** 2 for label in labels)
    assert quality(spark, output_dir) == pytest.approx(
        (len(labels), sum(labels), brier_score, auc), abs=0.01
    )

    opposite_verdict = F.when(F.col("verdict") == "fraud", "genuine").when(
        F.col("verdict") == "genuine", "fraud"
    )
    perturbed_verdict = F.when(
        F.col("user_id").isin([row.user_id for row in test_rows]), opposite_verdict
    ).otherwise(F.col("verdict"))
    retrained_rows = score_clickers(
        clicks, reviews.withColumn("verdict", perturbed_verdict), str(tmp_path)
    ).collect()
    assert {r.user_id: r.fraud_score for r in retrained_rows} == pytest.approx(
        {r.user_id: r.fraud_score for r in rows}
    )


def test_saved_fraud_model_reproduces_scores(spark, trained, shop_dir):
    rows, output_dir = trained("fraud", shop_dir)
    rescored_rows = apply_fraud_model(
        AD_CLICKS.load(spark, shop_dir), model=f"{output_dir}/model/v1"
    ).collect()
    assert {r.user_id: r.fraud_score for r in rescored_rows} == pytest.approx(
        {r.user_id: r.fraud_score for r in rows}
    )


def test_fraud_scores_without_labels(spark, tmp_path):
    clicks = make_log_df(
        spark, AD_CLICKS, [(1, None, None, None, None), (None, 1, "north", "port", 5)]
    )
    (tmp_path / "model" / "v1").mkdir(parents=True)
    (row,) = score_clickers(
        clicks, frame(spark, CLICKER_REVIEWS.schema, []), str(tmp_path)
    ).collect()
    assert row == (1, 1, None, "unlabelled", pytest.approx(0.5))
    assert sorted(path.name for path in (tmp_path / "model").iterdir()) == ["v1", "v2"]


def split_carts_by_day(data_dir):
    carts = sql(
        data_dir,
        """
        SELECT seq, user_id, item_id, EXISTS (
            SELECT 1 FROM behavior_log AS buy
            WHERE buy.behavior = 'buy' AND buy.user_id = cart.user_id AND buy.item_id = cart.item_id
              AND buy.event_time - cart.event_time BETWEEN 0 AND 3599
        ) AS bought, event_time // 86400 * 86400 AS midnight
        FROM behavior_log AS cart
        WHERE behavior = 'cart' AND user_id IS NOT NULL AND item_id IS NOT NULL AND event_time IS NOT NULL
        """,
    )
    rows = list(to_multiset(carts))
    cutoff = max(row[-1] for row in rows)
    return (
        [row[:-1] for row in rows if row[-1] < cutoff],
        [row[:-1] for row in rows if row[-1] == cutoff],
        cutoff,
    )


def test_cart_predictions_have_no_leakage_from_test_day(
    spark, trained, data_dir, tmp_path
):
    _, test_carts, cutoff = split_carts_by_day(data_dir)
    log_df = BEHAVIOR.load(spark, data_dir)
    rows, _ = trained("carts", data_dir)
    assert to_multiset(row[:4] for row in rows) == to_multiset(test_carts)
    assert all(0 < row.probability < 1 for row in rows)

    retrained_rows = predict_cart_purchases(
        log_df.filter(f"event_time < {cutoff} OR behavior = 'cart'"), str(tmp_path)
    ).collect()
    assert {r.cart_seq: r.probability for r in retrained_rows} == pytest.approx(
        {r.cart_seq: r.probability for r in rows}
    )


def test_cart_predictions_outperform_base_rate(spark, trained, shop_dir):
    train_carts, _, _ = split_carts_by_day(shop_dir)
    rows, output_dir = trained("carts", shop_dir)
    labels = [row.bought for row in rows]
    loss = log_loss([row.probability for row in rows], labels)
    assert loss < log_loss([mean(cart[-1] for cart in train_carts)] * len(rows), labels)
    assert quality(spark, output_dir).log_loss == pytest.approx(loss)


def test_forecast_has_no_leakage_from_test_day(spark, trained, data_dir, tmp_path):
    train_views, test_views, cutoff = split_views(data_dir, "category_id")
    actual_counts = Counter(
        (view["category_id"], view["event_time"] // 3600 * 3600) for view in test_views
    )
    category_hours = {
        (view["category_id"], cutoff + hour * 3600)
        for view in train_views
        for hour in range(24)
    }
    log_df = BEHAVIOR.load(spark, data_dir)
    rows, _ = trained("forecast", data_dir)
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (*key, actual_counts[key]) for key in category_hours
    )
    assert all(0 <= row.forecast_views < math.inf for row in rows)

    retrained_rows = forecast_category_traffic(
        log_df.union(log_df.filter(f"event_time >= {cutoff}")), str(tmp_path)
    ).collect()
    assert {r[:2]: r.forecast_views for r in retrained_rows} == pytest.approx(
        {r[:2]: r.forecast_views for r in rows}
    )


def test_forecast_outperforms_flat_baseline(spark, trained, shop_dir):
    train_views, _, cutoff = split_views(shop_dir, "category_id")
    recent_counts = Counter(
        view["category_id"]
        for view in train_views
        if view["event_time"] >= cutoff - 6 * 86_400
    )
    rows, output_dir = trained("forecast", shop_dir)
    model_sse = sum((row.forecast_views - row.actual_views) ** 2 for row in rows)
    baseline_sse = sum(
        (recent_counts[row.category_id] / 144 - row.actual_views) ** 2 for row in rows
    )
    assert model_sse < baseline_sse
    assert quality(spark, output_dir) == pytest.approx((model_sse, baseline_sse))


def items_seen(page_views):
    items_by_user = defaultdict(set)
    for view in page_views:
        items_by_user[view["user_id"]].add(view["item_id"])
    return items_by_user


def test_recommendations_are_exact_top_k_unseen_items(spark, trained, data_dir):
    items_by_user = items_seen(split_views(data_dir, "user_id", "item_id")[0])
    recommendations = defaultdict(list)
    rows, output_dir = trained("recommendations", data_dir)
    for row in sorted(rows):
        recommendations[row.user_id].append(row)
    cluster_by_item = dict(
        read_table(spark, f"{output_dir}/model/shelves")
        .groupBy("item_id")
        .min("shelf")
        .collect()
    )
    item_counts = Counter(item for items in items_by_user.values() for item in items)
    cluster_counts = Counter(cluster_by_item[item] for item in item_counts.elements())
    total_count = item_counts.total()
    assert recommendations.keys() <= items_by_user.keys()
    for user, items in items_by_user.items():
        user_cluster_counts = Counter(cluster_by_item[item] for item in items)
        weights = {
            cluster: user_cluster_counts[cluster] / count + 3 / total_count
            for cluster, count in cluster_counts.items()
        }
        scores = {
            item: item_counts[item] * weights[cluster_by_item[item]]
            for item in item_counts.keys() - items
        }
        top_scores = sorted(scores.values(), reverse=True)[:10]
        assert [row.item_rank for row in recommendations[user]] == list(
            range(1, len(top_scores) + 1)
        )
        assert [row.score for row in recommendations[user]] == pytest.approx(top_scores)
        assert [
            scores.pop(row.item_id) for row in recommendations[user]
        ] == pytest.approx(top_scores)


def test_recommendations_outperform_popularity_baseline(spark, trained, shop_dir):
    train_items, test_items = map(
        items_seen, split_views(shop_dir, "user_id", "item_id")[:2]
    )
    item_counts = Counter(item for items in train_items.values() for item in items)
    popular_items = sorted(item_counts, key=lambda item: (-item_counts[item], item))
    baseline_hits = sum(
        len(
            test_items[user].intersection(
                [i for i in popular_items if i not in train_items[user]][:10]
            )
        )
        for user in train_items
    )
    rows, output_dir = trained("recommendations", shop_dir)
    hits = sum(row.item_id in test_items[row.user_id] for row in rows)
    assert hits > baseline_hits
    assert quality(spark, output_dir) == (hits, baseline_hits)


def test_segments_form_stable_clusters(spark, trained, data_dir):
    log_df = BEHAVIOR.load(spark, data_dir)
    rows, output_dir = trained("segments", data_dir)
    count_exprs = ", ".join(
        f"count(*) FILTER (behavior = '{behavior}')"
        for behavior in ("pv", "cart", "fav", "buy")
    )
    expected = sql(
        data_dir,
        f"SELECT user_id, {count_exprs} FROM behavior_log WHERE user_id IS NOT NULL GROUP BY ALL",
    )
    assert to_multiset(row[:5] for row in rows) == to_multiset(expected)

    features = np.log1p([row[1:5] for row in rows])
    assignments = np.array([row.segment for row in rows])
    assert set(assignments) == set(range(5))
    centroids = np.array(
        [features[assignments == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1)
        == assignments
    ).mean() >= 0.95
    assert to_multiset(
        segments.apply_segments(log_df, centres=f"{output_dir}/centres")
    ) == to_multiset(rows)


@pytest.mark.parametrize("kinds", [6, 50])
def test_no_empty_segments_with_few_distinct_user_profiles(spark, tmp_path, kinds):
    log_df = make_log_df(
        spark,
        BEHAVIOR,
        [(user, 1, 1, "pv", 0) for user in range(1, kinds + 1) for _ in range(user)],
    )
    assert {
        row.segment
        for row in segments.segment_visitors(log_df, str(tmp_path)).collect()
    } == set(range(5))


def test_fewer_distinct_user_profiles_than_segments(spark, tmp_path):
    log_df = make_log_df(
        spark,
        BEHAVIOR,
        [(1, 1, 1, "pv", 0), (2, None, None, "pv", None), (3, 1, 1, None, 0)],
    )
    assignments = segments.segment_visitors(log_df, str(tmp_path)).select(
        "user_id", "segment"
    )
    assert to_multiset(assignments) == to_multiset([(1, 1), (2, 1), (3, 0)])
