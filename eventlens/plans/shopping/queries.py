"""Shopping queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans.shopping import (
    baskets,
    cart_model,
    jobs,
    journeys,
    recommendations,
    segments,
)
from eventlens.sources.logs import AD_CLICKS, BEHAVIOR
from eventlens.storage.scratch import create_scratch_folder
from eventlens.streaming.runner import replay


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behavior log and return each user's sessions."""
    return replay(spark, jobs.SessionsJob(), data_dir)["sessions"]


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behavior log and return cart events with no matching purchase within an hour."""
    return replay(spark, jobs.AbandonedCartsJob(), data_dir)["abandoned"]


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per item at each step of the view, cart, buy funnel."""
    return journeys.purchase_funnel(BEHAVIOR.load(spark, data_dir))


def ad_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's last ad click in the preceding hour."""
    return journeys.ad_purchase_attribution(
        BEHAVIOR.load(spark, data_dir), AD_CLICKS.load(spark, data_dir)
    )


def ad_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchases per click for each ad, excluding clicks over the daily limit."""
    return journeys.ad_conversion(
        BEHAVIOR.load(spark, data_dir), AD_CLICKS.load(spark, data_dir)
    )


def cart_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the purchase probability of the last day's cart events."""
    return cart_model.predict_cart_purchases(
        BEHAVIOR.load(spark, data_dir), create_scratch_folder(spark, "carts")
    )


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen items for each user."""
    return recommendations.recommend_items(
        BEHAVIOR.load(spark, data_dir), create_scratch_folder(spark, "recommendations")
    )


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments and return each user's activity counts and segment."""
    return segments.segment_visitors(
        BEHAVIOR.load(spark, data_dir), create_scratch_folder(spark, "segments")
    )


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item pairs co-purchased by at least two users, with confidence and lift."""
    return baskets.items_bought_together(BEHAVIOR.load(spark, data_dir))
