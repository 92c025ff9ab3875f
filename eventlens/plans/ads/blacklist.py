"""Persistent blacklist with one row per user who has ever exceeded the daily click limit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.plans.ads.screening import DAILY_CLICK_LIMIT, USER_AD_KEYS, offences
from eventlens.storage.scratch import materialize
from eventlens.storage.tables import Table


def merge_blacklist(
    ad_click_log: DataFrame, output: str, *, limit: int = DAILY_CLICK_LIMIT
) -> DataFrame:
    """Merge one or more complete days of clicks into ``<output>/blacklist`` and return that table.

    Individual offences are upserted into ``<output>/offences`` and each affected user's row is recomputed from
    that history. The merge is therefore idempotent: days can be merged in any order or retried after an interruption.
    """
    history, blacklist = (
        Table(ad_click_log.sparkSession, f"{output}/{name}")
        for name in ("offences", "blacklist")
    )
    new_offences = materialize(offences(ad_click_log, limit=limit))
    history.upsert(new_offences, [*USER_AD_KEYS, "click_day"])
    blacklist_updates = (
        history.read()
        .join(new_offences, "user_id", "left_semi")
        .groupBy("user_id")
        .agg(
            F.min("click_day").alias("first_day"),
            F.max("click_day").alias("last_day"),
            F.count_distinct("click_day").alias("offence_days"),
            F.count_distinct("ad_id").alias("offence_ads"),
            F.sum("excess_clicks").alias("excess_clicks"),
        )
    )
    blacklist.upsert(blacklist_updates, ["user_id"])
    return blacklist.read()
