"""Personalised top-N recommendations based on category affinity and item popularity.

The model is a mixture: each category is weighted by the user's affinity, smoothed with a global prior,
and each item by its share of that category's viewers. Items within a category therefore rank the same
for all users, so each user's exact top N can be found without scoring every item.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.epoch import DAY, floor_to
from eventlens.operators.ranking import top_n
from eventlens.operators.salting import salted_join
from eventlens.operators.scan import OrderedScan, total
from eventlens.operators.union import union_all
from eventlens.plans.activity import views
from eventlens.session import get_shuffle_partitions
from eventlens.storage.scratch import materialize, materialize_measured
from eventlens.storage.sinks import publish, publish_all

# The "shelf" column holds a category ID or one of these sentinels, for uncategorised items and for all items.
_NO_CATEGORY, _ALL_ITEMS = 2**32, 2**32 + 1
_USER_ITEM_KEYS = ["user_id", "item_id"]
_RANK_CHUNK_SIZE = 4096


@dataclass(frozen=True)
class PreferenceModel:
    """Item popularity ranks per category (``shelves``) and viewed-item counts per user and category (``tastes``)."""

    shelves: DataFrame
    tastes: DataFrame


def train(history: DataFrame, model_dir: str) -> PreferenceModel:
    """Train on distinct ``(user_id, item_id)`` rows with a ``category_id``, and save the model as two tables."""
    items = history.groupBy("item_id").agg(
        F.coalesce(
            F.mode("category_id", deterministic=True), F.lit(_NO_CATEGORY)
        ).alias("home"),
        F.count("*").alias("viewers"),
    )
    items, total_viewers = materialize_measured(items, F.sum("viewers"))
    category_items = items.withColumns(
        {
            "shelf": F.explode(F.array("home", F.lit(_ALL_ITEMS))),
            "fewer": -F.col("viewers"),
        }
    )
    scan = OrderedScan(category_items, ["shelf"], ["fewer", "item_id"])
    scan = scan.around(
        {"place": total(F.lit(1)), "above": total("viewers")},
        {"below": total("viewers")},
    )
    viewers = F.col("viewers")
    item_rankings = scan.rows.select(
        "shelf",
        "place",
        "item_id",
        (viewers / (F.col("above") + viewers + F.col("below"))).alias("shelf_share"),
        (viewers / F.lit(total_viewers)).alias("overall_share"),
    )
    category_views = salted_join(
        history.select(*_USER_ITEM_KEYS),
        category_items.select("item_id", "shelf"),
        ["item_id"],
    )
    user_affinities = category_views.groupBy("user_id", "shelf").agg(
        F.count("*").alias("seen")
    )
    return PreferenceModel(
        **publish_all({"shelves": item_rankings, "tastes": user_affinities}, model_dir)
    )


def generate_candidates(
    model: PreferenceModel, history: DataFrame, count: int, blend: float
) -> DataFrame:
    """Return unseen candidate items with a ``score``, guaranteed to include each user's top ``count``.

    The top ``seen + count`` ranks of a category hold at least ``count`` items the user has not viewed, and
    no lower-ranked item can outscore them. The global ranking covers categories the user never browsed.
    """
    max_rank = F.col("seen") + count - 1
    chunk_start = F.col("start")
    candidate_ranks = (
        model.tastes.withColumn(
            "start", F.explode(F.sequence(F.lit(0), max_rank, F.lit(_RANK_CHUNK_SIZE)))
        )
        # Explode ranks in chunks to avoid skew from a crawler that has viewed most of the catalogue.
        .repartition(
            get_shuffle_partitions(history.sparkSession), "user_id", "start"
        ).withColumn(
            "place",
            F.explode(
                F.sequence(
                    chunk_start, F.least(max_rank, chunk_start + _RANK_CHUNK_SIZE - 1)
                )
            ),
        )
    )
    affinity_score = F.when(F.col("shelf") == _ALL_ITEMS, 0).otherwise(
        F.col("seen") * F.col("shelf_share")
    )
    scored = salted_join(candidate_ranks, model.shelves, ["shelf", "place"]).select(
        *_USER_ITEM_KEYS,
        (affinity_score + blend * F.col("overall_share")).alias("score"),
        "overall_share",
    )
    return (
        union_all(scored, history.select(*_USER_ITEM_KEYS, F.lit(True).alias("viewed")))
        .groupBy(*_USER_ITEM_KEYS)
        .agg(
            *(F.max(name).alias(name) for name in ("score", "overall_share", "viewed"))
        )
        .filter(F.col("viewed").isNull())
        .drop("viewed")
    )


def recommend_items(
    behavior_log: DataFrame, output: str, *, count: int = 10, blend: float = 3.0
) -> DataFrame:
    """Recommend unseen items, training on all but the last day and counting hits on that holdout day.

    ``blend`` is the weight of the global prior, as a pseudo-count of viewed items. Writes ``model``,
    ``recommendations`` and ``quality`` (hits compared with a popularity baseline) under ``output``.
    """
    item_views = views(behavior_log, *_USER_ITEM_KEYS)
    is_holdout = F.col("event_time") >= F.lit(
        item_views.agg(floor_to(F.max("event_time"), DAY)).first()[0]
    )
    history = materialize(
        item_views.filter(~is_holdout)
        .groupBy(*_USER_ITEM_KEYS)
        .agg(F.max("category_id").alias("category_id"))
    )
    candidates = materialize(
        generate_candidates(train(history, f"{output}/model"), history, count, blend)
    )

    def select_top_items(score_column: str) -> DataFrame:
        return top_n(
            candidates,
            ["user_id"],
            [F.desc(score_column), "item_id"],
            count,
            "item_rank",
        )

    recommendations = publish(
        select_top_items("score").select("user_id", "item_rank", "item_id", "score"),
        f"{output}/recommendations",
    )
    with_baseline = union_all(
        recommendations.withColumn("personal", F.lit(True)),
        select_top_items("overall_share"),
    )
    hits = with_baseline.join(
        item_views.filter(is_holdout).select(*_USER_ITEM_KEYS).distinct(),
        _USER_ITEM_KEYS,
        "left_semi",
    )
    is_personalised = F.col("personal").isNotNull()
    metrics = hits.agg(
        F.count_if(is_personalised).alias("hits"),
        F.count_if(~is_personalised).alias("baseline_hits"),
    )
    publish(metrics, f"{output}/quality")
    return recommendations
