"""Account risk profiling and linked account detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions import all_not_null
from eventlens.operators.graph import connected_components
from eventlens.operators.paths import find_nearest_sources
from eventlens.operators.ranking import top_n
from eventlens.operators.salting import with_group_totals
from eventlens.operators.union import union_all
from eventlens.plans.activity import BUY, VIEW, behavior_is
from eventlens.plans.ads.screening import DAILY_CLICK_LIMIT, offences
from eventlens.plans.logins.patterns import FAIL, SUCCESS, failure_pairs, outcome_is
from eventlens.storage.scratch import materialize

GATEWAY_USER_THRESHOLD = 20


def user_risk_profile(
    behavior_log: DataFrame,
    ad_click_log: DataFrame,
    login_log: DataFrame,
    *,
    limit: int = DAILY_CLICK_LIMIT
) -> DataFrame:
    """Return one row per user with shopping, ad click and login failure counts.

    Metrics from all logs are unioned and summed per user in a single aggregation to avoid joins.
    """

    def select_metrics(df: DataFrame, **metrics: Column) -> DataFrame:
        return df.select(
            "user_id",
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    is_valid = all_not_null("user_id", "event_time")
    user_metrics = union_all(
        select_metrics(
            behavior_log.filter(is_valid),
            views=behavior_is(VIEW),
            buys=behavior_is(BUY),
        ),
        select_metrics(ad_click_log.filter(is_valid), click_count=F.lit(1)),
        select_metrics(
            offences(ad_click_log, limit=limit), blocked_clicks=F.col("excess_clicks")
        ),
        select_metrics(login_log.filter(is_valid), login_failures=outcome_is(FAIL)),
        select_metrics(failure_pairs(login_log), failure_pairs=F.lit(1)),
    )
    totals = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in user_metrics.drop("user_id").columns
    )
    return user_metrics.groupBy("user_id").agg(*totals)


def find_shared_ips(login_log: DataFrame, gateway_users: int) -> DataFrame:
    """Return account (``member``) and IP (``group``) pairs for IPs with successful logins from multiple accounts.

    An IP with more than ``gateway_users`` accounts is treated as a public gateway and does not link accounts.
    """
    logins = login_log.filter(
        outcome_is(SUCCESS) & all_not_null("user_id") & (F.col("ip") != "")
    )
    # Keeping one account above the threshold is enough to identify a gateway.
    capped_ip_users = top_n(
        logins.select("ip", "user_id").distinct(),
        ["ip"],
        ["user_id"],
        gateway_users + 1,
        "place",
    )
    users_by_ip = capped_ip_users.groupBy("ip").agg(
        F.collect_list("user_id").alias("users")
    )
    shared_ips = users_by_ip.filter(F.size("users").between(2, gateway_users))
    return materialize(
        shared_ips.select(
            F.explode("users").alias("member"), F.col("ip").alias("group")
        )
    )


def account_rings(
    login_log: DataFrame, *, gateway_users: int = GATEWAY_USER_THRESHOLD
) -> DataFrame:
    """Find connected components of accounts linked by shared IPs. ``ring_id`` is the component's smallest user ID."""
    members = connected_components(find_shared_ips(login_log, gateway_users)).toDF(
        "user_id", "ring_id"
    )
    return with_group_totals(members, ["ring_id"], ring_size=F.count("*"))


def blacklist_proximity(
    ad_click_log: DataFrame,
    login_log: DataFrame,
    *,
    limit: int = DAILY_CLICK_LIMIT,
    gateway_users: int = GATEWAY_USER_THRESHOLD
) -> DataFrame:
    """Return the shared-IP hop count to the nearest offender for every offender and linked account."""
    offenders = (
        offences(ad_click_log, limit=limit)
        .select(F.col("user_id").alias("member"))
        .distinct()
    )
    distances = find_nearest_sources(
        find_shared_ips(login_log, gateway_users), offenders
    )
    return distances.toDF("user_id", "hops", "nearest_offender")
