"""Registry of streaming and batch jobs, keyed by CLI command name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from eventlens.plans.ads import blacklist, fraud_model, peaks, screening, wall_clock
from eventlens.plans.ads import jobs as ad_jobs
from eventlens.plans.ingest import disorder, file_load
from eventlens.plans.items import lateness, navigation, rankings
from eventlens.plans.items import jobs as item_jobs
from eventlens.plans.logins import anomalies, backtest, patterns
from eventlens.plans.logins import jobs as login_jobs
from eventlens.plans.marketing import channels
from eventlens.plans.marketing import jobs as marketing_jobs
from eventlens.plans.orders import reports, status
from eventlens.plans.orders import jobs as order_jobs
from eventlens.plans.payments import audit, delays, matching
from eventlens.plans.payments import jobs as payment_jobs
from eventlens.plans.risk import accounts, alerts
from eventlens.plans.shopping import (
    baskets,
    cart_model,
    journeys,
    recommendations,
    segments,
)
from eventlens.plans.shopping import jobs as shopping_jobs
from eventlens.plans.traffic import count_table, forecast, sketches, visitors
from eventlens.plans.traffic import jobs as traffic_jobs
from eventlens.streaming.job import StreamJob

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "hot_items_job": item_jobs.HotItemsJob,
    "revised_hot_items_job": item_jobs.RevisedHotItemsJob,
    "corrected_item_views_job": item_jobs.CorrectedItemViewsJob,
    "page_views_job": traffic_jobs.PageViewsJob,
    "unique_visitors_job": traffic_jobs.UniqueVisitorsJob,
    "bitmap_visitors_job": traffic_jobs.BitmapVisitorsJob,
    "approx_unique_visitors": traffic_jobs.EstimatedVisitorsJob,
    "hourly_traffic_from_files": traffic_jobs.HourlyTrafficJob,
    "visitor_sessions": shopping_jobs.SessionsJob,
    "abandoned_carts": shopping_jobs.AbandonedCartsJob,
    "marketing_by_channel_job": marketing_jobs.MarketingByChannelJob,
    "marketing_total_job": marketing_jobs.MarketingTotalJob,
    "ad_clicks_by_province_job": ad_jobs.ClicksByProvinceJob,
    "screened_ad_clicks_job": ad_jobs.ScreenedClicksJob,
    "clean_clicks_job": ad_jobs.CleanClicksJob,
    "click_fraud_warnings": ad_jobs.ClickWarningsJob,
    "click_blacklist_wall_clock_reset": ad_jobs.WallClockLimitJob,
    "wall_clock_ad_clicks_job": wall_clock.WallClockClicksJob,
    "login_failure_bursts_job": login_jobs.FailureBurstsJob,
    "consecutive_login_failures_job": login_jobs.ConsecutiveFailuresJob,
    "login_success_after_failures": login_jobs.SuccessAfterFailuresJob,
    "ip_failure_alerts": login_jobs.AddressFailuresJob,
    "order_timeout_job": order_jobs.OrderTimeoutJob,
    "order_payment_status_job": order_jobs.OrderStatusJob,
    "order_status_changes": order_jobs.OrderNoticesJob,
    "payment_reconciliation_job": payment_jobs.ReconciliationJob,
}

# Positional parameters name a job's input tables, and keyword-only parameters become CLI options.
# Jobs that take ``output`` write their own results; otherwise the CLI publishes the returned DataFrame.
BATCH_JOBS: dict[str, Callable[..., DataFrame]] = {
    "item_view_counts": rankings.item_view_counts,
    "hot_items_report": rankings.write_hot_items_report,
    "hot_items_by_category": rankings.hot_items_by_category,
    "hot_items_by_visitors": rankings.hot_items_by_visitors,
    "hot_item_streaks": rankings.hot_item_streaks,
    "rising_items": rankings.rising_items,
    "late_item_view_counts": lateness.publish_corrected_counts,
    "hot_items_live_revisions": lateness.ranking_revisions,
    "item_navigation_rank": navigation.item_navigation_rank,
    "window_counts": visitors.window_counts,
    "running_unique_visitors": visitors.running_unique_visitors,
    "sliding_unique_visitors": visitors.sliding_unique_visitors,
    "page_views_dropping_late_rows": visitors.page_views_dropping_late_rows,
    "traffic_rollup": visitors.traffic_rollup,
    "traffic_since_midnight": visitors.traffic_since_midnight,
    "visitor_retention": visitors.visitor_retention,
    "bitmap_size_undercount": visitors.bitmap_size_undercount,
    "upsert_window_counts": count_table.upsert_window_counts,
    "visitor_sketch_rollup": sketches.store_visitor_sketches,
    "returning_visitor_filter": sketches.flag_returning_visitors,
    "approx_hot_items": sketches.approx_hot_items,
    "category_traffic_forecast": forecast.forecast_category_traffic,
    "purchase_funnel": journeys.purchase_funnel,
    "ad_purchase_attribution": journeys.ad_purchase_attribution,
    "ad_conversion": journeys.ad_conversion,
    "cart_purchase_model": cart_model.predict_cart_purchases,
    "item_recommendations": recommendations.recommend_items,
    "items_bought_together": baskets.items_bought_together,
    "visitor_segments": segments.segment_visitors,
    "apply_segments": segments.apply_segments,
    "channel_activity_share": channels.channel_activity_share,
    "channel_conversion": channels.channel_conversion,
    "approx_channel_overlap": channels.approx_channel_overlap,
    "click_warnings": screening.click_warnings,
    "screened_clicks": screening.screened_clicks,
    "top_ads_by_province": screening.top_ads_by_province,
    "click_fraud_impact": screening.click_fraud_impact,
    "peak_click_hour_by_ad": peaks.peak_click_hour_by_ad,
    "blacklist_table_merge": blacklist.merge_blacklist,
    "click_fraud_classifier": fraud_model.score_clickers,
    "apply_fraud_model": fraud_model.apply_fraud_model,
    "login_bursts_backfill": patterns.backfill_bursts,
    "login_rule_backtest": backtest.backtest_rules,
    "login_anomaly_scores": anomalies.login_anomaly_scores,
    "order_timeouts_dropping_late_rows": status.timeouts_dropping_late_rows,
    "order_outcomes_by_hour": reports.order_outcomes_by_hour,
    "open_order_backlog": reports.open_order_backlog,
    "unmatched_payments": matching.unmatched_payments,
    "unmatched_receipts": matching.unmatched_receipts,
    "reconciliation_replay": matching.pair_one_to_one,
    "daily_reconciliation_summary": matching.daily_reconciliation_summary,
    "order_settlement_ledger": audit.update_ledger,
    "duplicate_payments": audit.duplicate_payments,
    "approx_payment_delay_quantiles": delays.delay_quantiles,
    "provider_slowdowns": delays.provider_slowdowns,
    "routed_alert_feed": alerts.publish_alerts,
    "user_risk_profile": accounts.user_risk_profile,
    "shared_ip_account_rings": accounts.account_rings,
    "blacklist_proximity": accounts.blacklist_proximity,
    "strict_log_file_load": file_load.load_files,
    "late_row_audit": disorder.audit_all_logs,
}
