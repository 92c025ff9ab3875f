-- Each purchase with the buyer's last ad click of the hour before it.
SELECT buy.seq AS buy_seq, buy.user_id, buy.item_id, buy.event_time AS buy_time,
       click.seq AS click_seq, click.ad_id, buy.event_time - click.event_time AS delay_seconds
FROM (SELECT * FROM behavior_log WHERE behavior = 'buy' AND user_id IS NOT NULL AND event_time IS NOT NULL) AS buy
LEFT JOIN (SELECT * FROM ad_click_log WHERE ad_id IS NOT NULL) AS click
    ON click.user_id = buy.user_id AND click.event_time > buy.event_time - 3600 AND click.event_time <= buy.event_time
QUALIFY row_number() OVER (PARTITION BY buy.seq ORDER BY click.event_time DESC, click.seq DESC) = 1
