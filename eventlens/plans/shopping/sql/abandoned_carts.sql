-- Carts whose user did not buy the item within the hour.
SELECT seq AS cart_seq, user_id, item_id, event_time AS cart_time, event_time + 3600 AS deadline
FROM behavior_log AS cart
WHERE behavior = 'cart' AND user_id IS NOT NULL AND item_id IS NOT NULL AND event_time IS NOT NULL
  AND NOT EXISTS (
      SELECT 1
      FROM behavior_log AS buy
      WHERE buy.behavior = 'buy' AND buy.user_id = cart.user_id AND buy.item_id = cart.item_id
        AND buy.event_time - cart.event_time BETWEEN 0 AND 3599
  )
