-- Ordered pairs of items with at least two buyers in common.
WITH purchases AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS buyers
    FROM (SELECT DISTINCT user_id, item_id FROM behavior_log WHERE behavior = 'buy')
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL
)
SELECT own.item_id, other.item_id AS other_item_id, count(*) AS shared_buyers, shared_buyers / own.buyers AS confidence,
       confidence * (SELECT count(DISTINCT user_id) FROM purchases) / other.buyers AS lift
FROM purchases AS own JOIN purchases AS other USING (user_id)
WHERE own.item_id <> other.item_id
GROUP BY own.item_id, other.item_id, own.buyers, other.buyers
HAVING shared_buyers >= 2
