-- The loaded customers after their feed.
WITH winners AS (SELECT cliente_id, razon_social, canal, zona FROM customer_feed_upsert WHERE outcome <> 'kept')
FROM winners
UNION ALL
FROM loaded_customers ANTI JOIN winners USING (cliente_id)
