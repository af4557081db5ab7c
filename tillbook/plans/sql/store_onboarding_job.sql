WITH loaded AS (
    SELECT store_id, 'orders' AS table_name, last(
        total_minor ORDER BY event_ts, topic_rank, event_id, received_at, landed_id DESC) AS amount
    FROM landed_order_events GROUP BY store_id, order_id
    UNION ALL
    SELECT store_id, 'payments', first(amount_minor ORDER BY status, event_ts, event_id, received_at, landed_id)
    FROM landed_gateway_events WHERE status IN ('captured', 'failed') GROUP BY store_id, payment_id
    UNION ALL
    SELECT store_id, 'ad_spend', last(spend_minor ORDER BY fetched_at, landed_id, pos)
    FROM landed_ad_snapshots GROUP BY store_id, ad_account_id, campaign_id, spend_date
    UNION ALL
    SELECT store_id, 'shipments', last(freight_minor ORDER BY fetched_at, landed_id, pos)
    FROM landed_shipments GROUP BY store_id, shipping_partner, awb
), created AS (
    SELECT store_id, unnest(['orders', 'payments', 'ad_spend', 'shipments']) AS table_name
    FROM stores ANTI JOIN order_events USING (store_id)
)
SELECT store_id, table_name, count(loaded.store_id) AS row_count, coalesce(sum(amount), 0)::BIGINT AS amount_minor
FROM created LEFT JOIN loaded USING (store_id, table_name) GROUP BY ALL
