SELECT store_id, timezone(coalesce(tz, 'UTC'), instant)::DATE AS business_date, count(order_id) AS orders,
    coalesce(sum(total_minor), 0)::BIGINT AS sales_minor, coalesce(sum(amount_minor), 0)::BIGINT AS captured_minor,
    coalesce(sum(fee_minor), 0)::BIGINT AS fees_minor, coalesce(sum(refunded), 0)::BIGINT AS refunds_minor
FROM (
    SELECT store_id, created_at AS instant, order_id, total_minor FROM live_orders
    UNION ALL BY NAME SELECT store_id, event_ts AS instant, amount_minor, fee_minor FROM all_captures
    UNION ALL BY NAME SELECT store_id, event_ts AS instant, amount_minor AS refunded FROM all_refunds
) LEFT JOIN stores USING (store_id) GROUP BY ALL
