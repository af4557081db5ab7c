WITH charges AS (
    SELECT store_id, payment_id, linked_order AS order_id, amount_minor,
        first(payment_id) OVER same AS first_payment_id,
        (epoch_us(event_ts) - epoch_us(first(event_ts) OVER same)) / 1e6 AS seconds_after
    FROM linked_captures WHERE linked_order IS NOT NULL AND amount_minor IS NOT NULL
    WINDOW same AS (PARTITION BY store_id, linked_order, amount_minor ORDER BY event_ts, payment_id)
)
SELECT charges.*, coalesce(refunded, 0)::BIGINT AS refunded_minor,
    greatest(amount_minor - refunded_minor, 0) AS owed_minor
FROM charges LEFT JOIN (
    SELECT store_id, payment_id, sum(amount_minor) AS refunded FROM all_refunds GROUP BY ALL
) USING (store_id, payment_id)
WHERE payment_id <> first_payment_id
