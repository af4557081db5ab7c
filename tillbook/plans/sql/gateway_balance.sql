WITH moves AS (
    SELECT *, timezone(coalesce(tz, 'UTC'), event_ts)::DATE AS business_date
    FROM (
        SELECT store_id, event_ts, coalesce(amount_minor, 0) - coalesce(fee_minor, 0) AS taken FROM all_captures
        UNION ALL BY NAME SELECT store_id, event_ts, amount_minor AS paid FROM all_payouts
    ) LEFT JOIN stores USING (store_id)
), calendar AS (
    SELECT store_id, unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY))::DATE
        AS business_date
    FROM moves GROUP BY store_id
), daily AS (
    SELECT store_id, business_date, coalesce(sum(taken), 0)::BIGINT AS taken, coalesce(sum(paid), 0)::BIGINT AS paid
    FROM calendar LEFT JOIN moves USING (store_id, business_date) GROUP BY ALL
)
SELECT store_id, business_date, (sum(taken - paid) OVER so_far - taken + paid)::BIGINT AS opening_minor,
    taken AS net_captured_minor, paid AS paid_out_minor, (sum(taken - paid) OVER so_far)::BIGINT AS closing_minor
FROM daily WINDOW so_far AS (PARTITION BY store_id ORDER BY business_date)
