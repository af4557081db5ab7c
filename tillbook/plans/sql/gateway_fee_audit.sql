SELECT *, quantile_cont(rate_bp, 0.5) OVER (PARTITION BY store_id, pay_method) AS usual_rate_bp
FROM (
    SELECT store_id, payment_id, pay_method, amount_minor, fee_minor,
        floor(10000 * fee_minor / amount_minor)::BIGINT AS rate_bp
    FROM all_captures WHERE amount_minor > 0 AND fee_minor IS NOT NULL AND pay_method IS NOT NULL
)
QUALIFY rate_bp > 1.25 * usual_rate_bp
