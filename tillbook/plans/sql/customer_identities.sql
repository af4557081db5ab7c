WITH RECURSIVE contacts AS (
    SELECT store_id, customer_id, lower(trim(email, ' ')) AS contact FROM customer_records WHERE contains(email, '@')
    UNION ALL
    SELECT store_id, customer_id, regexp_replace(phone, '[^0-9]', '', 'g')
    FROM customer_records WHERE regexp_matches(phone, '[1-9]')
), ties AS (
    SELECT DISTINCT store_id, a.customer_id AS known, b.customer_id AS tied
    FROM contacts a JOIN contacts b USING (store_id, contact)
), reach AS (
    SELECT store_id, customer_id, customer_id AS known FROM customer_records
    UNION
    SELECT store_id, customer_id, tied FROM reach JOIN ties USING (store_id, known)
)
SELECT store_id, customer_id, min(known) AS person_id, count(*) AS accounts,
    coalesce(sum(sales), 0)::BIGINT AS person_sales_minor
FROM reach LEFT JOIN (
    SELECT store_id, customer_id AS known, sum(total_minor) AS sales FROM live_orders GROUP BY ALL
) USING (store_id, known)
GROUP BY ALL
