WITH padded AS (
    SELECT store_id, feed, unhex(rpad(
        CASE WHEN strlen(signing_secret) > 64 THEN sha256(signing_secret) ELSE hex(signing_secret) END, 128,
            '0'))::BIT AS bits
    FROM store_feeds WHERE signing_secret IS NOT NULL
)
SELECT d.*, CASE WHEN json_valid(body) THEN body::JSON END AS doc,
    CASE WHEN feed = 'orders' AND topic IN ('orders/create', 'orders/updated', 'orders/cancelled') THEN 'order'
        WHEN feed = 'orders' AND topic IN ('fulfillments/create', 'fulfillments/update') THEN 'fulfillment'
        WHEN feed = 'payments' AND topic IN ('payment.captured', 'payment.failed', 'order.paid') THEN 'payment'
        WHEN feed = 'payments' AND topic = 'refund.created' THEN 'refund'
        WHEN feed = 'payments' AND topic = 'settlement.processed' THEN 'payout' ELSE 'unhandled' END AS entity,
    CASE WHEN bits IS NULL THEN 'no_secret' WHEN signature IS NULL THEN 'unsigned'
        WHEN lower(signature) = sha256(xor(bits, unhex(repeat('5c', 64))::BIT)::BLOB
            || unhex(sha256(xor(bits, unhex(repeat('36', 64))::BIT)::BLOB || encode(body)))) THEN 'valid'
        ELSE 'invalid' END AS verdict
FROM (SELECT DISTINCT * FROM webhook_inbox) d LEFT JOIN padded USING (store_id, feed)
