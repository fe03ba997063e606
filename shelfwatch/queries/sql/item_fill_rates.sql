WITH shipments AS (
    SELECT item_id, quantity, txn_state = 'REJECTED' AS refused,
        quantity::DECIMAL(20, 0) * coalesce(price, 0) AS worth
    FROM ledger
    WHERE request_type = 'SHIPPING' AND quantity > 0
)
SELECT item_id, count(*) AS shipment_count, count(*) FILTER (refused) AS rejected_count,
    sum(quantity)::BIGINT AS requested_units, sum(if(refused, 0, quantity))::BIGINT AS shipped_units,
    shipped_units / requested_units AS fill_rate,
    sum(if(refused, 0, worth))::DECIMAL(38, 2) AS shipped_value,
    sum(if(refused, worth, 0))::DECIMAL(38, 2) AS rejected_value
FROM shipments
GROUP BY item_id
