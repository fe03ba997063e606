-- The event time, window time and clock of every transaction.
WITH filled AS (
    SELECT seq, epoch_us(coalesce(txn_time, max(txn_time) OVER (ORDER BY seq))) AS event_us
    FROM stock_transactions
), placed AS (
    SELECT seq, event_us, txn_state, CASE WHEN item_id IS NOT NULL
        THEN max(event_us) OVER (PARTITION BY item_id ORDER BY seq) END AS window_us
    FROM filled LEFT JOIN ledger USING (seq)
)
SELECT seq, event_us, window_us,
    max(CASE WHEN txn_state = 'REJECTED' THEN window_us END) OVER (ORDER BY seq) AS stream_us
FROM placed
