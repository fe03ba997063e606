WITH marked AS (
    SELECT *, lag(seq) OVER own IS NULL
        OR item_name IS DISTINCT FROM lag(item_name) OVER own
        OR price IS DISTINCT FROM lag(price) OVER own AS is_new
    FROM ledger
    WINDOW own AS (PARTITION BY item_id ORDER BY seq)
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY item_id ORDER BY seq) AS version_number
    FROM marked
), versions AS (
    SELECT item_id, version_number, item_name, price, min(seq) AS from_seq,
        arg_min(logged_at, seq) AS valid_from, count(*) AS txn_count
    FROM numbered
    GROUP BY ALL
)
SELECT item_id, version_number, item_name, price, from_seq, lead(from_seq) OVER own AS to_seq,
    valid_from, lead(valid_from) OVER own AS valid_to, txn_count
FROM versions
WINDOW own AS (PARTITION BY item_id ORDER BY version_number)
