WITH cut AS (
    SELECT seq, date_trunc('second', make_timestamp(epoch_us(txn_time))) AS moment
    FROM stock_transactions
)
SELECT seq, strftime(moment, '%d-%m-%Y %I:%M:%S') AS wire_12h,
    strftime(moment, '%d-%m-%Y %H:%M:%S') AS wire_24h,
    if(hour(moment) >= 12, moment - INTERVAL 12 HOUR, moment) AS read_12h, moment AS read_24h,
    hour(moment) >= 12 AS damaged
FROM cut
