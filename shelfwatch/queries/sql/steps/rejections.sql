SELECT * FROM ledger WHERE txn_state = 'REJECTED'
