SELECT txn_ref, received_at, copies FROM copies
