SELECT product_id, transaction_id, percentage_consumed FROM consumptions
