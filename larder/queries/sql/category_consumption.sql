SELECT category, date_trunc('month', purchase_date)::DATE AS purchase_month,
    count(*) AS transaction_count, count(DISTINCT customer_id) AS customer_count,
    avg(percentage_consumed) FILTER (percentage_consumed BETWEEN 0 AND 100) AS mean_consumed
FROM purchases JOIN consumptions USING (product_id, transaction_id) JOIN products USING (product_id)
GROUP BY ALL
