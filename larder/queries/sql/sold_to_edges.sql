SELECT seller AS selling_customer_id, buyer AS buying_customer_id, selling_date FROM resales
