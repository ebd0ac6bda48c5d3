SELECT customer_id, min(COLUMNS(* EXCLUDE (customer_id))) FROM customers GROUP BY customer_id
