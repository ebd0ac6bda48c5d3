SELECT seller_id, min(COLUMNS(* EXCLUDE (seller_id))) FROM sellers GROUP BY seller_id
