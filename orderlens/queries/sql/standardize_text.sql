SELECT row_id, order_id, customer_id, {{text_columns}}, missing_region, missing_ship_mode FROM ({{audited}})
