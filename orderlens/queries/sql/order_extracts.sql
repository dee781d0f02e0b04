SELECT
    unnest(list_where(
        ['completed', 'non_completed', 'problem_payment', 'flagged'],
        [kept AND NOT non_completed_order, kept AND non_completed_order,
         (kept AND payment_status IN ('Failed', 'Pending', 'Refunded')) IS TRUE, data_quality_flag <> 'OK']
    )) AS extract_name,
    row_id, order_id, order_status, payment_status, calculated_sales, data_quality_flag
FROM ({{audited}})
