SELECT row_id, order_id, copies, first_row_id, kept, exact_duplicate_row FROM ({{audited}})
