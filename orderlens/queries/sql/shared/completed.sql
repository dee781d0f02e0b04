FROM ({{audited}}) WHERE kept AND order_status = 'Completed'
