SELECT unnest({{rule_names}}) AS rule_name, unnest(range(14)) AS rule_no
