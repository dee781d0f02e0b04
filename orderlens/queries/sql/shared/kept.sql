FROM ({{audited}}) WHERE kept
