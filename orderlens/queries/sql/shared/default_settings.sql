SELECT 0.5::DOUBLE AS high_discount, false AS slashed_day_first, false AS any_difference_conflicts
