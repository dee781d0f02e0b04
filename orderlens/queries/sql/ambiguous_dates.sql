WITH swaps AS (
    SELECT *, [
        CASE WHEN r.layout IN ('M/D/YYYY', 'D-M-YYYY') AND day(r.day) <= 12 AND day(r.day) <> month(r.day)
            THEN make_date(year(r.day), day(r.day), month(r.day)) END
        FOR r IN readings] AS swapped
    FROM ({{audited}})
)
SELECT
    row_id, order_date, ship_date, shipping_delay_days,
    swapped[1] AS swapped_order_date, swapped[2] AS swapped_ship_date,
    list_min([
        delay FOR delay IN
            [ship_date - order_date, ship_date - swapped[1], swapped[2] - order_date, swapped[2] - swapped[1]]
        IF delay >= 0]) AS shortest_delay_days,
    ship_before_order AND shortest_delay_days IS NOT NULL AS swap_explains
FROM swaps
WHERE list_count(swapped) > 0
