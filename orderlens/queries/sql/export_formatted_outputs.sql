SELECT * REPLACE (
    order_date::VARCHAR AS order_date,
    ship_date::VARCHAR AS ship_date,
    apply([unit_price], {{currency}})[1] AS unit_price,
    apply([sales], {{currency}})[1] AS sales,
    apply([cost], {{currency}})[1] AS cost,
    apply([profit], {{currency}})[1] AS profit,
    apply([calculated_sales], {{currency}})[1] AS calculated_sales,
    apply([calculated_profit], {{currency}})[1] AS calculated_profit,
    apply([cleaned_discount], {{percent}})[1] AS cleaned_discount,
    apply([profit_margin], {{percent}})[1] AS profit_margin
)
FROM ({{cleaned_orders}})
