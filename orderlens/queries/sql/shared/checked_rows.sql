-- The rows of "source", cleaned under "settings", with the twelve row rules.
WITH parsed AS (
    SELECT
        * EXCLUDE ({{text_columns}}, order_date, ship_date),
        apply([{{text_columns}}], {{tidy}}) AS tidied,
        apply([order_date, ship_date], {{date_reading}}) AS readings,
        apply([discount], {{squish}})[1] AS discount_text,
        coalesce(ends_with(discount_text, '%'), false) AS is_percent_string,
        apply([trim(rtrim(discount_text, '%'))], {{number}})[1] / if(is_percent_string, 100, 1) AS read_discount,
        list_count([quantity, unit_price, sales, cost, profit]) = 5 AS amounts_present
    FROM ({{scanned_rows}}), settings
), valued AS (
    SELECT
        *,
        tidied[1] AS customer_name, tidied[2] AS segment, coalesce(tidied[3], 'Unknown') AS region,
        tidied[4] AS state, tidied[5] AS city, tidied[6] AS category, tidied[7] AS sub_category,
        tidied[8] AS product_name, coalesce(tidied[9], 'Unknown') AS ship_mode,
        tidied[10] AS payment_status, tidied[11] AS order_status,
        readings[1].day AS order_date, readings[2].day AS ship_date,
        coalesce(read_discount, if(amounts_present, 0, NULL)) AS exact_discount,
        apply([exact_discount * 10000], {{half_even}})[1] / 10000 AS cleaned_discount
    FROM parsed
), with_sales AS (
    SELECT
        *,
        apply([quantity * unit_price * (1 - cleaned_discount) * 100], {{half_even}})[1] AS sales_cents,
        sales_cents / 100 AS calculated_sales
    FROM valued
), with_profit AS (
    SELECT
        *,
        apply([(calculated_sales - cost) * 100], {{half_even}})[1] AS profit_cents,
        profit_cents / 100 AS calculated_profit
    FROM with_sales
)
SELECT
    *,
    apply([calculated_profit / nullif(calculated_sales, 0) * 10000], {{half_even}})[1] AS margin_points,
    margin_points / 10000 AS profit_margin,
    ship_date - order_date AS shipping_delay_days,
    month(order_date) AS order_month,
    year(order_date) AS order_year,
    tidied[3] IS NULL AS missing_region,
    tidied[9] IS NULL AS missing_ship_mode,
    read_discount IS NULL AND amounts_present AS missing_discount_filled_as_zero,
    exact_discount IS NULL AS missing_discount_unresolved,
    (exact_discount < 0) IS TRUE AS negative_discount,
    (exact_discount > high_discount) IS TRUE AS unusually_high_discount,
    order_date IS NULL AS unparseable_order_date,
    ship_date IS NULL AS unparseable_ship_date,
    (ship_date < order_date) IS TRUE AS ship_before_order,
    (abs(calculated_sales - sales) > 0.01) IS TRUE AS sales_mismatch_vs_reported,
    (abs(calculated_profit - profit) > 0.01) IS TRUE AS profit_mismatch_vs_reported,
    order_status IS DISTINCT FROM 'Completed' AS non_completed_order
FROM with_profit
