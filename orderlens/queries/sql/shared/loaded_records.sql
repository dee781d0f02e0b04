WITH records AS (
    SELECT *, map(names, apply(fields, {{unmark}})) AS cell FROM ({{export_lines}}) WHERE is_loaded
), with_amounts AS (
    SELECT *, apply(apply(
        [cell['quantity'], cell['unit_price'], cell['sales'], cell['cost'], cell['profit']], {{squish}}), {{number}}
    ) AS amounts
    FROM records
)
SELECT
    line_id, file_name, line_no,
    cell['order_id'] AS order_id, cell['order_date'] AS order_date, cell['ship_date'] AS ship_date,
    cell['customer_id'] AS customer_id, cell['customer_name'] AS customer_name, cell['segment'] AS segment,
    cell['region'] AS region, cell['state'] AS state, cell['city'] AS city, cell['category'] AS category,
    cell['sub_category'] AS sub_category, cell['product_name'] AS product_name, cell['ship_mode'] AS ship_mode,
    amounts[1] AS quantity, amounts[2] AS unit_price, cell['discount'] AS discount,
    amounts[3] AS sales, amounts[4] AS cost, amounts[5] AS profit,
    cell['payment_status'] AS payment_status, cell['order_status'] AS order_status,
    list_sort([
        [name, cell[name]] FOR name IN names
        IF cell[name] IS NOT NULL AND NOT list_contains({{order_column_names}}, name)
    ]) AS also_compared
FROM with_amounts
