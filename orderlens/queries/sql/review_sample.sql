SELECT
    stratum, row_id, order_id, data_quality_flag,
    count(*) OVER (PARTITION BY stratum) AS stratum_rows, stratum_rows / least(stratum_rows, 50) AS sample_weight
FROM (SELECT *, unnest(if(len(fired) = 0, ['OK'], fired)) AS stratum FROM ({{kept}}))
QUALIFY row_number() OVER (PARTITION BY stratum ORDER BY sha256(stratum || ':' || row_id)) <= 50
