WITH spellings AS (
    SELECT column_name, raw_value, apply([raw_value], {{tidy}})[1] AS cleaned_value, count(*) AS row_count
    FROM (UNPIVOT (SELECT {{text_columns}} FROM ({{scanned}})) ON COLUMNS(*) INTO NAME column_name VALUE raw_value)
    GROUP BY column_name, raw_value
)
SELECT *, count(*) OVER (PARTITION BY column_name, cleaned_value) AS spelling_count
FROM spellings
QUALIFY spelling_count > 1
