SELECT {{content_columns}} FROM ({{messages}})
EXCEPT
SELECT {{content_columns}} FROM ({{audited}})
