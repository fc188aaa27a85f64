WITH lookbacks AS (SELECT 24 AS hours), shown AS (SELECT * FROM {{lookback_rows}} WHERE hours = 24 AND row_no <= 1000)
SELECT panel, item, value FROM {{panel_items}}
