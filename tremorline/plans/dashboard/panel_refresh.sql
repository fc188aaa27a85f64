WITH lookbacks AS (SELECT unnest([1, 6, 24, 168]) AS hours), shown AS {{lookback_rows}}
SELECT * FROM {{panel_items}}
