SELECT row_no, texts.*
FROM {{lookback_rows}} JOIN {{display_format}} AS texts USING (id)
WHERE hours = 24 AND row_no <= 10
