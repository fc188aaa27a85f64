SELECT if(isnan(magnitude) IS NOT FALSE, 'Unknown', {{magnitude_class}}) AS magnitude_category, count(*) AS events
FROM {{stored_rows}}
GROUP BY 1
