SELECT if(isnan(depth) IS NOT FALSE, 'Unknown', {{depth_class}}) AS depth_category, count(*) AS events
FROM {{stored_rows}}
GROUP BY 1
