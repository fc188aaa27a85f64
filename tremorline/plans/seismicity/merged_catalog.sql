SELECT e.*, group_size AS reports,
       max(magnitude) FILTER (magnitude BETWEEN -2 AND 10) OVER quake
       - min(magnitude) FILTER (magnitude BETWEEN -2 AND 10) OVER quake AS magnitude_spread,
       first_value(net) OVER (PARTITION BY group_id ORDER BY created_at, id) AS first_net
FROM {{stored_rows}} AS e
JOIN {{event_alias_groups}} USING (id)
WINDOW quake AS (PARTITION BY group_id)
QUALIFY preferred
