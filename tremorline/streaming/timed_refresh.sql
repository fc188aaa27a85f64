-- The panel statement tells its windows apart by a column called hours, which here holds the tick.
WITH lookbacks AS (
    SELECT tick AS hours, TIMESTAMP '2024-01-31' + to_hours(later) AS as_of
    FROM (VALUES (1, 0), (2, 0), (3, 23), (4, 24), (5, 72)) published(tick, later)
), shown AS (
    SELECT *, row_number() OVER (PARTITION BY hours ORDER BY timestamp DESC NULLS FIRST, id) AS row_no
    FROM {{stored_events}} JOIN lookbacks ON created_at >= as_of - INTERVAL 24 HOURS
    QUALIFY row_no <= 1000
)
SELECT hours AS tick, as_of, panel, item, value FROM {{panel_items}} JOIN lookbacks USING (hours)
