WITH typed AS (
    SELECT line_id, trim(zone_name, ' ') AS zone_name,
           try_cast(regexp_extract(trim(COLUMNS('^m(in|ax)_'), ' '),
               '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE)
    FROM restricted_zones
)
SELECT *, CASE WHEN row_number() OVER (PARTITION BY upper(zone_name) ORDER BY line_id) > 1 THEN 'Duplicate Zone Name'
           ELSE concat_ws(' | ',
    CASE WHEN zone_name IS NULL OR lower(zone_name) IN ('', 'null') THEN 'Invalid/Missing Name' END,
    CASE WHEN length(zone_name) > 100 THEN 'Name too long' END,
    CASE WHEN NOT regexp_full_match(zone_name, '[A-Za-z0-9_-]+') THEN 'Special characters/Unicode not allowed' END,
    CASE WHEN min_lat IS NULL OR max_lat IS NULL THEN 'Latitude missing/non-numeric' END,
    CASE WHEN min_long IS NULL OR max_long IS NULL THEN 'Longitude missing/non-numeric' END,
    CASE WHEN min_lat < -90 OR max_lat > 90 THEN 'Lat out of bounds' END,
    CASE WHEN min_long < -180 OR max_long > 180 THEN 'Long out of bounds' END,
    CASE WHEN min_lat >= max_lat THEN 'Lat Inverted/Zero-Area' END,
    CASE WHEN min_long >= max_long THEN 'Long Inverted/Zero-Area' END,
    CASE WHEN min_lat = 0 AND max_lat = 0 AND min_long = 0 THEN 'Null Island Suspicion' END,
    CASE WHEN max_lat - min_lat > 170 AND max_long - min_long > 350 THEN 'Global-scale zone suspicious' END
) END AS reason
FROM typed
