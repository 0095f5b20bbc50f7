WITH RECURSIVE links AS (
    SELECT a.zone_name, b.zone_name AS other FROM zones_clean a JOIN zones_clean b
      ON a.min_lat <= b.max_lat AND b.min_lat <= a.max_lat AND a.min_long <= b.max_long AND b.min_long <= a.max_long
), reach AS (
    SELECT zone_name, other FROM links
    UNION
    SELECT reach.zone_name, links.other FROM reach JOIN links ON links.zone_name = reach.other
)
SELECT zone_name, min(other) AS group_name, count(*) AS group_size,
       (SELECT count(*) - 1 FROM links WHERE links.zone_name = reach.zone_name) AS neighbours
FROM reach GROUP BY zone_name
