WITH RECURSIVE hot AS (
    SELECT floor(32 * lat)::INT AS y, floor(32 * long)::INT AS x, count(*) AS readings,
           count(*) FILTER (speed > 110) AS speeding
    FROM telemetry WHERE speed BETWEEN 0 AND 200 AND lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180
    GROUP BY 1, 2 HAVING speeding >= 2 AND 100 * speeding >= 3 * readings
), reach AS (
    SELECT y, x, y AS to_y, x AS to_x FROM hot
    UNION
    SELECT reach.y, reach.x, hot.y, hot.x
    FROM reach JOIN hot ON hot.y BETWEEN to_y - 1 AND to_y + 1 AND hot.x BETWEEN to_x - 1 AND to_x + 1
)
SELECT least_cell[1] AS cell_y, least_cell[2] AS cell_x, count(*) AS cells, sum(readings)::BIGINT AS readings,
       sum(speeding)::BIGINT AS speeding_readings
FROM hot JOIN (SELECT y, x, min([to_y, to_x]) AS least_cell FROM reach GROUP BY 1, 2) USING (y, x) GROUP BY 1, 2
