WITH RECURSIVE places AS (
    SELECT
        floor(4 * max(lat) FILTER (report_date = '2021-03-31'))::INTEGER AS cell_y,
        floor(4 * max(long_) FILTER (report_date = '2021-03-31'))::INTEGER AS cell_x,
        max(confirmed) FILTER (report_date = '2021-03-31')
            - max(confirmed) FILTER (report_date = '2021-03-17') AS gained
    FROM global_cases
    WHERE confirmed IS NOT NULL AND abs(lat) <= 90 AND abs(long_) <= 180
    GROUP BY country_region, province_state, admin2
), hot AS (
    SELECT cell_y, cell_x, sum(gained)::BIGINT AS new_cases
    FROM places
    GROUP BY ALL
    HAVING new_cases >= 50
), reached(cell_y, cell_x, new_cases, y, x, cases) AS (
    SELECT *, * FROM hot
    UNION
    SELECT reached.cell_y, reached.cell_x, reached.new_cases, hot.*
    FROM reached JOIN hot ON hot.cell_y BETWEEN y - 1 AND y + 1 AND abs(hot.cell_x - x) <= 1
)
SELECT cell_y, cell_x, new_cases, min(y) AS cluster_y, first(x ORDER BY y, x) AS cluster_x,
    count(*) AS cluster_cells, sum(cases)::BIGINT AS cluster_cases
FROM reached
GROUP BY ALL
