PIVOT (
    SELECT * EXCLUDE (report_date), strftime(report_date, 'd%Y%m%d') AS day
    FROM ($confirmed_by_place)
) ON day USING max(confirmed)
