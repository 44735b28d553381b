-- Each place's change from the calendar day before, where both days have a count.
WITH days AS ($place_days)
SELECT today.* EXCLUDE (confirmed), today.confirmed - earlier.confirmed AS new_cases
FROM days AS today
JOIN days AS earlier ON earlier.place = today.place AND earlier.report_date = today.report_date - 1
