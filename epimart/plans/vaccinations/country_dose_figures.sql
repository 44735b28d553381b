WITH totals AS (SELECT * FROM ($observations) WHERE total_vaccinations IS NOT NULL)
SELECT * FROM ($daily_dose_figures)
