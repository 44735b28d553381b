SELECT location, date, total_vaccinations, daily_vaccinations_raw
FROM ($country_dose_figures)
WHERE total_vaccinations IS NOT NULL
