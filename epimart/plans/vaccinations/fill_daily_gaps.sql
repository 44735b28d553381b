SELECT location, date, total_vaccinations, daily_doses FROM ($country_dose_figures)
