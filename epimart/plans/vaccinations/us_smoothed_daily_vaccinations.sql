SELECT location, date, daily_vaccinations FROM ($us_dose_figures)
