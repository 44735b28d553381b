SELECT location, date, daily_vaccinations FROM ($country_dose_figures)
