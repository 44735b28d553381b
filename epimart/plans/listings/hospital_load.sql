SELECT location, date,
    if(population > 0, hosp_patients * 1e5 / population, NULL) AS hosp_patients_per_100k,
    if(population > 0, icu_patients * 1e5 / population, NULL) AS icu_patients_per_100k
FROM combined_daily
