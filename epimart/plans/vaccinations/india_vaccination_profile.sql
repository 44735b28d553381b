WITH newest AS (
    SELECT state, updated_on,
        max(total_doses_administered) AS doses,
        max(second_dose_administered) AS second_doses,
        max(total_covaxin_administered) AS covaxin,
        max(female_individuals_vaccinated) AS women,
        max(total_individuals_vaccinated) AS people,
        max(total_sessions_conducted) AS sessions
    FROM india_vaccinations
    WHERE state <> 'India' AND updated_on IS NOT NULL AND total_doses_administered IS NOT NULL
    GROUP BY state, updated_on
    QUALIFY updated_on = max(updated_on) OVER (PARTITION BY state)
)
SELECT state, updated_on, doses AS total_doses_administered, population,
    if(population > 0, doses * 1e2 / population, NULL) AS doses_per_hundred,
    if(doses > 0, second_doses / doses, NULL) AS second_dose_share,
    if(doses > 0, covaxin / doses, NULL) AS covaxin_share,
    if(people > 0, women / people, NULL) AS female_share,
    if(sessions > 0, doses / sessions, NULL) AS doses_per_session
FROM newest LEFT JOIN ($state_populations) ON country_region = 'India' AND province_state = state
