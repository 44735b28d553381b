SELECT country_region, province_state, admin2, report_date, confirmed, deaths, recovered, active
FROM global_cases
