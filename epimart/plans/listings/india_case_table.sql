SELECT * FROM ($country_case_reports)
