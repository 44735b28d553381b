SELECT * FROM ($load_audit) WHERE feed IN ('global_cases', 'india_cases', 'us_cases')
