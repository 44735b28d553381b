SELECT * FROM ($load_audit) WHERE feed IN ('vaccinations', 'by_age', 'by_manufacturer', 'locations')
