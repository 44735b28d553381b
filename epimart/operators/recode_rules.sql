-- Each old name with its new name, which is null if there are several.
SELECT old_name, if(count(DISTINCT new_name) = 1, min(new_name), NULL) AS new_name
FROM country_recodes
WHERE old_name <> new_name
GROUP BY old_name
