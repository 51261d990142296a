SELECT DISTINCT run_date, well_id, w.operator_code AS new_operator, d.operator_code AS stored_operator
FROM {{ cleansing/clean_wells }} w JOIN {{ marts/current_wells }} d USING (well_id)
WHERE new_operator <> stored_operator AND trim(new_operator, ' ') <> '' AND trim(stored_operator, ' ') <> ''
