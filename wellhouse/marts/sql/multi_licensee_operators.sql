SELECT * FROM {{ marts/licensee_counts }} WHERE licensee_count > 1 ORDER BY licensee_count DESC
