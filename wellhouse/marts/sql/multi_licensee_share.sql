WITH counts AS {{ marts/licensee_counts }}
SELECT licensee_count, count(*) AS operators, count(*) / (SELECT count(*) FROM counts) AS operator_share,
    (SELECT avg((licensee_count > 1)::INTEGER) FROM counts) AS multi_licensee_share
FROM counts
GROUP BY licensee_count
