WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([operator_code, licensee_code]) AS company, unnest([licensee_code, operator_code]) AS partner,
        unnest([true, false]) AS is_operator
    FROM dim_operator
    WHERE is_current
), companies AS MATERIALIZED (
    SELECT company, bool_or(is_operator) AS is_operator FROM links WHERE trim(company, ' ') <> '' GROUP BY company
), reach AS (
    SELECT company AS origin, company FROM companies
    UNION
    SELECT origin, partner FROM reach JOIN links USING (company) WHERE trim(partner, ' ') <> '' AND partner > origin
)
SELECT company AS company_code, group_code, count(*) OVER same_group AS group_companies,
    count(*) FILTER (is_operator) OVER same_group AS group_operators
FROM companies JOIN (SELECT company, min(origin) AS group_code FROM reach GROUP BY company) USING (company)
WINDOW same_group AS (PARTITION BY group_code)
