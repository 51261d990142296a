-- New keys are null.
SELECT * FROM {{ plans/dim_well_merge }}
