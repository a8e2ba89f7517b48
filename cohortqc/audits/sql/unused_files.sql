SELECT cohort, file_name, size_bytes,
    CASE WHEN NOT starts_with(cohort, 'Cohort_') THEN 'NOT_A_COHORT'
        WHEN cohort NOT IN (SELECT cohort FROM samples) THEN 'NO_SHEET'
        WHEN [cohort, file_name] IN (SELECT [cohort, file_name] FROM prefix_matches) THEN 'AMBIGUOUS'
        ELSE 'UNCLAIMED' END AS reason
FROM input_files ANTI JOIN file_owners USING (cohort, file_name)
WHERE ends_with(file_name, '.gz')
