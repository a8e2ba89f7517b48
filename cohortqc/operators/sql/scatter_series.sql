SELECT cohort, measure AS x_measure, value AS x, het_count
FROM measure_values WHERE measure <> 'Het_Count' AND cohort IS NOT NULL AND het_count IS NOT NULL
