SELECT * EXCLUDE (after_gq) FROM filter_funnel
