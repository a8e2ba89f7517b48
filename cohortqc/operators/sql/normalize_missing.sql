SELECT run_id,
    CASE WHEN NOT list_contains(markers, COLUMNS(* EXCLUDE (run_id, markers)))
        THEN COLUMNS(* EXCLUDE (run_id, markers)) END
FROM (SELECT *, (SELECT list(marker) FROM missing_markers) AS markers FROM saved_manifests)
