-- Problems of every run config.
WITH r AS (
    SELECT run_id,
           list_filter([
               CASE WHEN (CASE WHEN from_year IS NULL OR from_year = 0 THEN 2009 ELSE from_year END)
                       > (CASE WHEN to_year IS NULL OR to_year = 0 THEN year(started_at) ELSE to_year END) THEN 'empty_year_range' END,
               CASE WHEN len(types) > len(list_distinct(types)) THEN 'repeated_type' END,
               CASE WHEN len(list_filter(types, lambda t: t <> lower(t) OR t <> trim(t))) > 0 THEN 'untidy_type' END,
               CASE WHEN mode IS NOT NULL AND mode NOT IN ('full', 'incremental') THEN 'unknown_mode' END,
               CASE WHEN max_entries < 0 THEN 'negative_max_entries' END,
               CASE WHEN len(include) = 0 THEN 'empty_include' END
           ], lambda x: x IS NOT NULL) AS problems
    FROM sync_runs
)
SELECT run_id, list_sort(list_distinct(problems)) AS problems FROM r WHERE len(problems) > 0
