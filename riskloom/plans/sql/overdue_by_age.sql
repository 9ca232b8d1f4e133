-- All overdue actions, numbered from the oldest.
-- uses: overdue_actions
SELECT row_number() OVER (ORDER BY ageing_band_sort, days_overdue DESC, action_id) AS position, *
FROM overdue_actions
