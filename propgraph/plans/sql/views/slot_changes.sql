SELECT * FROM view_credit_changes
QUALIFY row_number() OVER (PARTITION BY tconst, ordering ORDER BY changed_at DESC, change_id DESC) = 1
