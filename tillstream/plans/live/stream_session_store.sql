SELECT session_key, session_value, written_at, write_id
FROM session_writes
QUALIFY row_number() OVER (PARTITION BY session_key ORDER BY written_at DESC, write_id DESC) = 1
    AND session_value IS NOT NULL
