-- Per batch with a call: its first reply that is not blank, or else why its last call failed.
SELECT batch_ref, arg_min(reply, call_id) AS summary,
       if(summary IS NULL,
          coalesce(nullif(arg_max_null(error_text, call_id), ''), 'there was no reply'),
          NULL) AS failure
FROM (
    SELECT *, nullif(regexp_replace(reply_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
                  AS reply
    FROM audit_calls
)
GROUP BY batch_ref
