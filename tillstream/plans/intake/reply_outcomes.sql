-- uses: judged_replies
SELECT shape, coalesce(error_message, 'success') AS outcome, count(*) AS reply_count,
       reply_count / sum(reply_count) OVER (PARTITION BY shape) AS share
FROM judged_replies GROUP BY shape, outcome
