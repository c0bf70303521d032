-- uses: judged_replies
SELECT reply_id, data_mode, if(error_message IS NULL, 'success', 'error') AS status,
       if(error_message IS NULL, fields[1].shown, NULL) AS user_id,
       if(error_message IS NULL, fields[2].shown, NULL) AS merchant_id,
       if(error_message IS NULL, fields[3].number, NULL) AS amount,
       error_message
FROM judged_replies
