-- Replies without padding and code fences.
SELECT *, regexp_replace(
    rtrim(ltrim(regexp_replace(reply_text, padding, '', 'g'), '`json'), '`'), padding, '', 'g'
) AS text
FROM (SELECT *, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$' AS padding FROM model_replies)
