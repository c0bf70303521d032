-- uses: json_members
-- Each valid JSON text as a map from "/key/key" to that member; "" is the whole.
SELECT text, map_from_entries(list((
    array_to_string(list_prepend('', path), '/'), {'type': type, 'shown': shown, 'number': number}
))) AS m
FROM json_members
GROUP BY text
