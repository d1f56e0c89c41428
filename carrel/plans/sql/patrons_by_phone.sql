SELECT DISTINCT patron_id
FROM (SELECT patron_id, unnest([phone_voice1, phone_voice2, phone_voice3]) AS phone FROM patrons)
JOIN key_lists ON lower(rtrim(key_text, ' ')) = lower(rtrim(phone, ' '))
WHERE key_kind = 'phone' AND rtrim(key_text, ' ') <> ''
