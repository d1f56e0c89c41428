SELECT DISTINCT patron_id
FROM patrons JOIN key_lists ON lower(rtrim(key_text, ' ')) = lower(rtrim(email_address, ' '))
WHERE key_kind = 'email' AND rtrim(key_text, ' ') <> ''
