WITH bounced AS (
    SELECT key_kind, lower(rtrim(key_text, ' ')) AS folded FROM key_lists WHERE rtrim(key_text, ' ') <> ''
), phones AS (
    SELECT patron_id, unnest([phone_voice1, phone_voice2, phone_voice3]) AS phone FROM patrons
), flagged AS (
    SELECT patron_id,
           coalesce(lower(rtrim(email_address, ' ')) IN (SELECT folded FROM bounced WHERE key_kind = 'email'), false)
               AS by_email,
           patron_id IN (SELECT patron_id FROM phones JOIN bounced ON folded = lower(rtrim(phone, ' '))
                         WHERE key_kind = 'phone') AS by_phone,
           coalesce(list_contains(record_set_ids, 900), false) AS was_member
    FROM patrons
)
SELECT * FROM flagged WHERE by_email OR by_phone OR was_member
