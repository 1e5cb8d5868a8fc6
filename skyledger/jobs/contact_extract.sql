WITH parsed AS (
  SELECT ticket_no, contact_data,
         CASE WHEN json_valid(contact_data) AND regexp_matches(contact_data, '^\s*\{') THEN contact_data END AS contact
  FROM (SELECT DISTINCT ticket_no, contact_data FROM tickets)
)
SELECT ticket_no,
       CASE WHEN contact IS NOT NULL THEN 'ok'
            WHEN trim(contact_data, ' ') <> '' THEN 'malformed'
            ELSE 'missing' END AS state,
       CASE WHEN json_type(contact, '$.phone') = 'VARCHAR'
            THEN nullif(regexp_replace(json_extract_string(contact, '$.phone'), '[^0-9]', '', 'g'), '') END AS phone,
       CASE WHEN json_type(contact, '$.email') = 'VARCHAR'
            THEN nullif(lower(trim(json_extract_string(contact, '$.email'), ' ')), '') END AS email
FROM parsed
