-- The fields of each non-empty record of each decodable upload; line 1 is the header.
WITH decoded AS (
  SELECT
    upload_id,
    CASE
      WHEN encoding IS DISTINCT FROM 'windows-1251' THEN try(decode(content))
      WHEN NOT list_contains(bytes, 152) THEN array_to_string(list_transform(bytes, lambda byte:
        CASE
          WHEN byte < 128 THEN chr(byte)
          WHEN byte >= 192 THEN chr(unicode('А') + byte - 192)
          -- The characters of windows-1251 for the bytes 128 to 191; 152 is undefined.
          ELSE ('ЂЃ‚ѓ„…†‡€‰Љ‹ЊЌЋЏђ‘’“”•–—?™љ›њќћџ' || chr(160) || 'ЎўЈ¤Ґ¦§Ё©Є«¬' || chr(173)
            || '®Ї°±Ііґµ¶·ё№є»јЅѕї')[byte - 127]
        END), '')
    END AS text
  FROM (
    SELECT
      *,
      list_transform(regexp_extract_all(hex(content), '..'), lambda pair: ('0x' || pair)::INTEGER)
        AS bytes
    FROM customer_csv_files
  )
),
split AS (
  SELECT
    upload_id,
    list_filter(
      list_transform(
        regexp_extract_all(regexp_replace(text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\n])*\n?'),
        lambda line: regexp_replace(line, '\r?\n$', '')
      ),
      lambda line: line != ''
    ) AS lines
  FROM decoded
)
SELECT upload_id, line_number, ${comma_fields} AS fields
FROM (SELECT upload_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number FROM split)
