WITH typed AS (
  SELECT
    *,
    if(regexp_full_match(customer_id, '-?[0-9]+'), TRY_CAST(customer_id AS BIGINT), NULL) AS id,
    if(regexp_full_match(nation_id, '-?[0-9]+'), TRY_CAST(nation_id AS BIGINT), NULL) AS nation,
    if(regexp_full_match(balance, '-?[0-9]+(\.[0-9]{1,2}0*)?'),
      TRY_CAST(balance AS DECIMAL(18,2)), NULL) AS money
  FROM (${customer_records})
)
SELECT upload_id, id AS customer_id, customer_name, nation AS nation_id, money AS balance, segment
FROM typed
WHERE upload_id NOT IN (
  SELECT upload_id
  FROM typed
  WHERE is_malformed
    OR (customer_id IS NOT NULL AND id IS NULL)
    OR (nation_id IS NOT NULL AND nation IS NULL)
    OR (balance IS NOT NULL AND money IS NULL)
)
