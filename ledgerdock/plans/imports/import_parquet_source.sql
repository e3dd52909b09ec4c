SELECT
  customer_id, customer_name, nation_id,
  balance::DECIMAL(20,4) AS balance,
  segment,
  NULL::VARCHAR AS manager,
  len(phones)::INTEGER AS phone_count,
  phones[1] AS first_phone,
  address IS NOT NULL AS has_address,
  address.city AS city,
  address.postcode AS postcode
FROM customer_master
