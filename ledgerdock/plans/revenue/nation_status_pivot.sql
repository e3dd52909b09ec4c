SELECT
  nation_id, nation_name, region_name,
  coalesce(sum(amount) FILTER (status = 'F'), 0)::DOUBLE AS revenue_f,
  coalesce(sum(amount) FILTER (status = 'O'), 0)::DOUBLE AS revenue_o,
  coalesce(sum(amount) FILTER (status = 'P'), 0)::DOUBLE AS revenue_p,
  coalesce(sum(amount) FILTER (status IS NULL OR status NOT IN ('F', 'O', 'P')), 0)::DOUBLE
    AS revenue_other,
  (rank() OVER (PARTITION BY region_name ORDER BY coalesce(sum(amount), 0) DESC))::INTEGER
    AS region_rank
FROM nation_codes
LEFT JOIN (txn_ledger JOIN customer_master USING (customer_id)) USING (nation_id)
GROUP BY nation_id, nation_name, region_name
