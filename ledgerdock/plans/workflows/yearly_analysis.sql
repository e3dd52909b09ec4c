WITH sales AS (
  SELECT *, date_trunc('month', transaction_date)::DATE AS month
  FROM txn_ledger
  WHERE year(transaction_date) = 2000
),
per_customer AS (
  SELECT customer_id, count(DISTINCT month) AS months, count(month) AS n_transactions,
    count(amount) AS n_amounts, sum(amount) AS revenue
  FROM customer_master LEFT JOIN sales USING (customer_id)
  GROUP BY customer_id
),
results (statement, subject, measures) AS (
  SELECT 'months', month::VARCHAR, MAP {
    'n_transactions': count(*)::DOUBLE,
    'n_customers': count(DISTINCT customer_id),
    'revenue': sum(amount),
    'average_amount': sum(amount)::DOUBLE / count(amount),
    'revenue_share': sum(amount)::DOUBLE / (SELECT nullif(sum(amount), 0)::DOUBLE FROM sales)
  }
  FROM sales GROUP BY month
  UNION ALL
  SELECT 'regular_customers', customer_id::VARCHAR, MAP {
    'n_transactions': n_transactions::DOUBLE,
    'monthly_revenue': revenue::DOUBLE / 12,
    'average_amount': revenue::DOUBLE / n_amounts
  }
  FROM per_customer WHERE months = 12
  UNION ALL
  SELECT 'segments', segment, MAP {
    'n_customers': count(DISTINCT customer_id)::DOUBLE,
    'n_transactions': count(*),
    'revenue': sum(amount)
  }
  FROM sales JOIN customer_master USING (customer_id) GROUP BY segment
  UNION ALL
  SELECT 'active_months', months::VARCHAR, MAP {
    'n_customers': count(*)::DOUBLE,
    'revenue': sum(revenue)
  }
  FROM per_customer GROUP BY months
)
SELECT statement, subject, unnest(map_keys(measures)) AS measure, unnest(map_values(measures)) AS value
FROM results
