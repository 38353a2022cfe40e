customer_moments AS (
    SELECT $cleaned_customer
    FROM (FROM src_customers
          QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY $latest_customer_first) = 1)
),
customer_versions AS (
    SELECT * EXCLUDE (updated_at), updated_at AS effective_from,
           lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS effective_to
    FROM (FROM customer_moments
          QUALIFY [customer_name, email, city, country] IS DISTINCT FROM
                  lag([customer_name, email, city, country]) OVER (PARTITION BY customer_id ORDER BY updated_at))
)
