WITH $customer_versions
SELECT *, effective_to IS NULL AS is_current FROM customer_versions
