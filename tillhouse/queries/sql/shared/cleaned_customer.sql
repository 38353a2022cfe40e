* REPLACE (trim(customer_name, ' ') AS customer_name, lower(email) AS email)
