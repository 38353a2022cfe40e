strftime(full_date, '%Y%m%d')::INTEGER AS date_key, full_date, year(full_date)::INTEGER AS year,
quarter(full_date)::INTEGER AS quarter, month(full_date)::INTEGER AS month, day(full_date)::INTEGER AS day,
monthname(full_date) AS month_name
