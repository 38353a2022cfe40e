WITH $judged_orders
SELECT * EXCLUDE (sold_on, rejection_reason), if(rejection_reason IS NULL, 'accepted', 'rejected') AS destination,
       rejection_reason
FROM judged_orders
