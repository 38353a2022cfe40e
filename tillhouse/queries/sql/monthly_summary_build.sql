$monthly_summary
