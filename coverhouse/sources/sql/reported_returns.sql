SELECT DISTINCT * FROM investment_returns
WHERE return_date IS NOT NULL AND return_percentage IS NOT NULL
