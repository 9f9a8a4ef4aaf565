SELECT year(investment_date)::INT AS year_actual, monthname(investment_date) AS month_name,
       investment_type, investment_status, count(*) AS total_investments,
       sum(amount) AS total_investment_amount, avg(return_percentage) AS avg_return,
       avg(days_since_investment) AS avg_investment_age
FROM $load_fact_investment
WHERE investment_date >= DATE '2024-07-09'
GROUP BY ALL
