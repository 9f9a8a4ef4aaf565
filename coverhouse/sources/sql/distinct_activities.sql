SELECT DISTINCT * FROM sales_activities
