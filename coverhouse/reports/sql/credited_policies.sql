SELECT policy_id, premium, employee_id, program_id
FROM $latest_policies JOIN sales_activities USING (customer_id, product_id)
WHERE resulted_in_sale AND activity_date <= start_date
QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY activity_date DESC, activity_id DESC) = 1
