SELECT *, EXISTS (FROM investment_returns r
                  WHERE r.investment_id = due.investment_id AND return_date = due_date) AS reported
FROM (SELECT investment_id, period_number, investment_date + 30 * period_number AS due_date
      FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS period_number FROM investments)) due
WHERE due_date <= DATE '2025-07-09'
