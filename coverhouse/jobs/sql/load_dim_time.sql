WITH offered AS (
    SELECT extract_date,
           unnest(generate_series(make_date(year(extract_date - 1825), 1, 1),
                                  make_date(year(extract_date + 1825), 12, 31),
                                  INTERVAL 1 DAY))::DATE AS d
    FROM (SELECT DISTINCT extract_date FROM policies)
)
SELECT strftime(d, '%Y%m%d')::INT AS time_key, d AS date_actual,
       (isodow(d) - 1)::INT AS day_of_week, dayname(d) AS day_name, day(d)::INT AS day_of_month,
       dayofyear(d)::INT AS day_of_year, week(d)::INT AS week_of_year,
       month(d)::INT AS month_actual, monthname(d) AS month_name,
       quarter(d)::INT AS quarter_actual, year(d)::INT AS year_actual, isodow(d) > 5 AS is_weekend,
       false AS is_holiday, NULL::VARCHAR AS holiday_name, year(d)::INT AS fiscal_year,
       min(extract_date) AS added_on
FROM offered
GROUP BY d
