WITH days AS (SELECT unnest(generate_series(min(SalesDate), max(SalesDate), INTERVAL 1 DAY))::DATE AS day FROM retail_sales),
daily AS (
  SELECT v.VendorNo, day, coalesce(sum(SalesDollars), 0)::DECIMAL(25,4) AS SalesDollars
  FROM (SELECT DISTINCT VendorNo FROM retail_sales) v CROSS JOIN days
  LEFT JOIN retail_sales r ON r.VendorNo = v.VendorNo AND SalesDate = day GROUP BY 1, 2),
trends AS (
  SELECT *, CASE WHEN count(*) OVER w = 7 THEN (sum(SalesDollars) OVER w)::DOUBLE / 7 END AS trend
  FROM daily WINDOW w AS (PARTITION BY VendorNo ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)),
means AS (SELECT VendorNo, dayofweek(day) AS wd, avg(SalesDollars::DOUBLE - trend) AS m FROM trends GROUP BY 1, 2),
effects AS (
  SELECT VendorNo, wd, CASE WHEN count(m) OVER v = 7 THEN m - avg(m) OVER v END AS weekday_effect
  FROM means WINDOW v AS (PARTITION BY VendorNo))
SELECT t.VendorNo, day, SalesDollars, trend, weekday_effect, SalesDollars::DOUBLE - trend - weekday_effect AS remainder
FROM trends t JOIN effects e ON e.VendorNo = t.VendorNo AND wd = dayofweek(day)
