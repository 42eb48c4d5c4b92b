WITH days AS (SELECT unnest(generate_series(min(SalesDate), max(SalesDate), INTERVAL 1 DAY))::DATE AS day FROM retail_sales),
pairs AS (SELECT VendorNumber, Brand, coalesce(sum(Quantity), 0) AS bought FROM purchases GROUP BY 1, 2),
sold AS (SELECT VendorNo, Brand, SalesDate, coalesce(sum(SalesQuantity), 0) AS q FROM retail_sales GROUP BY 1, 2, 3),
demand AS (
  SELECT p.VendorNumber, p.Brand, bought, avg(coalesce(q, 0)) AS d, coalesce(stddev_samp(coalesce(q, 0)), 0) AS s,
         sum(coalesce(q, 0)) AS sold
  FROM pairs p CROSS JOIN days LEFT JOIN sold ON VendorNo = p.VendorNumber AND sold.Brand = p.Brand AND SalesDate = day
  GROUP BY 1, 2, 3),
leads AS (
  SELECT VendorNumber, avg(date_diff('day', PODate, ReceivingDate)) AS l,
         coalesce(stddev_samp(date_diff('day', PODate, ReceivingDate)), 0) AS t FROM purchases GROUP BY 1),
points AS (
  SELECT *, CASE WHEN l * s * s + d * d * t * t >= 0 THEN d * l + 1.645 * sqrt(abs(l * s * s + d * d * t * t)) END AS r
  FROM demand JOIN leads USING (VendorNumber))
SELECT VendorNumber, Brand, d AS daily_demand, l AS lead_days, r AS reorder_point, (bought - sold)::BIGINT AS on_hand,
       bought - sold < r AS reorder FROM points
