WITH gone AS (
  SELECT v, b, greatest(sum(q), 0) AS gone FROM (
    SELECT VendorNo AS v, Brand AS b, coalesce(SalesQuantity, 0) AS q FROM retail_sales
    UNION ALL SELECT VendorNumber, Brand, -Quantity FROM purchases WHERE Quantity < 0) GROUP BY 1, 2),
lots AS (
  SELECT *, sum(Quantity) OVER (PARTITION BY VendorNumber, Brand ORDER BY ReceivingDate, PurchasePrice
                                ROWS UNBOUNDED PRECEDING) AS so_far FROM purchases WHERE Quantity > 0),
held AS (
  SELECT lots.*, least(Quantity, so_far - coalesce(gone, 0)) AS u
  FROM lots LEFT JOIN gone ON v = VendorNumber AND b = Brand),
latest AS (SELECT greatest((SELECT max(ReceivingDate) FROM purchases), (SELECT max(SalesDate) FROM retail_sales)) AS d)
SELECT VendorNumber, Brand, sum(u)::BIGINT AS units, sum(u * PurchasePrice)::DECIMAL(25,4) AS value,
       min(ReceivingDate) AS oldest_received, sum(u * date_diff('day', ReceivingDate, d))::DOUBLE / sum(u) AS mean_age_days
FROM held, latest WHERE u > 0 GROUP BY 1, 2
