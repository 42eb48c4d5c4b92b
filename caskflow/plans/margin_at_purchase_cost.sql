WITH cost AS (
    SELECT VendorNumber, Brand, ReceivingDate, max(PurchasePrice) AS UnitCost
    FROM purchases WHERE PurchasePrice > 0 AND Quantity > 0 GROUP BY ALL
)
SELECT s.VendorNo, s.Brand, s.Store, s.SalesDate, s.SalesQuantity, s.SalesDollars, c.UnitCost, c.ReceivingDate AS CostDate,
       s.SalesDollars - s.SalesQuantity * c.UnitCost AS GrossProfit,
       CASE WHEN c.UnitCost IS NULL THEN NULL WHEN s.SalesDollars = 0 THEN 0
            ELSE (s.SalesDollars - s.SalesQuantity * c.UnitCost)::DOUBLE / s.SalesDollars::DOUBLE * 100 END AS ProfitMargin
FROM retail_sales s ASOF LEFT JOIN cost c
  ON s.VendorNo = c.VendorNumber AND s.Brand = c.Brand AND s.SalesDate >= c.ReceivingDate
